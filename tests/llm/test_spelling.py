"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pricemart.llm import long_texts, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, letters=5, occurrences=3):
    runs = [w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    words = {w: n for w, n in Counter(runs).items() if len(w) >= letters and n >= occurrences}
    rows = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        rows[word] = (best if best and words[best] >= 2 * n else None, n, len(near))
    out = set()
    for word, (form, n, near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, form, root, n, near, words[form] if form else None))
    return out


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    # Made-up words over few letters, so that many are near; runs of equal letters and accents included.
    monkeypatch.setattr(long_texts, "PIECE", 50)
    rng = random.Random(7)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(4, 7))) for _ in range(150)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    words, weights = [*words, "zzabz", "zzabzz", "zzabzzz"], [*range(1, 154), 60, 400, 1600]
    texts = [None, "", "1 2 3", *(" ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in rng.choices(words, weights, k=60)) for _ in range(80))]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert {tuple(r) for r in found} == expected(texts)
    assert len(found) == len(expected(texts)) and any(r.root != r.form for r in found if r.form)


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, ratio=1)
