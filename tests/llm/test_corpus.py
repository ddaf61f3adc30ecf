"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.llm import decontaminate, hashing, language, lengths, licences, mixing, neighbours, phrases, private, repeats, similar

SCHEMA = "doc_id long, text string, source string, n_words string"

# A small vocabulary: all bytes, and pairs of blanks, breaks and letters.
_TOKENS = [bytes([n]) for n in range(256)] + [b"  ", b"\n\n", b"    ", b"ab", b" a", b" " * 8]
RANKS = b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(_TOKENS))


def invented(seed: int = 1, n: int = 60) -> list[tuple]:
    """Made-up texts: random words, copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgéß") for _ in range(r.randint(1, 7))) for _ in range(400)]
    say = lambda k: [r.choice(words) for _ in range(k)]
    passage, texts = say(60), []
    for i in range(n):
        text = say(r.choice([0, 1, 2, 4, 9, 12, 13, 40, 150]))
        if i % 5 == 0:
            text[len(text) // 2 : len(text) // 2] = passage
        if i % 7 == 6:
            text = texts[-1].split()
            if text and i % 2:
                text[r.randrange(len(text))] = "changed"
        texts.append(r.choice([" ", "\n", " \t "]).join(text))
    odd = [(None, texts[5], "a", "x"), (900, None, None, None), (901, "", "a", "x"), (902, " \n ", "b", "x"), (903, "ab " * 300, "b", "x"), (904, "ab " * 300, "b", "x")]
    rows = [(i, t, "abc"[i % 3], "x") for i, t in enumerate(texts)] + odd
    return [*rows, rows[10]]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def same(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_repeated_phrases(docs, rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    order = lambda i: float("inf") if i is None else i
    first: dict = {}
    for i, w in words:
        for j in range(len(w) - 12):
            key = tuple(w[j : j + 13])
            first[key] = min(first.get(key, order(i)), order(i))
    expected = []
    for i, w in words:
        gone = {x for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < order(i) for x in range(j, j + 13)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected.append((i, len(w), len(gone), left, hashlib.sha256(left.encode()).hexdigest()))
    assert any(e[2] for e in expected)
    same(phrases.remove_repeated_phrases(docs), expected)


@pytest.mark.parametrize("length, anchor", [(200, 96), (20, 8)])
def test_repeated_bytes(docs, rows, length, anchor):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    held = Counter(t[j : j + length] for _, t in texts for j in range(len(t) - length + 1))
    expected = []
    for i, t in texts:
        gone = bytearray(len(t))
        for j in range(len(t) - length + 1):
            if held[t[j : j + length]] > 1:
                gone[j : j + length] = b"\1" * length
        left = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((i, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()))
    assert any(e[2] for e in expected)
    same(repeats.remove_repeated_bytes(docs, length, anchor).drop("kept"), expected)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(docs, rows, n, percent):
    sets = []
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, frozenset(tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))) if w else frozenset()))
    first = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for i, x in sets:
            for j, y in sets:
                if i is not None and j is not None and x and 100 * len(x & y) >= percent * len(x | y):
                    first[i] = first[j] = min(first[i], first[j])
    assert any(i != j for i, j in first.items())
    same(similar.group_similar(docs, n, percent), [(i, len(x), first.get(i)) for i, x in sets])


def test_forest_joins_what_its_links_join():
    chain = np.arange(200) * 7
    order = np.random.default_rng(3).permutation(199)
    a, b = similar.forest(np.append(chain[:-1][order], [5000, 5000]), np.append(chain[1:][order], [5001, 5000]))
    assert dict(zip(a.tolist(), b.tolist())) == {n: 0 for n in chain[1:].tolist()} | {5001: 5000}
    assert len(similar.forest(np.zeros(0, np.int64), np.zeros(0, np.int64))[0]) == 0


def test_benchmark_passages(spark, docs, rows):
    texts = [t for _, t, *_ in rows]
    items = [(1, texts[0]), (2, "Ab ab"), (3, None), (4, "..."), (2, texts[5]), (None, texts[1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(str(i), tuple(w[j : j + 10])) for i, t in items if i and (w := words(t)) for j in range(max(1, len(w) - 9))}
    expected = []
    for i, t, *_ in rows:
        w, hit, found = words(t), set(), set()
        for item, x in windows:
            for j in range(len(w) - len(x) + 1):
                if tuple(w[j : j + len(x)]) == x:
                    hit |= set(range(j, j + len(x)))
                    found.add(item)
        expected.append((i, len(w), len(hit), ",".join(sorted(found)), bool(hit)))
    assert sum(e[4] for e in expected) > 3
    same(decontaminate.benchmark_hits(docs, bench).withColumn("items", F.array_join("items", ",")), expected)


def test_length_sums(spark):
    counts = {0: 3, 5: 2, 4095: 1, 4096: 4, 9000: 1}
    all_lengths = [n for n, k in counts.items() for _ in range(k)]
    got = lengths.summed(spark.createDataFrame(list(counts.items()), "n_tokens long, documents long")).collect()
    assert len(got) == len(counts)
    for r in got:
        assert r.documents_longer == sum(x > r.n_tokens for x in all_lengths)
        assert r.truncated_tokens == sum(min(x, r.n_tokens) for x in all_lengths)
        assert r.quantile == pytest.approx(sum(x <= r.n_tokens for x in all_lengths) / len(all_lengths))


def test_schedule_stays_within_one_block():
    shares = mixing.cycle_shares({"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05, "none": 0}, 1000)
    done = Counter()
    for slot, (source, j) in enumerate(mixing.schedule(shares)):
        assert j == done[source]
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * n / 1000) < 1 for s, n in shares.items())
    assert done == shares


def test_mix_keeps_all_rows(docs, rows):
    got = mixing.mix_sources(docs, {"a": 2.0, "b": 1.0}, block=100).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in rows)
    assert all((r.slot is None) == (r.source not in ("a", "b")) for r in got)


@pytest.mark.parametrize("k", [3, 500])
def test_nearest_vectors(spark, k):
    r = np.random.default_rng(3)
    points = r.normal(size=(300, 8)).round(1)
    points[50:150] = points[50]
    vectors = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (None, [1.0] * 8), (904, [1.0]), vectors[7]]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 20):
        away = sorted((float(np.sqrt(np.square(points[q] - p).sum())), i) for i, p in enumerate(points) if i != q)
        assert [(x.score, x.vec_id) for x in got if x.query_id == q] == away[:k]


def test_licence_notices(spark):
    texts = [(1, "Ä text. Released under the MIT License. More."), (2, "Released under the MIT Licence"), (3, "the MIT students"), (4, None), (5, "")]
    got = {r.doc_id: r for r in licences.find_notices(spark.createDataFrame(texts, "doc_id long, text string"), coverage=0.8).collect()}
    assert set(got) == {1, 2} and got[1].coverage == 1.0 and got[2].coverage == 0.8
    assert texts[0][1][got[1].begin : got[1].end] == got[1].matched == "Released under the MIT License"


def test_licence_texts_whole_and_changed(spark):
    gnu = licences.NOTICES["GPL-3.0-whole"]
    words = gnu.split()
    changed = " ".join(w for i, w in enumerate(words) if i % 11)
    header = "foo is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    bsd = licences.NOTICES["BSD-3-Clause-whole"].replace("the copyright holder nor", "the Example Institute of Made Up Things nor")
    texts = ["Released under an MIT License", "Licensed under the CC BY NC 4.0", f"Hello. {gnu} Bye.", changed, header, bsd, "Released under the MIT License. " * 2, "der mit under the people"]
    found = licences.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {(r.doc_id, r.notice): r for r in found}
    assert {(0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "GPL-3.0-whole"), (3, "GPL-3.0-whole"), (4, "GPL-2.0-header"), (5, "BSD-3-Clause-whole")} <= set(got)
    assert got[2, "GPL-3.0-whole"].coverage == 1.0 and got[2, "GPL-3.0-whole"].matched.split()[-1].startswith(words[-1][:5])
    assert sum(r.doc_id == 6 and r.notice == "MIT" for r in found) == 2 and not any(r.doc_id == 7 for r in found)


def test_personal_data(spark):
    # All addresses and numbers are made up.
    text = "a@b@c.example.org x.y@mail.example.com, 10.0.0.256 10.0.0.25; 4539578763621486, 4539578763621487, +1 (017) 555-7713 +12"
    assert [(k, text[a:b]) for k, a, b in private.base_spans(text)] == [
        ("email", "b@c.example.org"), ("email", "x.y@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4539578763621486"), ("phone", "+1 (017) 555-7713"),
    ]
    telling = [(i, f"note {i} zanzibar me@mail.example.com common", "a", "x") for i in range(4)]
    rest = [(i, "common words only", "a", "x") for i in range(10, 30)] + [(None, None, None, None)]
    found = private.find_private(spark.createDataFrame(telling + rest, SCHEMA))
    terms = {r.doc_id: [s.kind for s in r.spans] for r in found.collect()}
    assert terms[0] == ["email", "term", "term"] or terms[0] == ["email", "term"]
    assert terms[10] == [] and terms[None] == []
    cleaned = {r.doc_id: r.text for r in private.redact_documents(spark.createDataFrame(telling + rest, SCHEMA), found).collect()}
    assert "zanzibar" not in cleaned[0] and "<email>" in cleaned[0] and "common" in cleaned[0] and cleaned[10] == "common words only"


def test_words_that_disclose_a_person(spark):
    # All names, addresses and numbers are made up.
    r, common = random.Random(5), "the people town met again and talked about weather for long while please ask reached left then".split()
    say = lambda: " ".join(r.choices(common, k=60))
    named = f"Please ask Élodie Quastenberg on +1 (017) 555-7713 about the weather. {say()} Then “Quastenberg” left."
    copied = "Zubrowka, reached at zubrowka@mail.example.com, talked about the town."
    texts = [named, *(f"{copied} {i}" for i in range(50)), f"Again Zubrowka (zubrowka@mail.example.com) met people. {say()}"]
    texts += [say() for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in private.redact_documents(docs, private.find_private(docs)).collect()}
    assert cleaned[0] == named.replace("Élodie", "<term>").replace("Quastenberg", "<term>").replace("+1 (017) 555-7713", "<phone>")
    assert cleaned[1] == "<term>, reached at <email>, talked about the town. 0" and "ubrowka" not in cleaned[51]
    assert all(cleaned[i] == texts[i] for i in range(52, 252))


def test_only_words_that_few_texts_hold_are_compared_by_surroundings(spark, monkeypatch):
    # The name and the number are made up.
    texts = ["people call quastenberg on +1 (017) 555-7713 again"] + [f"people {i} call again" for i in range(20)]
    sent, send = [], private._send
    monkeypatch.setattr(private, "_send", lambda words: sent.append(words.select("term").distinct().count()) or send(words))
    private.find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sent == [4, 1]


def test_language(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = language.fit_letters(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1")
    found = language.identify_language(held_out, model, "doc_id", "text", F.col("source")).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == held_out.count()
    assert sum(r.language == r.lang and r.accepted for r in found) >= 0.98 * len(found)
    foreign = ["Российская Федерация является крупнейшим государством мира", "中华人民共和国是世界上人口最多的国家之一", "xq zzkv wpq jjkx bvqz hhgf qwx zxcv kjhg pqow mznx"]
    held_in = docs.where("source = 'src1'").select("doc_id", "text", "source")
    mixed = held_in.union(spark.createDataFrame([(-i, t, "src1") for i, t in enumerate(foreign, 1)], held_in.schema))
    others = language.identify_language(mixed, model, "doc_id", "text", F.col("source")).where("language = 'other'").collect()
    assert {r.doc_id for r in others} == {-1, -2, -3} and not any(r.accepted for r in others)
    odd = spark.createDataFrame([(1, None, None, None), (2, "12 34", "a.example.org", None), (None, "the and of", "a.example.org", None)], SCHEMA)
    got = {r.doc_id: r.accepted for r in language.identify_language(odd, model, "doc_id", "text", F.col("source"), F.col("n_words")).collect()}
    assert got[1] is False and got[2] is False and None in got


def test_letters_of_rare_languages_are_learned(spark):
    # A large group of copies and a language with a single text.
    rows = [("the same text again", "en")] * 500 + [(f"the town and the people {i}", "en") for i in range(300)] + [("und die stadt", "de")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_letters(labelled, sample=20)
    assert model.languages == ("de", "en")
    once = language.fit_letters(labelled.distinct(), sample=20)
    assert np.array_equal(model.table, once.table) and model.floor == once.floor


@pytest.mark.parametrize("operator", [
    phrases.remove_repeated_phrases, repeats.remove_repeated_bytes, similar.group_similar, private.find_private, licences.find_notices,
    lambda d: language.identify_language(d, language.fit_letters(d, language="source"), "doc_id", "text", F.col("source")),
    lambda d: lengths.length_histogram(d, RANKS),
    lambda d: mixing.mix_sources(d, {"a": 1.0}), lambda d: decontaminate.benchmark_hits(d, d.withColumnRenamed("doc_id", "item_id")),
])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_without_labelled_ones_are_in_no_language(spark):
    rows = spark.createDataFrame([(1, "the town", "a", None), (2, "", "a", None), (3, None, None, None)], "doc_id long, text string, source string, lang string")
    found = language.identify_language(rows, language.fit_letters(rows), "doc_id", "text", F.col("source")).collect()
    assert len(found) == 3 and not any(r.accepted for r in found)


def test_long_blanks_are_counted_as_the_pattern_splits_them():
    encoding = lengths._encoding(RANKS)
    for blanks in (" " * 12_000, "\n" * 10_000 + " " * 2_001, "\t \u3000" * 4_000):
        for text in (blanks, f"a{blanks}", f"{blanks}b", f"a b{blanks}c {blanks}\x1c{blanks}"):
            assert lengths.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    # So many that the pattern itself fails.
    assert lengths.count_tokens(encoding, "a" + " " * 1_000_000 + "b") > 2


def test_every_source_has_slots_however_many_there_are():
    shares = mixing.cycle_shares({str(n): 1.0 + n % 3 for n in range(12_000)})
    assert min(shares.values()) >= 1 and sum(shares.values()) == 12_000 * mixing.SOURCE_SLOTS
    assert len(mixing.schedule(shares)) == sum(shares.values())


def test_words_of_many_texts_take_little_memory():
    texts = [f"invented words of text {i} " * 40 for i in range(4_000)]
    tracemalloc.start()
    try:
        for a, b in hashing.runs(texts):
            private._Words(texts[a:b], [[] for _ in texts[a:b]])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 << 20
