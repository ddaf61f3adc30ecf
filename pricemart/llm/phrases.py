"""Remove passages that an earlier document already holds.

Every phrase of ``width`` words is dealt by its hash to one block, which knows
the first document holding it. Phrases that an earlier document holds are
removed; where they overlap or touch they are joined to one stretch, whether
or not they come from the same document.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricemart.llm import exchange, hashing

_SENT = "bucket int, part long, n int, keys binary, docs binary, places binary"
_FOUND = "part long, n int, places binary"
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def remove_repeated_phrases(docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Remove words inside any ``width``-word phrase that starts in a document with a smaller identifier.

    Words are runs without white space. Phrases are judged on the input, not
    on what is left. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (the words left, joined by one space; null
    when ``keep_text`` is off) and ``kept_sha256`` of that text. A null text
    has no words. A null identifier counts as larger than all others. Rows
    that share an identifier are judged against smaller identifiers alone.
    Other columns are left out.
    """
    size = exchange.text_bytes(docs, text)
    parts = exchange.parted(docs, doc_id, text, size)
    bits = exchange.bucket_bits(size / 6)
    sent = parts.groupBy("part").applyInArrow(_phrase_keys(width, bits), _SENT)
    found = sent.groupBy("bucket").applyInArrow(_earlier_phrases, _FOUND)
    return (
        parts.groupBy("part")
        .cogroup(found.groupBy("part"))
        .applyInArrow(_without_factors(width, keep_text), _KEPT)
    )


def _phrase_keys(width: int, bits: int):
    def keys_of(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        ids, texts = exchange.in_order(table)
        texts = [t or b"" for t in texts]
        order = np.array([np.iinfo(np.int64).max if i is None else i for i in ids], dtype=np.int64)
        keys, docs, places, before = [], [], [], 0
        for a, b in hashing.runs(texts):
            found, first = hashing.words(texts[a:b])
            hashes, at = hashing.phrase_hashes(found, first, width)
            keys.append(hashes)
            docs.append(order[a + np.searchsorted(first, at, side="right") - 1])
            places.append(at + before)
            before += len(found)
        keys, docs, places = map(np.concatenate, (keys, docs, places))
        rows = [
            (bucket, part, len(at), exchange.pack_keys(keys[at]), exchange.pack(docs[at]), exchange.pack(places[at]))
            for bucket, at in exchange.by_bucket(keys, bits)
        ]
        return exchange.to_table(rows, exchange.arrow_schema(_SENT))

    return keys_of


def _earlier_phrases(table: pa.Table) -> pa.Table:
    """Of one block of the index: the phrases of each part that a smaller identifier holds too."""
    rows = table.to_pylist()
    keys = np.concatenate([exchange.unpack_keys(r["keys"]) for r in rows])
    docs = np.concatenate([exchange.unpack(r["docs"], r["n"]) for r in rows])
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    first = np.minimum.reduceat(docs[order], new)
    repeated = np.empty(len(keys), dtype=bool)
    repeated[order] = docs[order] > np.repeat(first, np.diff(new, append=len(keys)))
    out, at = [], 0
    for r in rows:
        mine = repeated[at : at + r["n"]]
        at += r["n"]
        if mine.any():
            places = exchange.unpack(r["places"], r["n"])[mine]
            out.append((r["part"], len(places), exchange.pack(places)))
    return exchange.to_table(out, exchange.arrow_schema(_FOUND))


def factors(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Joined stretches as ``[begin, end)`` from the sorted starts of phrases that the reference holds."""
    new = np.flatnonzero(np.diff(starts, prepend=-2) > 1)
    last = np.append(new[1:], len(starts)) - 1
    return starts[new], starts[last] + width


def _without_factors(width: int, keep_text: bool):
    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.to_table([], exchange.arrow_schema(_KEPT))
        ids, texts = exchange.in_order(table)
        places = [exchange.unpack(r["places"], r["n"]) for r in found.to_pylist()]
        begins, ends = factors(np.sort(np.concatenate(places)), width) if places else (np.zeros(0, np.int64),) * 2
        rows, before = [], 0
        for i, text in zip(ids, texts):
            words = (text or b"").split()
            n, removed = len(words), 0
            a, b = np.searchsorted(begins, [before, before + n])
            if b > a:
                kept = np.ones(n, dtype=bool)
                for x, y in zip(begins[a:b] - before, ends[a:b] - before):
                    kept[x:y] = False
                removed = n - int(kept.sum())
                words = list(compress(words, kept))
            before += n
            left = b" ".join(words)
            rows.append((i, n, removed, left.decode() if keep_text else None, hashlib.sha256(left).hexdigest()))
        return exchange.to_table(rows, exchange.arrow_schema(_KEPT))

    return cut
