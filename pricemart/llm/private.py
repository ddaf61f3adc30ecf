"""Find personal data, and the words that give it away.

Patterns find addresses and numbers. The words around them may disclose just
as much: if a word hardly ever occurs without the same person's number close
by, leaving it in place tells whose number was removed. How strongly a word
reveals an entity is estimated from the whole corpus, as the share of the
documents with the word in which it stands near the entity; words over a
threshold are reported as spans of the kind ``term``, wherever they stand in a
document with the entity, and removed with the rest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricemart.llm import hashing
from pricemart.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Shorter words disclose nobody.
_LEAST_LETTERS = 3
_LETTER = hashing.char_class(inside=bytes(range(97, 123)) + bytes(range(128, 256)))
_OTHER_SIGNS = re.compile(r"[^\x00-\x7f\w]")
#: A word's surroundings are this many words on either side.
_AROUND = 2
#: Sets of words are sent to tasks as bits in so many numbers of 64 bits. Words that
#: share a bit are taken along, which does no harm.
_BIT_ROWS = 1 << 20

_SPAN = "struct<kind: string, start: long, end: long>"
_NEAR = "struct<entity: long, term: long, context: long>"
_PLACE = "struct<term: long, start: long, end: long>"
_FOUND = f"row long, doc_id long, spans array<{_SPAN}>, near array<{_NEAR}>, places array<{_PLACE}>"
_SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_NEAR_TYPE = pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("context", pa.int64())])
_PLACE_TYPE = pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first: each @ is tried once with all that can stand before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def is_card(digits: str) -> bool:
    """16 to 19 digits that pass the Luhn check."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses and numbers by kind, then position; matches that fail their check are dropped."""
    digits = lambda m: "".join(c for c in m[0] if "0" <= c <= "9")
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and is_card(digits(m))]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def find_private(docs: DataFrame, near: int = 60, disclosure: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``row``, ``doc_id`` and ``spans`` (kind, start, end).

    The kinds ``email``, ``ip``, ``card`` and ``phone`` come from patterns.
    A word within ``near`` characters of such an entity discloses it if at
    least ``disclosure`` of the documents with the word have it near that
    entity. The share is taken twice and must be reached both times: of all
    documents, and of the different surroundings of the word, where copies of
    a passage count once and half a case elsewhere is added, so that one
    meeting in two does not suffice. All places of such a word in documents
    where it stands near the entity are ``term`` spans. Spans are in
    characters, by kind in this order, then start. A null text is empty.
    ``row`` identifies a row by its identifier and text; equal rows have equal
    results, one each. Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    identity, content = F.col(doc_id).cast("long"), F.col(text).cast("string")
    rows = docs.select(F.xxhash64(identity, content).alias("row"), identity.alias("doc_id"), content.alias("text"))
    found = rows.mapInArrow(_scan(near), _FOUND).checkpoint()
    around = found.where(F.size("near") > 0).select("row", F.explode("near").alias("n")).select("row", "n.*")
    if around.isEmpty():
        return found.select("row", "doc_id", "spans")
    together = around.groupBy("entity", "term", "context").agg(F.count("*").alias("texts"))
    together = together.groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("texts").alias("texts"))
    # Nearly all words are ruled out by the number of texts that hold them. Their surroundings,
    # of which there are almost as many as words in the corpus, are only compared for the rest.
    held = rows.select("text").mapInArrow(_texts_held(_send(around)), "term long, texts long")
    held = held.groupBy("term").agg(F.sum("texts").alias("held"))
    often = together.join(held, "term").where(F.col("texts") >= F.col("held") * disclosure).checkpoint()
    seen = rows.select("text").mapInArrow(_surroundings(_send(often)), "term long, context long").distinct()
    seen = seen.groupBy("term").agg(F.count("*").alias("seen"))
    telling = often.join(seen, "term").where(F.col("contexts") >= (F.col("seen") + 0.5) * disclosure).select("entity", "term")
    told = around.join(telling, ["entity", "term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))
    places = F.filter("places", lambda p: F.array_contains("terms", p["term"]))
    terms = F.transform(places, lambda p: F.struct(F.lit("term").alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.join(told, "row", "left").select("row", "doc_id", F.concat("spans", F.coalesce(terms, F.array().cast(f"array<{_SPAN}>"))).alias("spans"))


class _Words:
    """Words of several texts outside their entities: text, hash, surroundings and place of each."""

    def __init__(self, texts: list[str], found: list[list[tuple[str, int, int]]]):
        buffer, begins = hashing.lay_out([_plain(t, spans).encode() for t, spans in zip(texts, found)])
        inside = _LETTER[buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        self.term = hashing.span_hashes(hashing.byte_sums(buffer), starts, ends)
        self.text = np.searchsorted(begins, starts, side="right") - 1
        # Places are in characters: bytes that continue one do not count.
        before = np.append(0, np.cumsum((buffer & 0xC0) != 0x80))
        self.start, self.end = before[starts] - before[begins[self.text]], before[ends] - before[begins[self.text]]
        self.context = self.term.copy()
        for step in range(1, _AROUND + 1):
            same = self.text[step:] == self.text[:-step]
            self.context[step:] += np.where(same, hashing.mix(self.term[:-step] + np.uint64(2 * step)), np.uint64(0))
            self.context[: len(same)] += np.where(same, hashing.mix(self.term[step:] + np.uint64(2 * step + 1)), np.uint64(0))
        long_enough = self.end - self.start >= _LEAST_LETTERS
        for name in ("term", "text", "start", "end", "context"):
            setattr(self, name, getattr(self, name)[long_enough])
        # One of a word's surroundings stands for all in a text: the one with the smallest hash.
        key = hashing.mix(self.term + hashing.mix(self.text.astype(np.uint64)))
        order = np.argsort(key)
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        firsts = np.flatnonzero(new)
        least = np.minimum.reduceat(self.context[order], firsts) if len(firsts) else self.context
        self.distinct = order[firsts]
        self.context[order] = least[np.cumsum(new) - 1] if len(firsts) else least


def _plain(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text in lower case, of the same length, with blanks for entities and for signs beyond ASCII that stand in no word."""
    parts, done = [], 0
    for _, start, end in sorted(found, key=lambda s: s[1]):
        if end > done:
            parts += [text[done:start], " " * (end - max(start, done))]
            done = end
    text = "".join((*parts, text[done:]))
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low if low.isascii() else _OTHER_SIGNS.sub(" ", low)


def _scan(near: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, near_by, places = [], [], []
            for text in batch.column(2).to_pylist():
                found = base_spans(text or "")
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                pairs, held = _near(text, found, near) if found else ([], [])
                near_by.append(pairs)
                places.append(held)
            columns = [pa.array(spans, pa.list_(_SPAN_TYPE)), pa.array(near_by, pa.list_(_NEAR_TYPE)), pa.array(places, pa.list_(_PLACE_TYPE))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["row", "doc_id", "spans", "near", "places"])

    return scan


def _near(text: str, found: list[tuple[str, int, int]], near: int) -> tuple[list[dict], list[dict]]:
    """The different words near each entity of a text, and all places of these words."""
    words = _Words([text], [found])
    pairs = {}
    for _, start, end in found:
        low, high = np.searchsorted(words.start, start - near), np.searchsorted(words.end, end + near, side="right")
        entity = _hash(text[start:end])
        for term, context in zip(words.term[low:high].view(np.int64).tolist(), words.context[low:high].view(np.int64).tolist()):
            pairs[entity, term] = context
    terms = {term for _, term in pairs}
    places = zip(words.term.view(np.int64).tolist(), words.start.tolist(), words.end.tolist())
    return (
        [{"entity": e, "term": t, "context": c} for (e, t), c in pairs.items()],
        [{"term": t, "start": a, "end": b} for t, a, b in places if t in terms],
    )


def _hash(text: str) -> int:
    data = text.encode()
    sums = hashing.byte_sums(np.frombuffer(data, dtype=np.uint8))
    return int(hashing.span_hashes(sums, np.array([0]), np.array([len(data)])).view(np.int64)[0])


def _send(words: DataFrame) -> Broadcast:
    """The set of all ``term`` of a table, as bits, for every task."""
    row, bit = F.shiftright("term", 6).bitwiseAND(F.lit(_BIT_ROWS - 1)), F.expr("shiftleft(1L, cast(term & 63 as int))")
    found = words.groupBy(row.cast("int").alias("row")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(_BIT_ROWS, dtype=np.int64)
    bits[found["row"].to_numpy()] = found["bits"].to_numpy()
    return words.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _among(term: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which words are in a set that ``_send`` sent."""
    row = (term >> np.uint64(6)) & np.uint64(_BIT_ROWS - 1)
    return (bits[row] >> (term & np.uint64(63))) & np.uint64(1) == 1


def _words_among(batch: pa.RecordBatch, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of a set and their surroundings, once for each text, some texts at a time."""
    texts = [t or "" for t in batch.column(0).to_pylist()]
    for a, b in hashing.runs(texts):
        words = _Words(texts[a:b], [base_spans(t) for t in texts[a:b]])
        chosen = words.distinct[_among(words.term[words.distinct], bits)]
        yield words.term[chosen], words.context[chosen]


def _texts_held(sent: Broadcast):
    """How many texts hold each word of a set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for term, _ in _words_among(batch, sent.value):
                term, texts = np.unique(term, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(texts)], names=["term", "texts"])

    return count


def _surroundings(sent: Broadcast):
    """The surroundings of each word of a set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for term, context in _words_among(batch, sent.value):
                columns = [pa.array(term.view(np.int64)), pa.array(context.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "context"])

    return find


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind; overlapping spans become one."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join((*out, text[done:]))


def summarise(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern spans and all spans as text, per row of ``find_private``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def redact_documents(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span that ``find_private`` reported replaced by its kind.

    All columns and rows stay. Rows without spans keep their text as it is.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("row").alias("_row"), F.to_json("spans").alias("_spans")).dropDuplicates(["_row"])
    key = F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    joined = docs.join(spans, key == F.col("_row"), "left")
    cleaned = F.pandas_udf(_redacted, StringType())(F.when(F.col("_spans").isNotNull(), F.col(text)), F.col("_spans"))
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cleaned)).select(*(F.col(f"`{c}`") for c in docs.columns))


def _redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    parse = lambda s: [(x["kind"], x["start"], x["end"]) for x in json.loads(s)]
    return pd.Series([redact(t, parse(s)) if s else None for t, s in zip(texts, spans)], dtype=object)
