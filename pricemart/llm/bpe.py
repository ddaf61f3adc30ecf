"""Encode texts with a byte-pair vocabulary and decode them again.

A word is a row of parts, each a token, with the rank of every two adjacent
parts beside it. The lowest rank is looked up, the boundary that it stands for
is deleted, and the ranks next to it are looked up anew, until no two adjacent
parts can merge. Words of one length are rows of one array, so that a step
scans and shortens all of them at once. Each task does a distinct word once.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.long_texts import pieces

_NO_MERGE = np.iinfo(np.int32).max
#: Longer words are merged one by one, since scanning all their ranks for each merge would take too long.
_SHORT = 256
#: Words, or tokens, handled together, and distinct words that a task remembers.
_TOGETHER, _REMEMBERED = 1 << 17, 1 << 18
#: White space: no word holds it, and normalisation does not reach across it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[^{_SPACE}]+")

#: Words of these characters are split here, for which lower case is all that normalisation changes.
_LATIN = re.compile("[\x00-\u024f]*")
#: Byte-level vocabularies write printable Latin characters as they are and other bytes as those from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTED]
_BYTES = dict(sorted([(chr(byte), byte) for byte in _PRINTED] + [(chr(0x100 + i), byte) for i, byte in enumerate(_OTHERS)], key=lambda pair: pair[1]))


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of whole texts: one row per input row with ``doc_id`` and ``ids``, an array of int.

    ``vocabulary`` is the content of a tokenizer file (JSON) of a byte-level BPE
    model that drops white space. ``ids`` are what the tokenizers library gives
    without adding special tokens; those spelt out in a text are found. Null and
    empty texts have no tokens, repeated rows and null identifiers stay, other
    columns are left out. Long texts are worked on in pieces, so that only their
    tokens are held whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, ids in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), ids], names=["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Rows of ``doc_id`` and ``ids`` with ``decoded``, their tokens as the tokenizers library joins them.

    The files meant here name no decoder, so a space stands between tokens and
    word ends keep their mark. Identifiers that the vocabulary lacks and nulls
    are skipped; a null or empty array gives an empty text.
    """
    described = json.loads(vocabulary)
    ids = {**described["model"]["vocab"], **{token["content"]: token["id"] for token in described["added_tokens"]}}
    names = [""] * (1 + max(ids.values()))
    for name, number in ids.items():
        names[number] = name
    # One constant for Spark; tokens are written without white space.
    tokens = F.split(F.lit("\n".join(names)), "\n")
    found = F.filter(F.transform("ids", lambda number: F.get(tokens, number)), lambda name: name != "")
    return encoded.select("doc_id", "ids", F.coalesce(F.array_join(found, " "), F.lit("")).alias("decoded"))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> "Encoder":
    return Encoder(vocabulary)


class Encoder:
    """A vocabulary with the tokens of the words seen so far."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        model, ids = described["model"], dict(described["model"]["vocab"])
        self._library = tokenizers.Tokenizer.from_str(vocabulary)
        self._pattern = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix = model["end_of_word_suffix"] or ""
        # Tokens of single bytes, within a word and at its end.
        self._letters, self._last = (np.array([ids[letter + end] for letter in _BYTES], np.int32) for end in ("", suffix))
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
        self._order = np.argsort(pairs, kind="stable").astype(np.int32)
        self._pairs = pairs[self._order]
        self._merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        self._special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._known: dict[str, int] = {}
        self._ids, self._starts, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """Yield the tokens of some texts at a time, with the place of the first of them."""
        first, waiting, ends, done = 0, [], [0], []
        for place, text in enumerate(texts, 1):
            for piece in pieces(text.as_py() or ""):
                waiting += _WORDS.findall(piece)
                if len(waiting) >= _TOGETHER:
                    done.append(self._tokens(waiting))
                    waiting = []
            ends.append(sum(len(sizes) for _, sizes in done) + len(waiting))
            if ends[-1] >= _TOGETHER or place == len(texts):
                ids, sizes = map(np.concatenate, zip(*done, self._tokens(waiting)))
                offsets = np.append(0, np.cumsum(sizes))[ends]
                yield first, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                first, waiting, ends, done = place, [], [0], []

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, and how many each has; words not seen before are merged together.

        Frequent words are met early, so a full memory keeps what it has and
        drops the new words again.
        """
        known, full = self._known, len(self._known) >= _REMEMBERED
        ids, starts, sizes = self._ids, self._starts, self._sizes
        new = [word for word in dict.fromkeys(words) if word not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._learn(new)
        places = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
        found = _gather(self._ids, self._starts[places], self._sizes[places]), self._sizes[places]
        if full:
            self._ids, self._starts, self._sizes = ids, starts, sizes
            for word in new:
                del known[word]
        return found

    def _learn(self, words: list[str]) -> None:
        """Add the tokens of new words, each of which may fall into several pieces."""
        marked = self._marks and self._marks.search(" ".join(words))
        plain = lambda word: _LATIN.fullmatch(word) and not (marked and self._marks.search(word))
        split = [self._pattern.findall(word.lower()) if plain(word) else self._split(word) for word in words]
        rows: dict[str, int] = {}
        found = np.array([rows.setdefault(piece, len(rows)) for word in split for piece in word], dtype=np.int64)
        ids, sizes = self.merge(list(rows))
        taken = _gather(ids, (np.cumsum(sizes) - sizes)[found], sizes[found])
        ends = np.append(0, np.cumsum(sizes[found]))[np.cumsum([0, *map(len, split)])]
        self._starts = np.append(self._starts, len(self._ids) + ends[:-1])
        self._sizes, self._ids = np.append(self._sizes, np.diff(ends)), np.append(self._ids, taken)

    def _split(self, word: str) -> list[str]:
        """Pieces of any word, as the library finds them; a special token is a piece of its own."""
        found = []
        for part in self._marks.split(word) if self._marks else [word]:
            if part in self._special:
                found.append(part)
            elif part:
                split = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(part))
                found += [bytes(map(_BYTES.__getitem__, piece)).decode("utf-8") for piece, _ in split]
        return found

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of each word; returns the tokens of all words in order and how many each has."""
        rows = [word.encode("utf-8") for word in words]
        lengths, letters = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows)), np.frombuffer(b"".join(rows), dtype=np.uint8)
        ends = np.cumsum(lengths)
        parts = self._letters[letters]
        parts[ends - 1] = self._last[letters[ends - 1]]
        special = [place for place, word in enumerate(words) if word in self._special]
        done = [(np.array([place]), np.array([[self._special[words[place]]]])) for place in special]
        lengths[special] = 0
        for length in filter(None, np.unique(lengths).tolist()):
            places = np.flatnonzero(lengths == length)
            rows = parts[(ends[places] - length)[:, None] + np.arange(length)]
            if length > _SHORT:
                done += [(places[i : i + 1], self._merge_long(row)[None]) for i, row in enumerate(rows)]
            else:
                done += self._merge_short(places, rows)
        sizes = np.zeros(len(words), np.int64)
        for places, ids in done:
            sizes[places] = ids.shape[1]
        starts, out = np.cumsum(sizes) - sizes, np.zeros(sizes.sum(), np.int32)
        for places, ids in done:
            out[starts[places][:, None] + np.arange(ids.shape[1])] = ids
        return out, sizes

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[place] == pairs, self._order[place], _NO_MERGE)

    def _merge_short(self, places: np.ndarray, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of equal length: each step deletes one boundary of every row that still has a merge."""
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while ranks.shape[1]:
            rows = np.arange(len(parts))
            at = ranks.argmin(axis=1)
            lowest = ranks[rows, at]
            ended = lowest == _NO_MERGE
            if ended.any():
                yield places[ended], parts[ended]
                places, parts, ranks, at, lowest = places[~ended], parts[~ended], ranks[~ended], at[~ended], lowest[~ended]
                rows = rows[: len(parts)]
            parts[rows, at] = self._merged[lowest]
            parts, ranks = _without(parts, at + 1), _without(ranks, at)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
            for row, left in ((before, at[before] - 1), (after, at[after])):
                ranks[row, left] = self._ranks(parts[row, left], parts[row, left + 1])
        yield places, parts

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """One long row: a queue gives the lowest rank, and links skip deleted boundaries."""
        ids = parts.copy()
        ranks = self._ranks(ids[:-1], ids[1:]).tolist()
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue = [(rank, at) for at, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(queue)
        ranks.append(_NO_MERGE)
        while queue:
            rank, at = heapq.heappop(queue)
            if ranks[at] != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], ranks[gone] = self._merged[rank], -1, _NO_MERGE
            after[at] = after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    ranks[left] = int(self._ranks(ids[left : left + 1], ids[right : right + 1])[0]) if right < len(parts) else _NO_MERGE
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(queue, (ranks[left], left))
        return ids[ids >= 0]


def _without(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``table`` with one value fewer in each row, the one in the given column."""
    kept = np.ones(table.shape, dtype=bool)
    kept[np.arange(len(table)), column] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of ``values`` one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
