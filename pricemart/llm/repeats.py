"""Remove every byte inside a string of fixed length that occurs more than once.

The usual tool is a suffix array of the whole corpus. This operator works on
the same sorted order but builds only the parts of it that can hold repeats:

1. Every window of ``length`` bytes picks the ``anchor``-byte string inside it
   with the smallest hash. Equal windows pick the same string at the same
   offset, so repeats only occur between *passages* (runs of windows with one
   anchor) whose anchors agree. Passages with equal contents, which most
   copies have, are repeats throughout and need no further look.
2. The other passages around one anchor form one interval of the corpus's
   suffix order. Those that the parts of the corpus send are merged as
   Burrows-Wheeler transforms are: sorted once by what follows the anchor,
   then refined step by step by the byte in front. Each step keeps the order
   of the one before within equal bytes and carries the common prefixes over
   as range minima, so no suffix is sorted again. Neighbours that agree in
   ``length`` bytes are the repeated intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm import exchange, hashing
from pricemart.session import ensure_checkpoint_dir

_SENT = "bucket int, part long, n int, keys binary, contents binary, begins binary, counts binary, leads binary"
_FOUND = "part long, whole boolean, n int, begins binary, counts binary, leads binary"
_PIECES = "bucket int, part long, n int, keys binary, begins binary, counts binary, leads binary, texts binary"
_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"

#: A position within a run of texts takes this many bits of a ranked hash.
_PLACE_BITS = 26
_SEGMENT = 1 << 24


def remove_repeated_bytes(docs: DataFrame, length: int = 200, anchor: int = 96, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8; a null text is empty. Matches never cross from
    one row to the next, and occurrences within one row, overlapping ones
    too, count. Strings are judged on the input, not on what is left.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (the bytes left, which may
    cut a character; null when ``keep_text`` is off) and ``kept_sha256``.
    Null and repeated identifiers are allowed: each row is a text of its own,
    so a repeated row repeats all its strings. Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = exchange.text_bytes(docs, text)
    parts = exchange.parted(docs, doc_id, text, size)
    bits = exchange.bucket_bits(size * 2 / (length - anchor))
    sent = parts.groupBy("part").applyInArrow(_send_passages(length, anchor, bits), _SENT)
    found = sent.groupBy("bucket").applyInArrow(_compare_passages, _FOUND).checkpoint()
    pieces = parts.groupBy("part").cogroup(found.where(~F.col("whole")).groupBy("part")).applyInArrow(_send_pieces(length, anchor, bits), _PIECES)
    merged = pieces.groupBy("bucket").applyInArrow(_merge_pieces(length, anchor), _FOUND)
    repeated = found.where("whole").unionByName(merged)
    return parts.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_without_spans(length, keep_text), _KEPT)


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, from running minima of whole blocks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def passages(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, windows, anchor's offset in it, hashes of anchor and content."""
    buffer, begins = hashing.lay_out(texts)
    sums = hashing.byte_sums(buffer)
    grams = hashing.window_hashes(sums, anchor)
    place = np.uint64(_PLACE_BITS)
    ranked = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    at = (smallest_in_window(ranked, length - anchor + 1) & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(begins) - 1
    fits = np.zeros(len(buffer) + 1, dtype=np.int32)
    np.add.at(fits, begins[:-1][sizes >= length], 1)
    np.add.at(fits, (begins[:-1] + sizes - length + 1)[sizes >= length], -1)
    starts = np.flatnonzero(np.cumsum(fits))
    new = np.flatnonzero((np.diff(at[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    begin, count = starts[new], np.diff(new, append=len(starts))
    return begin, count, at[begin] - begin, grams[at[begin]], hashing.span_hashes(sums, begin, begin + count + length - 1)


def _laid_out(texts: list[bytes]) -> np.ndarray:
    """Where each text of a part begins when all lie end to end, a byte apart; one more at the end."""
    return np.cumsum([0, *(len(t) + 1 for t in texts)])


def _segments(texts: list[bytes], length: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts with the place where each run begins; very long texts come in overlapping pieces."""
    begins = _laid_out(texts)
    for a, b in hashing.runs(texts):
        if b == a + 1 and len(texts[a]) > _SEGMENT:
            for at in range(0, len(texts[a]), _SEGMENT):
                yield int(begins[a]) + at, [texts[a][at : at + _SEGMENT + length - 1]]
        else:
            yield int(begins[a]), texts[a:b]


def _send_passages(length: int, anchor: int, bits: int):
    def send(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        texts = [t or b"" for t in exchange.in_order(table)[1]]
        found = []
        for at, run in _segments(texts, length):
            begin, *rest = passages(run, length, anchor)
            found.append((begin - 1 + at, *rest))
        begins, counts, leads, keys, contents = map(np.concatenate, zip(*found))
        rows = [
            (bucket, part, len(i), exchange.pack_keys(keys[i]), contents[i].tobytes(), exchange.pack(begins[i]), exchange.pack(counts[i]), exchange.pack(leads[i]))
            for bucket, i in exchange.by_bucket(keys, bits)
        ]
        return exchange.to_table(rows, exchange.arrow_schema(_SENT))

    return send


def _rows_of(table: pa.Table, *columns: str) -> tuple[np.ndarray, ...]:
    """Packed columns of all rows end to end, with the part of each entry."""
    rows = table.to_pylist()
    parts = np.repeat([r["part"] for r in rows], [r["n"] for r in rows])
    return parts, *(np.concatenate([exchange.unpack(r[c], r["n"]) for r in rows]) for c in columns)


def _reply(parts: np.ndarray, whole: bool, *columns: np.ndarray) -> list[tuple]:
    """One row per part with its entries in the order of the first column."""
    order = np.lexsort((columns[0], parts))
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    return [(int(parts[i[0]]), whole, len(i), *(exchange.pack(c[i]) for c in columns)) for i in np.split(order, cuts) if len(i)]


def _compare_passages(table: pa.Table) -> pa.Table:
    """Passages with an equal elsewhere, and one of each kind where an anchor has several kinds."""
    keys = np.concatenate([exchange.unpack_keys(k) for k in table["keys"].to_pylist()])
    contents = np.concatenate([np.frombuffer(c, dtype=np.uint64) for c in table["contents"].to_pylist()])
    parts, begins, counts, leads = _rows_of(table, "begins", "counts", "leads")
    order = np.lexsort((contents, keys))
    new_key = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    first = np.flatnonzero(new_key | (np.diff(contents[order], prepend=~contents[order[:1]]) != 0))
    copies = np.diff(first, append=len(order))
    group = np.cumsum(new_key)[first] - 1
    whole = order[np.repeat(copies > 1, copies)]
    several = order[first[np.bincount(group)[group] > 1]]
    rows = [*_reply(parts[whole], True, begins[whole], counts[whole], leads[whole]), *_reply(parts[several], False, begins[several], counts[several], leads[several])]
    return exchange.to_table(rows, exchange.arrow_schema(_FOUND))


def _send_pieces(length: int, anchor: int, bits: int):
    def send(table: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows and asked.num_rows:
            text = b"\n".join(t or b"" for t in exchange.in_order(table)[1])
            parts, begins, counts, leads = _rows_of(asked, "begins", "counts", "leads")
            keys = np.array([int.from_bytes(hashlib.blake2b(text[a : a + anchor], digest_size=8).digest()) for a in begins + leads], dtype=np.uint64)
            for bucket, i in exchange.by_bucket(keys, bits):
                texts = b"".join(text[a : a + n + length - 1] for a, n in zip(begins[i], counts[i]))
                rows.append((bucket, int(parts[0]), len(i), exchange.pack_keys(keys[i]), exchange.pack(begins[i]), exchange.pack(counts[i]), exchange.pack(leads[i]), texts))
        return exchange.to_table(rows, exchange.arrow_schema(_PIECES))

    return send


def _merge_pieces(length: int, anchor: int):
    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([exchange.unpack_keys(k) for k in table["keys"].to_pylist()])
        parts, begins, counts, leads = _rows_of(table, "begins", "counts", "leads")
        text = np.frombuffer(b"".join(table["texts"].to_pylist()), dtype=np.uint8)
        ends = np.cumsum(counts + length - 1)
        item, offset = repeated_windows(text, keys, ends - counts - length + 1 + leads, ends, leads, length, anchor)
        rows = _reply(parts[item], True, begins[item] + leads[item] - offset, np.ones(len(item), dtype=np.int64), offset)
        return exchange.to_table(rows, exchange.arrow_schema(_FOUND))

    return merge


def repeated_windows(text: np.ndarray, keys: np.ndarray, at: np.ndarray, ends: np.ndarray, leads: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes around equal anchors that occur in two pieces or more.

    Piece ``i`` has its anchor at ``text[at[i]]``, ``leads[i]`` bytes before
    it and ends at ``ends[i]``. Returns the piece and how many bytes before
    the anchor the window starts, for each repeated window.
    """
    reach = length - anchor
    behind = np.minimum(ends - at - anchor, reach)
    columns = at[:, None] + anchor + np.arange(reach)
    follow = np.where(np.arange(reach) < behind[:, None], text[np.minimum(columns, len(text) - 1)], 0).astype(np.uint8)
    order = np.lexsort((*follow.T[::-1], keys))
    same = np.minimum(behind[order[1:]], behind[order[:-1]])
    differ = follow[order[1:]] != follow[order[:-1]]
    common = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), reach), same)
    common[keys[order[1:]] != keys[order[:-1]]] = -1
    common = np.concatenate(([-1], common))  # with the piece before; -1: nothing in common
    items, offsets = [], []
    for offset in range(reach + 1):
        met = common >= reach - offset
        hit = order[met | np.append(met[1:], False)]
        items.append(hit)
        offsets.append(np.full(len(hit), offset))
        # One step to the left: within each interval, order by the byte in front.
        interval = np.cumsum(common < 0)
        goes_on = np.flatnonzero((leads[order] > offset) & (np.bincount(interval)[interval] > 1))
        if not len(goes_on):
            break
        front = interval[goes_on] * 256 + text[at[order[goes_on]] - offset - 1]
        step = np.argsort(front, kind="stable")
        places, front = goes_on[step], front[step]
        kept = np.full(len(places), -1)
        pairs = np.flatnonzero(front[1:] == front[:-1]) + 1
        if len(pairs):
            ranges = np.column_stack((places[pairs - 1] + 1, places[pairs] + 1)).reshape(-1)
            kept[pairs] = np.minimum.reduceat(np.append(common, -1), ranges)[::2]
        order, common = order[places], kept
    return np.concatenate(items), np.concatenate(offsets)


def _without_spans(length: int, keep_text: bool):
    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.to_table([], exchange.arrow_schema(_KEPT))
        ids, texts = exchange.in_order(table)
        texts = [t or b"" for t in texts]
        spans_from = spans_to = np.zeros(0, dtype=np.int64)
        if repeated.num_rows:
            _, begins, counts = _rows_of(repeated, "begins", "counts")
            order = np.argsort(begins)
            begins, reach = begins[order], np.maximum.accumulate((begins + counts + length - 1)[order])
            new = np.flatnonzero(np.append(True, begins[1:] > reach[:-1]))
            spans_from, spans_to = begins[new], reach[np.append(new[1:], len(begins)) - 1]
        rows = []
        for i, text, at in zip(ids, texts, _laid_out(texts)):
            a, b = np.searchsorted(spans_from, [at, at + len(text)])
            left, done, removed = [], 0, 0
            for x, y in zip((spans_from[a:b] - at).tolist(), (spans_to[a:b] - at).tolist()):
                left.append(text[done:x])
                done, removed = y, removed + y - x
            left = b"".join((*left, text[done:]))
            rows.append((i, len(text), removed, int(b - a), left if keep_text else None, hashlib.sha256(left).hexdigest()))
        return exchange.to_table(rows, exchange.arrow_schema(_KEPT))

    return cut
