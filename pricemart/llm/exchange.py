"""Moving many 64-bit keys between tasks in compact rows.

A corpus has a key for nearly every word. Sent as one row each they would
cost several times the text's own size, so the keys that travel from one
part of the documents to the same bucket share a row: the keys themselves,
and whole numbers such as positions, kept as differences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of about this many bytes makes one part of the documents.
PART_BYTES = 16 << 20
#: About this many keys make one bucket.
BUCKET_KEYS = 4 << 20


def text_bytes(docs: DataFrame, text: str) -> int:
    """Size of all texts, which sets the number of parts and buckets."""
    return docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0


def bucket_bits(keys: float) -> int:
    """Leading bits of a key that name its bucket; eight at least, which the row then leaves out."""
    return max(8, int(keys / BUCKET_KEYS).bit_length())


def parted(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Documents with the number of their part; rows with equal identifiers share a part."""
    parts = max(8, size // PART_BYTES)
    identity, content = F.col(doc_id).cast("long"), F.col(text).cast("string")
    return docs.select(F.pmod(F.xxhash64(identity), F.lit(parts)).alias("part"), identity.alias("doc_id"), content.alias("text"))


def in_order(table: pa.Table) -> tuple[list[int | None], list[bytes | None]]:
    """A part's identifiers and texts in an order that every pass over it repeats."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table["doc_id"].to_pylist(), table["text"].cast(pa.large_binary()).to_pylist()


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as differences, each byte of them apart, so that small steps compress well."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    steps = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    width = max(1, (int(steps.max()).bit_length() + 7) // 8) if len(steps) else 1
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(-1, n)
    full = np.zeros((n, 8), dtype=np.uint8)
    full[:, : len(planes)] = planes.T
    steps = full.reshape(-1).view(np.uint64)
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


def pack_keys(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    low = np.frombuffer(data, dtype=np.uint8).reshape(-1, 7)
    full = np.zeros((len(low), 8), dtype=np.uint8)
    full[:, :7] = low
    return full.reshape(-1).view(np.uint64)


def by_bucket(keys: np.ndarray, bits: int):
    """Yield each bucket with the positions of its keys, in their order."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(keys[rows[0]] >> np.uint64(64 - bits)), rows


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema of plain columns, e.g. ``part long, keys binary``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
