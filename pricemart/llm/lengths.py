"""How many tokens a corpus has at every context limit."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.session import ensure_checkpoint_dir

#: How byte-level vocabularies of this family split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, as the pattern has it, in runs too long for the pattern's look ahead.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")
#: Lengths are summed in ranges of this many, then range by range.
_RANGE = 4096


def length_histogram(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Exact histogram of encoded lengths, with what every context limit would keep.

    ``ranks`` is the content of a tiktoken rank file. One row per length that
    occurs: ``n_tokens``, ``documents`` of that length, ``documents_longer``,
    ``total_tokens`` of documents up to it, ``truncated_tokens`` (what is left
    of the corpus when every document is cut to this length) and ``quantile``
    (the share of documents no longer than this). A quantile or the effect of
    any limit is a lookup of the nearest row. Null and empty texts have
    length 0; no rows in, no rows out. Special tokens in a text are text. Texts
    are encoded whole, however long they or their runs of blanks are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    lengths = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_lengths(vocabulary), "n_tokens long")
    # The sums read the histogram twice; the texts are encoded once.
    return summed(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint())


def summed(histogram: DataFrame) -> DataFrame:
    """Running sums over a histogram of ``n_tokens`` and ``documents``, in two levels."""
    rows = histogram.withColumns({"range": F.expr(f"n_tokens div {_RANGE}"), "tokens": F.col("n_tokens") * F.col("documents")})
    ranges = rows.groupBy("range").agg(F.sum("documents").alias("docs_in"), F.sum("tokens").alias("tokens_in"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "range", F.coalesce(F.sum("docs_in").over(before), F.lit(0)).alias("docs_before"), F.coalesce(F.sum("tokens_in").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs_in").over(Window.partitionBy()).alias("all_documents"),
    )
    so_far = Window.partitionBy("range").orderBy("n_tokens")
    docs = F.col("docs_before") + F.sum("documents").over(so_far)
    tokens = F.col("tokens_before") + F.sum("tokens").over(so_far)
    out = rows.join(ranges, "range").withColumns({"upto": docs, "total_tokens": tokens})
    longer = F.col("all_documents") - F.col("upto")
    return out.select(
        "n_tokens", "documents", longer.alias("documents_longer"), "total_tokens",
        (F.col("total_tokens") + longer * F.col("n_tokens")).alias("truncated_tokens"), (F.col("upto") / F.col("all_documents")).alias("quantile"),
    )


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of ``text``.

    A very long run of blanks is one piece to the pattern, but for its last
    one if something follows; such a piece is encoded without the pattern.
    """
    total = at = 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def _lengths(vocabulary):
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            found = [count_tokens(encoding, t) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["n_tokens"])

    return lengths
