"""Find benchmark passages in training documents.

Winnowing thins out what has to be compared: of each window of words only the
smallest of its k-gram hashes is kept, so two equal windows always keep the
same one. Documents and benchmark items are joined on these fingerprints, and
each hit is extended to its whole window, which must agree word by word.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: all ASCII characters but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows are broadcast in blocks of at most this many.
BLOCK_WINDOWS = 500_000
#: Words of a benchmark item that must be found in a row.
WINDOW = 10


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = 5,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Only A-Z is put in lower case. An item's windows are its runs of
    ``window`` words; an item of fewer words is one window, one without words
    has none. Returns one row per input row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (sorted identifiers, as text, of items with such a window) and
    ``contaminated``. Null texts have no words; null and repeated identifiers
    of documents are kept row by row. Items with a null identifier are left
    out; rows of one item identifier act as one item. Other columns are left
    out.
    """
    words = _words(F.col(item_text))
    own = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item"), words.alias("words")).where("size(words) > 0")
    width = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - width + 1))
    windows = own.withColumn("width", width).withColumn("at", starts).select("item", "width", F.slice("words", F.col("at"), F.col("width")).alias("words"))
    windows = windows.groupBy("width", F.array_join("words", " ").alias("passage")).agg(F.collect_set("item").alias("items"))
    sizes = {row["width"]: row["count"] for row in windows.groupBy("width").count().collect()}
    blocks = max(1, -(-sum(sizes.values()) // BLOCK_WINDOWS))
    widths = sorted(sizes, reverse=True) or [window]
    source = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words")
    )
    hits = []
    for block in range(blocks):
        some = windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block) if blocks > 1 else windows
        hits.append(_hits(source, some, widths, gram))
    found = reduce(DataFrame.unionByName, hits).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct("at", "width"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1)))
    n_hit = F.size(F.array_distinct(covered)).cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated"))


def count_words(text: Column) -> Column:
    """How many words a text has."""
    return F.size(_words(text))


def _words(text: Column) -> Column:
    """Words of a text; none for a null text."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = F.array_remove(F.split(F.translate(text.cast("string"), upper, lower), GAP), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def fingerprints(words: str, width: int, gram: int) -> Column:
    """For each window of ``width`` words, the smallest hash of the k-grams in it."""
    k = min(gram, width)
    count = F.size(words) - k + 1
    grams = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*(F.get(F.col(words), i + j) for j in range(k))))
    if width > k:
        grams = F.transform(F.array(grams), lambda g: F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.least(*(F.get(g, i + j) for j in range(width - k + 1)))))[0]
    return F.when(F.size(words) >= width, grams).otherwise(F.array().cast("array<bigint>"))


def _hits(source: DataFrame, windows: DataFrame, widths: list[int], gram: int) -> DataFrame:
    """Each document once, and once more for every window of the benchmark that it holds."""
    marks = reduce(
        DataFrame.unionByName,
        [
            windows.where(F.col("width") == w).select(F.split("passage", " ").alias("words"), "width").select("width", fingerprints("words", w, gram)[0].alias("mark"))
            for w in widths
        ],
    ).distinct().withColumnRenamed("width", "mark_width")
    out = source.withColumn("n_words", F.size("words"))
    # The windows of all widths in a row, the widest first, led by an entry for the document itself.
    lead = F.array(F.lit(None).cast("bigint"))
    out = out.withColumn("marks", F.concat(lead, *(fingerprints("words", w, gram) for w in widths)))
    out = out.select("row", "doc_id", "words", "n_words", F.posexplode_outer("marks").alias("place", "mark"))
    width, at, before = F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(0)
    for w in widths:
        here = F.greatest(F.lit(0), F.col("n_words") - w + 1)
        inside = (F.col("place") > before) & (F.col("place") <= before + here)
        width, at, before = F.when(inside, w).otherwise(width), F.when(inside, F.col("place") - before).otherwise(at), before + here
    marked = out.join(F.broadcast(marks), "mark", "left")
    marked = marked.where("place = 0 or mark_width is not null").withColumns({"width": width, "at": at})
    marked = marked.where("place = 0 or width = mark_width")
    passage = F.when(F.col("place") > 0, F.array_join(F.slice("words", F.coalesce("at", F.lit(1)), F.coalesce("width", F.lit(1))), " "))
    marked = marked.select("row", "doc_id", "n_words", "place", "at", "width", passage.alias("passage"))
    whole = marked.join(F.broadcast(windows), ["width", "passage"], "left")
    return whole.where("place = 0 or items is not null").select("row", "doc_id", "n_words", "at", "width", "items")
