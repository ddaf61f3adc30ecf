"""Group spelling variants: words that differ by one letter, led by the most frequent one.

Every word is marked at its end and rotated to begin at each of its letters. A
rotation that begins behind an edited letter has that letter last, so without
it the rotations of all words that differ there only are equal: letters
replaced, and also the whole rotation of a word that lacks the letter. Sorted,
they stand together, and one scan finds the neighbours of every word. Nothing
is compared in pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.long_texts import pieces
from pricemart.session import ensure_checkpoint_dir

#: Words are runs of Latin letters, accented ones included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Marks the end of a word; no word holds it.
_END = "\0"
#: Distinct words that a task counts before it hands them on.
_COUNTED = 1 << 20


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 5, occurrences: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of ``docs`` with the more frequent spelling that it may stand for.

    Words are runs of ``LETTERS`` with A-Z in lower case, at least ``letters``
    long and found at least ``occurrences`` times (``n``) in all texts. Two are
    near if one inserted, deleted or replaced letter makes them equal. Returns
    ``word``, ``n``, ``n_near`` (near words), ``form`` (the near word with the
    largest n, the first in code-point order among equals, if it is ``ratio``
    times as frequent, else null), ``form_n`` and ``root`` (where the forms lead
    to; the word itself if it has none). Null and empty texts have no words,
    repeated rows count each time, long texts are read in pieces, and other
    columns are ignored. ``ratio`` must be 2 or more, so that forms never circle.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text).where((F.length("word") >= letters) & (F.col("n") >= occurrences)).checkpoint()
    best = F.col("best.n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(best, F.col("best.word")).alias("form"), F.when(best, F.col("best.n")).alias("form_n")
    ).checkpoint()
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences ``n`` of every ``word`` in all texts, counted in each task before they are summed."""
    counted = docs.select(F.col(text).cast("string")).mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            for piece in pieces(text.as_py() or ""):
                counts.update(LETTERS.findall(piece))
            if len(counts) >= _COUNTED:
                yield _counted(counts)
                counts.clear()
    yield _counted(counts)


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    # In bytes, lower case touches A-Z only.
    words = pa.array([word.encode("utf-8").lower() for word in counts], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct ``word`` with neighbours: ``n_near`` and ``best``, the most frequent of them.

    A run of equal letters gives the same shorter word whichever of them is
    left out, so only the first of a run counts towards the shorter word.
    """
    letter, rest = F.expr("substring(word, at + 1, 1)"), F.expr("substring(word, at + 2)")
    before = F.expr("left(word, at)")
    skipped = F.struct(
        F.concat(rest, F.lit(_END), before).alias("turned"),
        ((F.col("at") == 0) | (letter != F.expr("substring(word, at, 1)"))).cast("int").alias("first"),
        F.lit(0).alias("whole"),
    )
    whole = F.struct(F.concat(letter, rest, F.lit(_END), before).alias("turned"), F.lit(0).alias("first"), F.lit(1).alias("whole"))
    rotated = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    both = F.when(F.col("at") < F.length("word"), F.array(skipped, whole)).otherwise(F.array(whole))
    rotations = rotated.select("word", "n", F.inline(both))
    group = Window.partitionBy("turned").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct("n", "word")
    scanned = rotations.select(
        "word", "first", "whole", F.count("*").over(group).alias("size"), F.sum("first").over(group).alias("firsts"), F.max("whole").over(group).alias("wholes"),
        F.first(this).over(group).alias("top"), F.nth_value(this, 2).over(group).alias("second"),
    ).where("size > 1")
    others = F.when(F.col("whole") == 1, F.col("firsts")).otherwise(F.col("size") - 1 - F.col("wholes") + F.col("wholes") * F.col("first"))
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    ranked = F.struct((-other["n"]).alias("less"), other["word"].alias("word"))
    best = scanned.groupBy("word").agg(F.sum(others).alias("n_near"), F.min(ranked).alias("best"))
    return best.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def _roots(found: DataFrame) -> DataFrame:
    """The last of the forms that each word with a form leads to.

    Each pass doubles how far a word sees. Every form is at least twice as
    frequent as its word, so 64-bit counts allow six passes at most.
    """
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
