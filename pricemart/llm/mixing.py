"""Interleave sources so that every stretch of the output has the target mix.

The schedule is that of Pfair scheduling: the documents of each source form
blocks of equal size, and block ``j`` of a source with weight ``w`` may start
at slot ``j / w`` and is due by slot ``(j + 1) / w``. Taking the released
block with the earliest deadline in every slot keeps each source within one
block of its share at any point. Weights are fractions of a fixed number of
slots, after which the schedule repeats, so one cycle is worked out and joined
to all blocks, however many there are.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots of a cycle, and of a source at least on average. Weights are rounded to multiples of one slot.
CYCLE, SOURCE_SLOTS = 10_000, 4


def cycle_shares(weights: dict[str, float], slots: int = CYCLE) -> dict[str, int]:
    """Slots per source in one cycle: one at least, the rest by largest remainder.

    A cycle has ``slots``, or more where there are many sources.
    """
    total = sum(Fraction(w) for w in weights.values())
    slots = max(slots, SOURCE_SLOTS * sum(w > 0 for w in weights.values()))
    exact = {s: Fraction(w) / total * slots for s, w in weights.items() if w > 0}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], s))
    while (left := slots - sum(shares.values())) > 0:
        for s in order[:left]:
            shares[s] += 1
    while (over := sum(shares.values()) - slots) > 0:
        for s in sorted(shares, key=lambda s: (exact[s] - shares[s], s))[:over]:
            shares[s] -= shares[s] > 1
    return shares


def schedule(shares: dict[str, int]) -> list[tuple[str, int]]:
    """Earliest deadline first over one cycle: the source and block number of each slot."""
    slots = sum(shares.values())
    released, waiting, out = [], [(0, s, 0) for s in sorted(shares)], []
    heapq.heapify(waiting)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(j + 1) * slots // shares[source]), source, j))
        _, source, j = heapq.heappop(released)
        out.append((source, j))
        if j + 1 < shares[source]:
            heapq.heappush(waiting, ((j + 1) * slots // shares[source], source, j + 1))
    return out


def mix_sources(docs: DataFrame, weights: dict[str, float], block: int = 100_000, source: str = "source", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Where each document goes in the mix: ``doc_id``, ``source``, ``slot`` and ``place``.

    ``weights`` gives each source's share of the characters. A block holds the
    documents that begin within ``block`` characters of their source, laid end
    to end in a random but repeatable order. Reading documents by ``slot``,
    then ``place`` (characters before the document in its source), gives the
    mix. When a source has run out, its slots stay empty and the others keep
    their rates. Sources without a weight or with weight 0 and null sources
    come after all slots: their ``slot`` is null. An empty or null text takes
    one character. Null and repeated identifiers have a row each. Other
    columns are left out.
    """
    size = F.greatest(F.lit(1), F.coalesce(F.length(F.col(text).cast("string")), F.lit(1))).cast("long")
    rank = F.xxhash64(F.col(doc_id), F.lit(1))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("size"), rank.alias("rank"))
    # Characters before each document: sums over many small groups per source, which lie on shelves.
    rows = rows.withColumn("group", F.shiftright("rank", 50))
    groups = rows.groupBy("source", "group").agg(F.sum("size").alias("held")).withColumn("shelf", F.shiftright("group", 7))
    shelves = groups.groupBy("source", "shelf").agg(F.sum("held").alias("held"))
    shelves = shelves.select(F.col("source").alias("from"), F.col("shelf").alias("on"), _before("held", "shelf", "source").alias("below"))
    groups = groups.withColumn("beside", _before("held", "group", "source", "shelf")).join(shelves, F.col("source").eqNullSafe(F.col("from")) & (F.col("shelf") == F.col("on")))
    groups = groups.select(F.col("source").alias("of"), F.col("group").alias("in_group"), (F.col("below") + F.col("beside")).alias("ahead"))
    placed = rows.withColumn("inside", _before("size", ["rank", "doc_id", "size"], "source", "group"))
    placed = placed.join(groups, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("in_group")))
    placed = placed.select("doc_id", "source", (F.col("ahead") + F.col("inside")).alias("place")).withColumn("number", F.expr(f"place div {int(block)}"))
    spark = docs.sparkSession
    shares = cycle_shares(weights) if any(w > 0 for w in weights.values()) else {}
    rates = spark.createDataFrame(list(shares.items()), "source string, share long")
    cycle = spark.createDataFrame([(s, j, slot) for slot, (s, j) in enumerate(schedule(shares))], "source string, turn long, at long")
    placed = placed.join(F.broadcast(rates), "source", "left").withColumn("turn", F.col("number") % F.col("share"))
    placed = placed.join(F.broadcast(cycle), ["source", "turn"], "left")
    slot = F.expr("number div share") * sum(shares.values()) + F.col("at")
    return placed.select("doc_id", "source", slot.alias("slot"), "place")


def _before(value: str, order: str | list[str], *within: str) -> Column:
    """Sum of ``value`` over the rows that come earlier in ``order``."""
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(rows), F.lit(0))


def tempered_weights(docs: DataFrame, power: float = 0.5, source: str = "source", text: str = "text") -> dict[str, float]:
    """Weights that raise small sources: each source's characters to a ``power`` below one."""
    sizes = docs.where(F.col(source).isNotNull()).groupBy(F.col(source).cast("string").alias("s")).agg(F.sum(F.length(F.col(text).cast("string"))).alias("n"))
    return {row["s"]: float(row["n"] or 1) ** power for row in sizes.collect()}
