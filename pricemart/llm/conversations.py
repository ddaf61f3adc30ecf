"""Repair the turns of conversations at the least cost.

What may be done to each row, and which role may follow which, make a lattice
of nodes (rows done, last role) with whole-number costs on its arcs. Its
shortest paths are found by auction: a path grows along the cheapest arc while
its last node's price pays for it, and shrinks by that node, at a raised price,
when not. Settled prices show which arcs are on some shortest path, and the
repair follows the first of these in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.session import ensure_checkpoint_dir

#: White space; text of nothing else is blank.
_BLANK = r"[ \t-\r]"
#: Last role of what is kept so far, and the one that an inserted or renamed row takes then.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = (None, "system", "user", "assistant")
#: Role that a row of each initial gives when kept, and the last roles that it may follow.
_KEPT = {"s": (_SYSTEM, (_NONE,)), "u": (_USER, (_NONE, _SYSTEM, _ASSISTANT)), "a": (_ASSISTANT, (_USER,))}
_DELETE, _INSERT, _RENAME, _CUT_SHORT = 3, 2, 2, 1
_EDITS = "array<struct<position: int, role: string>>"


def mark_faults(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role``, ``text`` with their ``position`` and first fault.

    Rows stand in the order of ``turn``, nulls first, then role and text.
    ``fault`` is ``blank``, ``duplicate`` (role and text of an earlier row),
    ``truncated`` (no ``.!?`` at the end) or null. ``illegal`` tells whether the
    role may not follow the one before. A null role or text counts as empty.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    filled = rows.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    initial = F.left("role", F.lit(1))
    placed = filled.select(
        "*", F.row_number().over(order).alias("position"), F.concat(F.lag(initial).over(order), initial).alias("pair"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position"))
    ended = F.col("text").rlike(rf"[.!?]{_BLANK}*\z")
    return placed.withColumn("copy", copy).select(
        "conv_id", "turn", "role", "text", "position", "new_turn",
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank").when(F.col("copy") > 1, "duplicate").when(~ended, "truncated").alias("fault"),
        F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations so that their roles are an optional system row and pairs of user and assistant.

    Returns a report and the repaired rows. Kept rows cost nothing, renamed (to
    user or assistant) and inserted ones (of these roles, without text) 2,
    deleted ones 3, and truncated ones 1 more unless deleted; blank and
    duplicate rows must go. The report has one row per ``conv_id``: ``gaps``
    (turns missing between the first and the last), rows by first fault,
    ``illegal`` successions, ``cost`` and ``audit``, an initial per edit
    (K, R, I, D), the alphabetically first of the cheapest. Repaired rows have
    ``conv_id``, ``position``, ``role`` and ``text``. Rows with a null
    identifier are one conversation; no rows in, no rows out; other columns are
    left out. Texts stay apart: a task holds one letter a row of a conversation,
    as its audit does.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    marked = mark_faults(rows).checkpoint()
    initial = F.left("role", F.lit(1))
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(initial.isin(*_KEPT), initial).otherwise("o")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    count = lambda condition, name: F.count_if(condition).alias(name)
    turns = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_turn") & F.col("turn").isNotNull())
    found = marked.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"), *(count(F.col("fault") == f, f) for f in ("blank", "duplicate", "truncated")), count(F.col("illegal"), "illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", letter.alias("letter")))), lambda row: row["letter"]), "").alias("letters"),
    )
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal"]
    kinds = ", ".join(f"{name} {found.schema[name].dataType.simpleString()}" for name in names)
    edited = found.select(*names, "letters").mapInArrow(_repair, f"{kinds}, cost long, audit string, edits {_EDITS}").checkpoint()
    edits = edited.select(F.col("conv_id").alias("id"), F.posexplode("edits").alias("place", "edit")).select("id", "place", "edit.*").withColumnRenamed("role", "new_role")
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (edits["position"] == marked["position"])
    repaired = edits.join(marked, same, "left").select(
        F.col("id").alias("conv_id"), F.col("place").alias("position"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return edited.drop("edits"), repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repairs = [cheapest_repair(letters) for letters in batch.column("letters").to_pylist()]
        costs, audits = pa.array([r[0] for r in repairs], pa.int64()), pa.array([r[1] for r in repairs], pa.string())
        kept = pa.array([r[2] for r in repairs], pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())])))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], costs, audits, kept], names=[*batch.schema.names[:-1], "cost", "audit", "edits"])


@lru_cache(maxsize=4096)
def cheapest_repair(letters: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and resulting rows of the repair of a conversation, given a letter per row.

    Letters are the role's initial or ``o`` for any other, upper-case if the
    row is truncated, and ``x`` for rows that must go. A resulting row is the
    position of a row, or None if inserted, and its role, or None if kept.
    """
    prices = _settle(letters)
    node, audit, kept = (0, _NONE), [], []
    while node != (len(letters), _NONE) and node != (len(letters), _ASSISTANT):
        edit, cost, after = next(arc for arc in _arcs(letters, *node) if prices[node[0]][node[1]] == arc[1] + prices[arc[2][0]][arc[2][1]])
        audit.append(edit)
        if edit != "D":
            kept.append((None if edit == "I" else after[0], None if edit == "K" else _ROLES[after[1]]))
        node = after
    return prices[0][_NONE], "".join(audit), kept


def _arcs(letters: str, done: int, last: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits possible at a node in alphabetical order, with their cost and the node behind."""
    letter = letters[done].lower() if done < len(letters) else None
    extra = _CUT_SHORT if letter and letters[done] != letter else 0
    if letter:
        yield "D", _DELETE, (done + 1, last)
    yield "I", _INSERT, (done, _NEXT[last])
    if letter in _KEPT and last in _KEPT[letter][1]:
        yield "K", extra, (done + 1, _KEPT[letter][0])
    if letter and letter != "x":
        yield "R", _RENAME + extra, (done + 1, _NEXT[last])


def _settle(letters: str) -> list[list[int]]:
    """The price of every node: the least cost from there to the end.

    Auctions start at the last row's nodes and go backwards, so each path soon
    meets a settled node. No node starts above its true price, since no arc
    costs less than nothing, and none is raised above it.
    """
    end = len(letters)
    prices = [[0] * 4 for _ in range(end + 1)]
    settled = {_NONE, _ASSISTANT}
    for done in range(end, -1, -1):
        if done < end:
            prices[done], settled = [min(prices[done + 1])] * 4, set()
        for start in range(4):
            path = [start]
            while start not in settled:
                price, (row, last) = min((cost + prices[at][role], (at, role)) for _, cost, (at, role) in _arcs(letters, done, path[-1]))
                if prices[done][path[-1]] < price:
                    prices[done][path[-1]] = price
                    if len(path) > 1:
                        path.pop()
                elif row > done or last in settled:
                    settled.update(path)
                else:
                    path.append(last)
    return prices
