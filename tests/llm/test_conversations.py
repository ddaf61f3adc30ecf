"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import heapq
import itertools

from pricemart.llm import conversations


def searched(letters):
    """Cheapest edits by a plain best-first search that compares whole audits."""
    queue = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, audit, done, roles = heapq.heappop(queue)
        last = roles[-1:]
        if done == len(letters) and last in ("", "a"):
            return cost, audit
        if (done, last) in seen:
            continue
        seen.add((done, last))
        fits = lambda role: {"s": last == "", "u": last != "u", "a": last == "u"}.get(role, False)
        steps = [("I", 2, done, role) for role in "ua"]
        if done < len(letters):
            letter, more = letters[done].lower(), letters[done].isupper()
            steps.append(("D", 3, done + 1, ""))
            if letter != "x":
                steps += [("K", more, done + 1, letter), *(("R", 2 + more, done + 1, role) for role in "ua")]
        for edit, price, after, role in steps:
            if not role or fits(role):
                heapq.heappush(queue, (cost + price, audit + edit, after, roles + role))


def test_cheapest_and_first_of_all_repairs():
    for length in range(5):
        for letters in map("".join, itertools.product("suaoxUA", repeat=length)):
            assert conversations.cheapest_repair(letters)[:2] == searched(letters), letters
    long = "s" + "uaUxuoaAsu" * 300
    cost, audit, kept = conversations.cheapest_repair(long)
    assert cost > 0 and len(audit.replace("I", "")) == len(long) and len(kept) % 2 == 1


def test_faults_and_repaired_rows(spark):
    # Made-up chat turns: a gap, a blank, a repeated, a cut and a misplaced row, and nulls.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello"), (1, 5, "user", " \n"), (1, 6, "assistant", "Bye. "),
        (2, None, None, "Who?"), (2, None, "assistant", None), (3, 0, "user", ""), (None, 0, "user", "A."), (None, 1, "assistant", "B."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    report, repaired = conversations.repair_conversations(table)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {r.conv_id: tuple(r)[1:] for r in report.select(names).collect()}
    # Deleting the cut row costs as much as keeping it and adding a user row, and comes first by letter.
    assert found[1] == (2, 1, 1, 1, 1, 9, "KKDDDK")
    assert found[2] == (0, 1, 0, 0, 1, 6, "DD")
    assert found[3] == (0, 1, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    texts = [(r.role, r.text) for r in repaired.where("conv_id = 1").orderBy("position").collect()]
    assert texts == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Bye. ")]
    assert repaired.where("conv_id in (2, 3)").count() == 0 and repaired.where("conv_id is null").count() == 2


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, repaired = conversations.repair_conversations(empty)
    assert report.count() == 0 and repaired.count() == 0
