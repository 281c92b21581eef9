"""Repaired conversations against a search through all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from stationflow.llm.dialogues import EditPlan, repair_conversations, report_repairs

TURNS = "conv_id BIGINT, turn INT, role STRING, text STRING, id STRING, step INT, place INT"


def cheapest(turns):
    """Cost and initials of the cheapest edits, by trying cheaper and earlier ones first."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (state := (at, roles == "s", roles[-1:])) in seen:
            continue
        seen.add(state)
        ways = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            ways.append((4, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                ways += [(3 + extra, "R", at + 1, r) for r in "ua"] + [(extra, "K", at + 1, initial)] * (initial in "sua")
        for price, edit, then, role in ways:
            if not role or re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + edit, then, roles + role))


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(600):
        turns = [(rng.choice("uuuaaast"), rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 40]))]
        plan = EditPlan()
        for turn in turns:
            plan.add(*turn)
        assert plan.finish().replace("S", "K") == cheapest(turns)[1]


def test_repaired_conversations(spark):
    long = [(5, t, "user" if t % 3 else "assistant", f"turn {t}.", "x", 1, 1) for t in range(300)]
    rows = [
        (1, 0, "system", "Be brief.", "x", 1, 1), (1, 1, "user", "Hi.", "x", 1, 1), (1, 2, "assistant", "Hello", "x", 1, 1),
        (2, None, None, None, "x", 1, 1), (2, 3, "user", "Why?", "x", 1, 1), (2, 3, "user", "Why?", "x", 1, 1), (2, 7, "tool", " \t", "x", 1, 1),
        (None, 0, "assistant", "Alone!", "x", 1, 1), *long,
    ]
    got = {r["conv_id"]: r for r in report_repairs(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert set(got) == {1, 2, 5, None}
    assert (got[1]["audit"], got[1]["cost"], got[1]["truncated"], got[1]["illegal"]) == ("KKK", 3, 1, 0)
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello").hexdigest()
    assert (got[2]["audit"], got[2]["gaps"], got[2]["blank"], got[2]["duplicate"], got[2]["illegal"]) == ("DKDDI", 3, 2, 1, 3)
    assert got[2]["repaired_sha256"] == hashlib.sha256(b"user:Why?\nassistant:").hexdigest()
    assert got[None]["audit"] == "IK"
    assert (got[5]["cost"], got[5]["audit"]) == cheapest([(r[2][0], None) for r in long])


def test_no_conversations(spark):
    assert report_repairs(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
