"""Repairs of conversations against a search through all edits (all turns are made up for the tests)."""

import hashlib
import random
from functools import cache

from dockpulse.llm import conversations
from dockpulse.llm.conversations import conversation_digests, conversation_reports, repair_plan, repaired_conversations
from dockpulse.llm.queries import repaired_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """The least (cost, audit) over all edits; no cheapest repair has more than two new turns in a row."""

    @cache
    def rest(i, last, new):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else [(10**6, "")]
        options = [(5, "I", i, role, new + 1) for role in AFTER[last] if role != "s" and new < 3]
        if i < len(turns):
            options.append((2, "D", i + 1, last, 0))
            for role in AFTER[last] if turns[i] != "-" else "":
                if turns[i].lower() == role or role != "s":
                    same = turns[i].lower() == role
                    options.append((5 * turns[i].isupper() + (not same), "K" if same else "R", i + 1, role, 0))
        for cost, edit, *then in options:
            more, edits = rest(*then)
            found.append((cost + more, edit + edits))
        return min(found)

    return rest(0, "", 0)


def test_plans_are_the_cheapest_and_first_of_all():
    draw = random.Random(1)
    for _ in range(600):
        turns = "".join(draw.choices("suaSUA-?", (2, 4, 4, 1, 1, 1, 1, 1), k=draw.randint(0, 9)))
        assert repair_plan(turns) == cheapest(turns), turns


def test_long_conversations_are_aligned_in_stretches(monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", 3)
    draw = random.Random(2)
    for _ in range(400):
        turns = "".join(draw.choices("suaSUA-?", (2, 4, 4, 1, 1, 1, 1, 1), k=draw.randint(4, 13)))
        assert repair_plan(turns) == cheapest(turns), turns


def test_report_and_repair_of_a_damaged_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello there.", "x"), (1, 1, "user", "Hello there.", "x"),
        (1, 2, "assistant", " \n", "x"), (1, 5, "assistant", "Good day!", "x"),
        (2, None, "user", None, "x"), (2, None, None, "Why?", None), (3, 7, "user", "cut sho", "x"), (None, 1, "", "Odd.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    reports = conversation_reports(turns.repartition(5))
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert got == {
        1: (2, 1, 1, 0, 2, 4, "KKDDK"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = repaired_conversations(turns, reports)
    assert [tuple(r) for r in repaired.collect()] == [
        (1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Hello there."), (1, 2, "K", "assistant", "Good day!")
    ]
    text = "system:Be brief.\nuser:Hello there.\nassistant:Good day!"
    assert [tuple(r) for r in conversation_digests(repaired).collect()] == [(1, hashlib.sha256(text.encode()).hexdigest())]
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns).collect()}
    assert digests == {i: hashlib.sha256(text.encode() if i == 1 else b"").hexdigest() for i in (1, 2, 3, None)}


def test_new_and_changed_roles(spark):
    rows = [(1, i, role, f"{i}.", "") for i, role in enumerate(["user", "user", "assistant", "user", "tool", "user", "assistant"])]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repaired_conversations(turns, conversation_reports(turns)).collect()
    assert [(r.edit, r.role) for r in repaired] == [
        ("K", "user"), ("K", "assistant"), ("K", "user"), ("R", "assistant"), ("K", "user"), ("K", "assistant")
    ]


def test_very_long_conversations_and_an_empty_table(spark):
    turns = spark.range(3000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "'' audit")
    report = conversation_reports(turns).first()
    assert (report.cost, report.audit) == (0, "K" * 3000)
    assert repaired_conversations(turns, conversation_reports(turns)).count() == 3000
    empty = spark.createDataFrame([], SCHEMA)
    assert repaired_digests(empty).count() == 0
