"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is empty, or has pairs of user and assistant turns,
perhaps after a system turn.  The turns at hand are aligned to each such
string of roles by the Wagner-Fischer algorithm, inside a band around the
diagonal that no alignment as cheap as the best one so far can leave.  The
list of edits of the cheapest alignment is the conversation's audit; among
equally cheap ones the first in ASCII order counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits in an audit: D deletes a turn, I inserts an empty one, K keeps one, R changes its role.
_COST = {"D": 2, "I": 5, "K": 0, "R": 1}
_CUT_SHORT = 5  # for leaving a truncated turn in
_NEVER = 1 << 40
_ROLES = {"u": "user", "a": "assistant"}
#: Which role may come next, and what follows from it.
_NEXT = {
    "start": {"s": "system said", "u": "user said"},
    "system said": {"u": "user said"},
    "user said": {"a": "both said"},
    "both said": {"u": "user said"},
}
#: Long conversations are aligned in stretches of this many turns, from the last one back.
STRETCH = 32

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"


@lru_cache
def _targets(phase: str, most: int) -> list[tuple[str, str]]:
    """Role strings of up to ``most`` turns that may follow ``phase``, and the phase each leads to."""
    longer = [(role + rest, end) for role, then in _NEXT[phase].items() if most for rest, end in _targets(then, most - 1)]
    return [("", phase), *longer]


@lru_cache
def _match(turn: str, role: str) -> int:
    """The cost of using a turn for a role.  Capitals are truncated turns; '-' has to go."""
    if turn == "-":
        return _NEVER
    fits = _COST["K"] if turn.lower() == role else _COST["R"] if role in _ROLES else _NEVER
    return fits + _CUT_SHORT * turn.isupper()


def _shift(more: int) -> int:
    """The least cost of ``more`` roles than turns (or fewer, if negative)."""
    return _COST["I"] * more if more > 0 else -_COST["D"] * more


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to the roles ``target``, if they cost at most ``limit``."""
    n, m = len(turns), len(target)
    band = [k for k in range(-n, m + 1) if _shift(k) + _shift(m - n - k) <= limit]
    if not band:
        return None
    left = [[_NEVER] * (m + 2) for _ in range(n + 2)]  # the cost from turn i and role j on
    for i in range(n, -1, -1):
        row, below = left[i], left[i + 1]
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            if i == n and j == m:
                row[j] = 0
                continue
            best = below[j] + _COST["D"]
            if j < m:
                if target[j] in _ROLES:
                    best = min(best, row[j + 1] + _COST["I"])
                if i < n:
                    best = min(best, below[j + 1] + _match(turns[i], target[j]))
            row[j] = best
    if left[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:  # edits are tried in ASCII order
        if i < n and left[i][j] == left[i + 1][j] + _COST["D"]:
            edits.append("D")
            i += 1
        elif j < m and target[j] in _ROLES and left[i][j] == left[i][j + 1] + _COST["I"]:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return left[0][0], "".join(edits)


def _best(turns: str, phase: str, after: dict[str, tuple[int, str]]) -> tuple[int, str]:
    """The cheapest edits of a stretch that begins in ``phase``, joined to those ``after`` it."""
    found = (_NEVER, "")
    usable = len(turns) - turns.count("-")
    targets = _targets(phase, 2 * len(turns) + 8)
    for target, end in sorted(targets, key=lambda t: abs(len(t[0]) - usable)):
        if end in after:
            cost, edits = after[end]
            new = align(turns, target, min(found[0], _NEVER - 1) - cost)
            if new:
                found = min(found, (new[0] + cost, new[1] + edits))
    return found


def _plan(turns: str) -> tuple[int, str]:
    after = {"start": (0, ""), "both said": (0, "")}  # where a conversation may end
    for start in range((len(turns) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        phases = _NEXT if start else ("start",)
        after = {phase: _best(turns[start : start + STRETCH], phase, after) for phase in phases}
    return after["start"]


_known_plan = lru_cache(maxsize=100_000)(_plan)


def repair_plan(turns: str) -> tuple[int, str]:
    """Cost and audit for turns given by a letter each: the role's first (capital if truncated), or '-' if it has to go."""
    return _known_plan(turns) if len(turns) <= STRETCH else _plan(turns)


def _report(conv_id: int | None, turns: Iterable[tuple]) -> tuple:
    """Counts, cost and audit of one conversation; keeps two bytes a turn."""
    roles, faults, numbers = bytearray(), bytearray(), [None, None, 0]
    for _, turn, role, fault in turns:
        roles += role.encode()
        faults += fault.encode()
        if turn is not None and turn != numbers[1]:
            numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
    roles, faults = roles.decode(), faults.decode()
    gaps = 0 if numbers[0] is None else numbers[1] - numbers[0] + 1 - numbers[2]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, islice(roles, 1, None)))
    letters = ("-" if fault in "bd" else role.upper() if fault == "t" else role for role, fault in zip(roles, faults))
    return conv_id, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *repair_plan("".join(letters))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: str, size: int) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    types = [{"bigint": pa.int64(), "string": pa.string()}[t] for t in types]
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], list(names))


def _turns(conversations: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *filled)


def conversation_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and the cheapest way to mend it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per
    turn.  Turns count in the order of ``turn`` (null first), then role and
    text.  Each has at most one fault: ``blank`` (white space only),
    ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end).  ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles can't follow each other.

    ``audit`` has a letter per edit: K keeps a turn, R makes it the user's or the
    assistant's, D deletes it and I inserts an empty one.  Blank and repeated
    turns are always deleted.  A null role or text counts as one space; null
    ids are one conversation; an empty table gives no rows; other columns are
    ignored.  A conversation passes through one task, which holds two bytes
    for each of its turns.
    """
    end = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(end == "", "b")
        .when(F.row_number().over(same) > 1, "d")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    initial = F.substring("role", 1, 1)
    turns = _turns(conversations).repartition("conv_id").withColumn("fault", fault)
    turns = turns.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    letters = turns.select("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"), "fault")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(*group) for group in groupby(_rows(batches), itemgetter(0))), REPORT, 1000)

    return letters.mapInArrow(report, REPORT)


def _repaired(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that stay or are new; the first of ``rows`` has the audit for its text."""
    audit, place, last = next(rows)[2], 0, "a"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:]
        if edit == "D":
            continue
        now = "s" if edit == "K" and role.startswith("s") else "a" if last == "u" else "u"
        yield conv_id, place, edit, role if edit == "K" else _ROLES[now], text
        place, last = place + 1, now


def repaired_conversations(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The conversations with the edits of their ``reports`` made: ``conv_id``, ``place`` from 0, ``edit``, ``role``, ``text``.

    Each comes in order and in one piece.  One whose turns are all deleted has no rows.
    """
    turns = _turns(conversations).withColumn("is_turn", F.lit(True))
    audits = reports.selectExpr("conv_id", "null turn", "'' role", "audit text", "false is_turn")
    rows = turns.unionByName(audits).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mended = chain.from_iterable(_repaired(*group) for group in groupby(_rows(batches), itemgetter(0)))
        return _batches(mended, REPAIRED, 500)

    return rows.select("conv_id", "role", "text").mapInArrow(repair, REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, read as they come: ``conv_id``, ``sha256``."""

    def lines(turns: Iterator[tuple]) -> str:
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(turns):
            digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        return digest.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, lines(turns)) for conv_id, turns in groupby(_rows(batches), itemgetter(0)))
        return _batches(found, "conv_id bigint, sha256 string", 1000)

    return repaired.select("conv_id", "role", "text").mapInArrow(digests, "conv_id bigint, sha256 string")
