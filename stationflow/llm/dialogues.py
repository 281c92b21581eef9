"""Conversations repaired by the cheapest edits that make their turns alternate."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import sliced, stored

# Costs of the edits; a turn that stops in mid-sentence costs more to keep.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3

# Digits of the edits' initials, in their alphabetical order; 0 stands after the last edit.
# S is the Keep of an opening system turn.
_DIGITS = {"D": 1, "I": 2, "K": 3, "S": 3, "R": 4}
_BITS = 3

# Turns that share one fixed-width number, and its digits: an insertion and an edit for each, and a rank before them.
_BLOCK = 16
_WIDTH = 2 * _BLOCK + 2

# What stands so far: nothing, a system turn, or turns that end with the user or the assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

# Adjacent turns that a sound conversation may have, by the first letters of their roles.
_SOUND = {"su", "ua", "au"}


@dataclass
class _Path:
    """The cheapest way to one state: its number, and the edits of this block and of those before."""

    value: int
    edits: str = ""
    earlier: tuple | None = None

    def then(self, edit: str, cost: int) -> _Path:
        """One more edit: its cost goes to the high digits, its initial to the next low one."""
        digit = _DIGITS[edit] << _BITS * (_WIDTH - 2 - len(self.edits))
        return _Path(self.value + (cost << _BITS * _WIDTH) + digit, self.edits + edit, self.earlier)


def _after(state: int) -> int:
    """The only state that a user or assistant turn can lead to."""
    return _ASSISTANT if state == _USER else _USER


class EditPlan:
    """Finds the cheapest edits of one conversation, turn by turn.

    Every path through the edits is one integer: its cost in the high digits,
    below it the initials of its edits at fixed places, the first one highest,
    with zeros after the last.  The smallest integer is thus the cheapest path
    and, of equally cheap ones, the one whose initials come first.  Each path
    edits every turn once after at most one insertion, so none is the
    beginning of another, and what follows cannot change their order.  After
    a block of turns, a single digit that ranks the states' paths therefore
    takes the place of their initials, which keeps the integers short.
    """

    def __init__(self) -> None:
        self._best = {_NONE: _Path(0)}
        self._turns = 0

    def add(self, role: str, fault: str | None) -> None:
        """Take the next turn, with its first fault."""
        initial = role[:1]
        ways: dict[int, list[_Path]] = {}
        for state, path in self._best.items():
            entries = [(state, path), (_after(state), path.then("I", INSERT))]
            for at, before in entries:
                ways.setdefault(at, []).append(before.then("D", DELETE))
                if fault in ("blank", "duplicate"):
                    continue
                extra = CUT_OFF if fault == "truncated" else 0
                to = _after(at)
                ways.setdefault(to, []).append(before.then("R", REROLE + extra))
                if initial == _ROLES[to][0]:
                    ways[to].append(before.then("K", KEEP + extra))
                elif initial == "s" and at == _NONE:
                    ways.setdefault(_SYSTEM, []).append(before.then("S", KEEP + extra))
        self._best = {state: min(paths, key=lambda p: p.value) for state, paths in ways.items()}
        self._turns += 1
        if self._turns % _BLOCK == 0:
            self._close_block()

    def _close_block(self) -> None:
        low = (1 << _BITS * _WIDTH) - 1
        ranked = sorted(self._best, key=lambda state: self._best[state].value & low)
        for rank, state in enumerate(ranked):
            path = self._best[state]
            value = (path.value & ~low) + (rank << _BITS * (_WIDTH - 1))
            self._best[state] = _Path(value, "", (path.earlier, path.edits))

    def finish(self) -> str:
        """The initials of all edits, in order, with S for a system turn that stays."""
        ends = [self._best[state] for state in (_NONE, _ASSISTANT) if state in self._best]
        ends += [self._best[state].then("I", INSERT) for state in (_USER,) if state in self._best]
        path = min(ends, key=lambda p: p.value)
        blocks, earlier = [path.edits], path.earlier
        while earlier:
            earlier, edits = earlier
            blocks.append(edits)
        return "".join(reversed(blocks))


_EDITS = pa.schema([("id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()), ("place", pa.int64())])
_EDIT_SCHEMA = "id bigint, step bigint, edit string, new_role string, place bigint"


@dataclass
class _Conversation:
    """Plans one conversation; of its turns only the places stay in memory."""

    id: int | None
    plan: EditPlan = field(default_factory=EditPlan)
    places: array = field(default_factory=lambda: array("q"))

    def edits(self) -> Iterator[pa.RecordBatch]:
        """One row per edit, with the place of the turn that it applies to."""
        rows, places, stands = [], iter(self.places), 0
        for step, edit in enumerate(self.plan.finish()):
            role = ("user", "assistant")[stands % 2] if edit in "IR" else None
            stands += edit in "IKR"
            rows.append({"id": self.id, "step": step, "edit": edit.replace("S", "K"), "new_role": role,
                         "place": None if edit == "I" else next(places)})
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, _EDITS)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _EDITS)


def _plan_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, from the roles and faults of its turns in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for conversation, place, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "place", "initial", "fault")), strict=True):
                if now is None or now.id != conversation:
                    if now:
                        yield from now.edits()
                    now = _Conversation(conversation)
                now.places.append(place)
                now.plan.add(initial, fault)
        if now:
            yield from now.edits()
    narrow = turns.select("id", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    return narrow.repartition("id").sortWithinPartitions("id", "place").mapInArrow(run, _EDIT_SCHEMA)


def _with_faults(turns: DataFrame) -> DataFrame:
    """The first fault of each turn: blank, duplicate of an earlier one, or truncated."""
    same = ["id", "role", "digest"]
    rows = turns.withColumn("digest", F.sha2("text", 256))
    first = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in same]).agg(F.min("place").alias("first"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return rows.join(first, match).select(*turns.columns, fault.alias("fault"))


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """Edit conversations so that user and assistant take turns, after at most one system turn.

    Turns are kept, given the other role, or deleted, and empty ones
    inserted; blank and repeated turns are always deleted.  The edits of a
    conversation are the cheapest that end with an assistant turn or leave
    nothing; of equally cheap ones, those whose initials come first.

    Returns one row per edit: the conversation, ``step`` (from 0), ``edit``
    (K, R, D or I), ``role`` and ``text`` after it, and of the turn it
    applies to ``turn``, ``old_role`` and ``fault`` (blank, duplicate,
    truncated or null); deleted turns show what they were.  Turn numbers may
    have gaps; null ones come first, and rows with equal numbers follow each
    other by role and text.  Null roles and texts are empty; rows with a null
    id form one conversation; other columns are ignored; an empty table gives
    an empty result.  Memory holds a few bytes for each turn of one
    conversation, never its texts.
    """
    rows = turns.select(F.col(id_column).cast("long").alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    # Written with their places: these must not change when a task runs again.
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")
    checked = stored(_with_faults(placed), "checked-turns")
    edits = _plan_edits(checked).withColumnRenamed("id", "_id").withColumnRenamed("place", "_place")
    joined = edits.join(checked, F.col("_place") == F.col("place"), "left")
    return joined.select(
        F.col("_id").alias(id_column), "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", F.col("role").alias("old_role"), "fault")


class _Report:
    """What was wrong with one conversation and how it reads now, from its edits in order."""

    def __init__(self, conversation: int | None):
        self.id, self.text, self.audit = conversation, hashlib.sha256(), bytearray()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first = self.last = self.before = None
        self.turns = 0
        self.started = False

    def add(self, edit: str, role: str, text: str, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.audit += edit.encode()
        self.counts["cost"] += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.counts["cost"] += CUT_OFF * (fault == "truncated")
            self.text.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if self.before is not None:
            self.counts["illegal"] += self.before[:1] + old_role[:1] not in _SOUND
        self.before = old_role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"id": self.id, "gaps": gaps, **self.counts, "audit": self.audit.decode(), "repaired_sha256": self.text.hexdigest()}


def report_repairs(edits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Per conversation: missing turn numbers, faults, neighbours whose roles do not fit, and its repair.

    ``edits`` is what ``repair_conversations`` returns.  ``audit`` lists the
    initials of the edits, and ``repaired_sha256`` digests the lines
    ``role:text`` that remain.  Rows stream through in order.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = pa.schema([("id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    schema = ", ".join(["id bigint", *[f"{c} bigint" for c in counts], "audit string", "repaired_sha256 string"])
    columns = ["edit", "role", "text", "turn", "old_role", "fault"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in sliced(batches):
            done = []
            for conversation, *values in zip(*(batch.column(c).to_pylist() for c in ("id", *columns)), strict=True):
                if now is None or now.id != conversation:
                    done += [now.row()] if now else []
                    now = _Report(conversation)
                now.add(*values)
            yield pa.RecordBatch.from_pylist(done, fields)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], fields)
    rows = edits.select(F.col(id_column).alias("id"), "step", *columns)
    return rows.repartition("id").sortWithinPartitions("id", "step").mapInArrow(run, schema).withColumnRenamed("id", id_column)
