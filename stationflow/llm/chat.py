"""Conversations as training windows: marked turns, a token budget and a loss mask."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import sliced
from stationflow.llm.tokens import token_counter

# A turn is "<|turn|>role\ntext<|end|>\n".
OPEN, CLOSE = "<|turn|>", "<|end|>\n"

# Strings with which chat templates steer a model: <|...|>, <s>, </s>, [INST],
# [/INST], <<SYS>> and <</SYS>>.  Inside a text they get a backslash after
# their first sign, and strings that already look escaped get one more.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)")
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)

WINDOW_SCHEMA = ("id bigint, window bigint, text string, repeated bigint, "
                 "loss array<struct<start:bigint,end:bigint>>, n_tokens bigint")
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WINDOW = pa.schema([("id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()),
                     ("loss", _LOSS), ("n_tokens", pa.int64())])


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> str:
    # A role stands on one line, so its own line breaks are written as \n.
    name = escape(role).replace("%", "%25").replace("\n", "%0A")
    return f"{OPEN}{name}\n{escape(text)}{CLOSE}"


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted window."""
    return [(unescape(m[1].replace("%0A", "\n").replace("%25", "%")), unescape(m[2])) for m in _TURN.finditer(text)]


@dataclass
class _Turn:
    text: str
    body: tuple[int, int] | None  # where the text to learn stands, if any
    start: int  # tokens of the conversation before this turn
    end: int  # and with it


@dataclass
class _Conversation:
    """Cuts one conversation, turn by turn, into windows of at most ``budget`` tokens.

    Every turn knows the running token sums around it, so the cost of any
    span of turns is one difference.  A new window opens with the system
    turn and the longest run of latest turns that fits ``history``.
    """

    id: int | None
    budget: int
    history: int
    system: _Turn | None = None
    turns: list[_Turn] = field(default_factory=list)
    repeated: int = 0
    number: int = 0
    total: int = 0

    def add(self, role: str, text: str, tokens: int) -> list[dict]:
        """Take the next turn; returns the window that it closes, if any."""
        shown = format_turn(role, text)
        body = (len(shown) - len(CLOSE) - len(escape(text)), len(shown) - len(CLOSE)) if role == "assistant" else None
        turn = _Turn(shown, body, self.total, self.total + tokens)
        self.total = turn.end
        if turn.start == 0 and role == "system":
            self.system = turn
            return []
        closed = []
        room = self.budget - (self.system.end if self.system else 0)
        if len(self.turns) > self.repeated and turn.end - self.turns[0].start > room:
            closed.append(self.window())
            spare = min(self.history, room - tokens)
            self.turns = self.turns[bisect_left(self.turns, turn.start - spare, key=lambda t: t.start):] if spare > 0 else []
            self.repeated = len(self.turns)
        self.turns.append(turn)
        return closed

    def window(self) -> dict:
        opening = [self.system] if self.system else []
        parts, loss, at = [], [], 0
        for i, turn in enumerate(opening + self.turns):
            if turn.body and i >= len(opening) + self.repeated:
                loss.append({"start": at + turn.body[0], "end": at + turn.body[1]})
            parts.append(turn.text)
            at += len(turn.text)
        self.number += 1
        return {"id": self.id, "window": self.number - 1, "text": "".join(parts), "loss": loss,
                "repeated": self.repeated + len(opening) * (self.number > 1),
                "n_tokens": sum(t.end - t.start for t in opening + self.turns)}


def _by_conversation(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("id").sortWithinPartitions("id", *order)


def format_conversations(turns: DataFrame, tokenizer_json: str, budget: int, history: int, id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Conversations as formatted windows of at most ``budget`` tokens.

    Windows cut between turns only, where the prefix sums of the turns'
    tokens reach the budget.  Each repeats the system turn and up to
    ``history`` tokens of the turns before it.  ``loss`` marks the assistant
    texts to learn: each once, in the first window that holds it.

    Returns ``id``, ``window`` (from 0), ``text``, ``repeated`` (turns that
    an earlier window held), ``loss`` (code points, end exclusive) and
    ``n_tokens``.  Rows stream through in order, so the length of a
    conversation needs no memory.  A turn longer than the budget fills a
    window of its own beside the system turn.  Null roles and texts are
    empty; null turn numbers come first; rows with equal numbers are ordered
    by role and text; repeated rows are turns each; rows with a null id form
    one conversation; other columns are ignored.
    """
    rows = turns.select(F.col(id_column).cast("long").alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_json)
        now = None
        for batch in sliced(batches):
            ids, roles, texts = (batch.column(c).to_pylist() for c in ("id", "role", "text"))
            shown = pa.array([format_turn(r, t) for r, t in zip(roles, texts, strict=True)], pa.string())
            tokens = count(pa.record_batch([batch.column("id"), shown], names=["id", "text"])).column("n_tokens").to_pylist()
            done = []
            for conversation, role, text, n in zip(ids, roles, texts, tokens, strict=True):
                if now is None or now.id != conversation:
                    done += [now.window()] if now else []
                    now = _Conversation(conversation, budget, history)
                done += now.add(role, text, n)
            yield pa.RecordBatch.from_pylist(done, _WINDOW)
        if now:
            yield pa.RecordBatch.from_pylist([now.window()], _WINDOW)
    return _by_conversation(rows, "turn", "role", "text").mapInArrow(run, WINDOW_SCHEMA)


class _Digest:
    """Running digests of one conversation as its windows are read back."""

    def __init__(self, conversation: int | None):
        self.id = conversation
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, repeated: int, loss: list[dict]) -> None:
        for role, body in read_turns(text)[repeated:]:
            self.turns.update(f"{role}\n{body}\n".encode())
            self.n_turns += 1
        for span in loss:
            target = unescape(text[span["start"]:span["end"]])
            self.loss.update(target.encode())
            self.loss_chars += len(target)
        self.formatted_chars += len(text)

    def row(self) -> dict:
        return {"id": self.id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars}


def read_back(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What the formatted windows of each conversation hold, to compare with its source.

    Turns are parsed from the text, without those that a window repeats;
    the loss digest covers all text under the loss mask.
    """
    schema = "id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    fields = pa.schema([(c, pa.string() if c.endswith("sha256") else pa.int64()) for c, _ in (f.split() for f in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in sliced(batches):
            done = []
            for row in batch.to_pylist():
                if now is None or now.id != row["id"]:
                    done += [now.row()] if now else []
                    now = _Digest(row["id"])
                now.add(row["text"], row["repeated"], row["loss"])
            yield pa.RecordBatch.from_pylist(done, fields)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], fields)
    return _by_conversation(windows, "window").mapInArrow(run, schema).withColumnRenamed("id", id_column)
