"""Chat formatting that is proved by reading it back.

A conversation is written as turns, ``<|im_start|>role``, a line break, the
text, ``<|im_end|>`` and a line break. Texts may hold these control strings
themselves. So every turn is parsed again right after it is written, by the
same deterministic grammar that readers use; where the parser doesn't return
the very turn that went in, its conflicting parts are escaped until it does.
Texts without conflicts are written exactly as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import materialise

START, END = "<|im_start|>", "<|im_end|>"
#: Roles whose texts a model learns to write.
LEARNT_ROLES = ("assistant",)


@dataclass
class Turn:
    role: str
    text: str
    start: int  # of the written text, escapes included
    end: int


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, however many stand there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends with its line, so its own line breaks are spelt out."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    plain = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], role)
    return unescape(plain)


def parse(formatted: str) -> list[Turn]:
    """Read the turns of a formatted conversation; anything else than turns is an error."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, line + 1)
        if not formatted.startswith(START, at) or line < 0 or end < 0:
            raise ValueError(f"no turn at character {at}")
        role, text = formatted[at + len(START) : line], formatted[line + 1 : end]
        if START in text or not formatted.startswith("\n", end + len(END)):
            raise ValueError(f"a control string inside the turn at character {at}")
        turns.append(Turn(unescape_role(role), unescape(text), line + 1, end))
        at = end + len(END) + 1
    return turns


def write_turn(role: str, text: str) -> str:
    """The turn as it is, or escaped where the parser would not give it back."""
    for written_role, written in (
        (role, text), (role, escape(text)), (escape_role(role), text), (escape_role(role), escape(text)),
    ):
        formatted = f"{START}{written_role}\n{written}{END}\n"
        try:
            turns = parse(formatted)
        except ValueError:
            continue
        if [(turn.role, turn.text) for turn in turns] == [(role, text)]:
            return formatted
    raise AssertionError("an escaped turn always reads back")


def _write_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
    written, starts, ends = [], [], []
    for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
        formatted = write_turn(role or "", text or "")
        (turn,) = parse(formatted)
        learnt = turn.role in LEARNT_ROLES
        written.append(formatted)
        starts.append(turn.start if learnt else 0)
        ends.append(turn.end if learnt else 0)
    return pa.StructArray.from_arrays(
        [pa.array(written, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        names=["formatted", "loss_start", "loss_end"])


def format_turns(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Write every turn: ``id_col``, ``turn_col``, ``formatted``, ``loss_start``, ``loss_end``.

    A conversation is its turns' ``formatted`` texts one after another, in the
    order of ``turn_col``. Characters ``loss_start`` to ``loss_end`` of a turn
    are under the loss mask; both are 0 where nothing is. Null roles and texts
    are written as empty ones. Turns are written independently of each other,
    so a conversation of any length is spread over all tasks.
    """
    written = T.StructType([
        T.StructField("formatted", T.StringType()),
        T.StructField("loss_start", T.IntegerType()),
        T.StructField("loss_end", T.IntegerType())])
    write = F.arrow_udf(_write_turns, returnType=written).asNondeterministic()
    return conversations.select(
        F.col(id_col), F.col(turn_col), write(F.col(role_col), F.col(text_col)).alias("w")).select(
        id_col, turn_col, "w.*")


@dataclass
class _Reading:
    """Running digests of the conversation that is being read."""

    conversation: object
    turns: int = 0
    loss_chars: int = 0
    chars: int = 0

    def __post_init__(self) -> None:
        self.turn_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        self.chars += len(formatted)
        for turn in parse(formatted):
            self.turns += 1
            self.turn_digest.update(f"{turn.role}\n{turn.text}\n".encode())
        learnt = unescape(formatted[loss_start:loss_end])
        self.loss_chars += len(learnt)
        self.loss_digest.update(learnt.encode())

    def row(self) -> tuple:
        return (self.conversation, self.turns, self.turn_digest.hexdigest(), self.loss_chars,
                self.loss_digest.hexdigest(), self.chars)


def _read_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations come turn by turn, so that only one turn has to be held at a time."""
    current, kind = None, pa.int64()

    def out(reading: _Reading) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([value], of) for value, of in zip(reading.row(), types, strict=True)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        columns = (batch.column(name).to_pylist() for name in (
            "conv_id", "formatted", "loss_start", "loss_end"))
        for conversation, formatted, start, end in zip(*columns, strict=True):
            if current is None or current.conversation != conversation:
                if current is not None:
                    yield out(current)
                current = _Reading(conversation)
            current.add(formatted, start, end)
    if current is not None:
        yield out(current)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Write all conversations, read the written turns back, and sum each conversation up.

    Per ``conv_id``: its turns and their digest, the length and digest of all
    text under the loss mask, and the formatted length. Rows that repeat a turn
    count as turns of their own, ordered by their written form; rows without an
    id form one conversation.
    """
    written = materialise(format_turns(conversations))
    kind = T.StructType([
        T.StructField("conv_id", written.schema["conv_id"].dataType),
        T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType())])
    in_order = written.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _read_conversations, kind)
