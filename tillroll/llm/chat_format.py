"""Chat formatting whose output can always be read back.

A turn is written as

    ### role: text</turn>

and the turns of a conversation follow one another, each on a new line.  A text
may itself contain such marks.  After writing a turn, a deterministic parser
reads it back; if the turn that it finds is not the one that was written, the
conflicting part is escaped with backslashes and the turn is written again.
Texts without conflicts stay exactly as they are.

In the parser a backslash before a mark or before another backslash is an
escape; any other backslash is text.  Marks are ``### ``, ``</turn>`` and, in a
role, ``: ``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, AFTER_ROLE, END = "### ", ": ", "</turn>"

_escape_text = re.compile(r"\\|### |</turn>")
_escape_role = re.compile(r"\\|### |</turn>|: ")
_text_token = re.compile(r"\\(\\|### |</turn>)|(### )|(</turn>)")
_role_token = re.compile(r"\\(\\|### |</turn>|: )|(: )|(### |</turn>)")


class Turn(NamedTuple):
    role: str
    text: str


class Read(NamedTuple):
    """A turn read from formatted text: where its text begins and ends, and where the turn ends."""

    turn: Turn
    text_start: int
    text_end: int
    end: int


def _until(token: re.Pattern, stop: int, formatted: str, at: int) -> tuple[str, int, int] | None:
    """Unescaped text up to the mark of group ``stop``; its start and end. None if out of place."""
    parts = []
    for found in token.finditer(formatted, at):
        parts.append(formatted[at:found.start()])
        at = found.end()
        if found[1] is not None:
            parts.append(found[1])
        elif found[stop] is not None:
            return "".join(parts), found.start(), found.end()
        else:
            return None
    return None


def parse_turn(formatted: str, at: int = 0) -> Read | None:
    """Read the turn that begins at ``at``; None if there is no well-formed turn."""
    if not formatted.startswith(BEGIN, at):
        return None
    if (role := _until(_role_token, 2, formatted, at + len(BEGIN))) is None:
        return None
    if (text := _until(_text_token, 3, formatted, role[2])) is None:
        return None
    if formatted[text[2]:text[2] + 1] != "\n":
        return None
    return Read(Turn(role[0], text[0]), role[2], text[1], text[2] + 1)


def parse_conversation(formatted: str) -> list[Read]:
    """All turns of a formatted conversation."""
    found, at = [], 0
    while at < len(formatted):
        if (read := parse_turn(formatted, at)) is None:
            raise ValueError(f"no turn begins at character {at}")
        found.append(read)
        at = read.end
    return found


def format_turn(turn: Turn) -> str:
    """Write a turn so that the parser reads exactly this turn back."""
    escape = lambda pattern, part: pattern.sub(lambda found: "\\" + found[0], part)
    role, text = turn
    while True:
        formatted = f"{BEGIN}{role}{AFTER_ROLE}{text}{END}\n"
        read = parse_turn(formatted)
        if read is not None and read.turn == turn and read.end == len(formatted):
            return formatted
        # Escape the part in conflict; if the role was read as it is, that is the text.
        if role == turn.role and (read is None or read.turn.role != turn.role) and \
                _escape_role.search(role):
            role = escape(_escape_role, turn.role)
        else:
            text = escape(_escape_text, turn.text)


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Formatted turns in order: conv_id, formatted, and the loss mask as loss_start, loss_end.

    Rows of one conversation come together in the order of ``turn`` (null
    last; ties by role and text), so their ``formatted`` texts joined are the
    conversation.  The mask covers the text of ``learned_role`` as offsets in
    ``formatted`` and is null for other roles.  Null roles and texts count as
    empty, a null conv_id is a conversation of its own, repeated rows are
    turns of their own, and other columns are ignored.  Turns stream through
    the tasks one by one, however long a conversation is.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, text in zip(batch.column("role").to_pylist(),
                                  batch.column("text").to_pylist()):
                formatted = format_turn(Turn(role or "", text or ""))
                read = parse_turn(formatted)
                mask = (read.text_start, read.text_end) if role == learned_role else (None, None)
                rows.append((formatted, *mask))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                ["conv_id", "formatted", "loss_start", "loss_end"])

    ordered = (turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        write, "conv_id bigint, formatted string, loss_start bigint, loss_end bigint")


class _Digest:
    """Running digests of one conversation, taken from its formatted turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for read in parse_conversation(formatted):
            self.turns += 1
            self.all.update(f"{read.turn.role}\n{read.turn.text}\n".encode())
        if start is not None:
            text, _, _ = _until(_text_token, 3, formatted[:end] + END, start)
            self.learned += len(text)
            self.loss.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.learned,
                self.loss.hexdigest(), self.chars)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, their digest, and the loss text.

    ``turns_sha256`` is taken over role, newline, text, newline of every turn,
    ``loss_sha256`` over the text under the loss mask.  See ``format_turns``
    for nulls, ties and repeated rows; an empty table gives an empty result.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        now, done = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(*turn)
            if done:
                yield batch_of(done)
                done = []
        if now:
            yield batch_of([now.row()])

    return format_turns(turns).mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                "loss_sha256 string, formatted_chars bigint")
