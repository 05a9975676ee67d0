"""Conversations as training text, by a declarative template.

A finite-state machine over roles checks the order of turns.  Each turn becomes
segments of text that say whether the loss counts them.  Strings that look like
the template's own marks are escaped inside roles and texts, so the output can
be read back exactly.  Conversations are streamed turn by turn: however long
one is, a task holds a single turn of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAK = "<|br|>"
START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are marked, which role may follow which, and whose text is learned.

    Marks begin with ``<|``.  ``order`` maps a state, which is ``start`` or the
    last role, to the roles that may come next; ``ends`` are the states in which
    a conversation may stop.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    ends: frozenset[str] = frozenset({"assistant"})
    order: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def __post_init__(self):
        if not (self.opening.startswith("<|") and self.closing.startswith("<|")):
            raise ValueError("marks begin with <|")


def escape(text: str) -> str:
    """Puts one more backslash into each ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


SEGMENTS = "conv_id long, position long, text string, loss boolean, error string"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id``, ``position``, ``text``, ``loss`` and ``error`` of each segment.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by
    ``turn`` (null first), then role and text, so repeated rows are turns of
    their own.  A null role or text is empty, and rows without ``conv_id`` are
    one conversation.  ``error`` tells of a turn that the template's order
    forbids, or of a conversation that stops too early, at the segment where it
    shows; such turns are formatted all the same.  A conversation's segments,
    joined by position, are its training text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), START, 0
        for batch in batches:
            out: list[tuple] = []
            for conv, role, text, last in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text", "last"))):
                if conv != current:
                    current, state, position = conv, START, 0
                role, text = role or "", text or ""
                error = None if role in template.order.get(state, ()) else f"{role or 'no role'} after {state}"
                state = role
                head = template.opening + escape(role).replace("\n", BREAK) + "\n"
                early = f"ends after {role or 'no role'}" if last and role not in template.ends else None
                out.append((conv, position, head, False, error))
                out.append((conv, position + 1, escape(text), role in template.learned, None))
                out.append((conv, position + 2, template.closing, False, early))
                position += 3
            names = ["conv_id", "position", "text", "loss", "error"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string()]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    order = "partition by conv_id order by turn, role, text"
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "role", "text", F.expr(f"lead(1) over ({order}) is null").alias("last")
    )
    return rows.mapInArrow(run, SEGMENTS)


SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, error string"
)


class _Reader:
    """Digests of one conversation, read back from its formatted text."""

    def __init__(self, conv, template: Template):
        self.conv, self.closing, self.error, self.held = conv, template.closing, None, ""
        self.turn = re.compile(re.escape(template.opening) + r"([^\n]*)\n(.*)" + re.escape(template.closing), re.DOTALL)
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, loss: bool, error: str | None) -> None:
        self.held += text
        self.chars += len(text)
        self.error = self.error or error
        if loss:
            learned = unescape(text)
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        if self.held.endswith(self.closing):
            role, said = self.turn.fullmatch(self.held).groups()
            self.turns.update(f"{unescape(role.replace(BREAK, chr(10)))}\n{unescape(said)}\n".encode())
            self.n_turns += 1
            self.held = ""

    def row(self) -> dict:
        return {
            "conv_id": self.conv, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars, "error": self.error,
        }


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, read from its segments alone: its turns, what
    the loss counts (lengths in characters, SHA-256 digests), the length of the
    formatted text and the first error."""
    schema = pa.schema(
        [(n, pa.string() if n.endswith("sha256") or n == "error" else pa.int64()) for n in (x.split()[0] for x in SUMMARY.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv, text, loss, error in zip(*(batch[name].to_pylist() for name in ("conv_id", "text", "loss", "error"))):
                if reader is None or conv != reader.conv:
                    done += [reader.row()] if reader else []
                    reader = _Reader(conv, template)
                reader.add(text, loss, error)
            yield pa.RecordBatch.from_pylist(done, schema)
        if reader:
            yield pa.RecordBatch.from_pylist([reader.row()], schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "text", "loss", "error").mapInArrow(run, SUMMARY)
