"""Reconstruct conversations from an event log and render them for training.

The log has columns ``conv_id, turn, seq, kind, role, text``. Each event applies to one ``turn`` of
its conversation, and ``seq`` orders the events within a turn:

========== ================================================================
message    opens a message and finalizes any open message in this turn
delta      appends streamed text to the open message
edit       replaces its text
regenerate discards its text and restarts it, usually followed by deltas
delete     deletes it; any later deltas for it are ignored
========== ================================================================
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, expr, lit

from tabsmith.llm.corpus import text_or_empty
from tabsmith.llm.workers import ColumnBatch, map_batches

EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
TURNS_PER_SECTION = 256

_START, _END = "<|im_start|>", "<|im_end|>"
_TURN_PATTERN = re.compile(
    rf"{re.escape(_START)}([^\n]*)\n(.*?){re.escape(_END)}\n", re.DOTALL
)
_ROWS_PER_BATCH = 64
_PARTS_SCHEMA = """
    conv_id bigint, section bigint, part int, n_turns bigint, formatted string,
    loss_spans array<struct<start: int, end: int>>"""


class Message(NamedTuple):
    """The final role and text of a message after all its events are applied."""

    role: str
    text: str


class ChatEvent(NamedTuple):
    """An event log row, plus the ``section`` that its turn belongs to."""

    conv_id: int | None
    section: int | None
    turn: int | None
    kind: str
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML template. A turn is ``<|im_start|>role``, newline, text, ``<|im_end|>``, newline.

    The loss mask covers text from ``trained_roles``, plus end markers if ``train_on_end`` is set.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as code point offsets."""
        turns, spans, offset = [], [], 0
        for role, text in messages:
            header = f"{_START}{quote(role)}\n"
            body = escape_markers(text)
            start = offset + len(header)
            if role in self.trained_roles:
                spans.append((start, start + len(body) + len(_END) * self.train_on_end))
            turns.append(f"{header}{body}{_END}\n")
            offset += len(turns[-1])
        return "".join(turns), spans

    @staticmethod
    def parse(formatted: str) -> list[Message]:
        """Parse rendered text back into the exact original messages."""
        return [
            Message(unquote(role), unescape_markers(body))
            for role, body in _TURN_PATTERN.findall(formatted)
        ]


def escape_markers(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` to prevent marker injection."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_markers(text: str) -> str:
    """Reverse ``escape_markers``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id, turn, role, text``) to one message event per row."""
    return turns.selectExpr(
        "conv_id", "turn", "0L AS seq", "'message' AS kind", "role", "text"
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = TURNS_PER_SECTION,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Replay and render an event log as ``conv_id, section, part, n_turns, formatted, loss_spans``.

    A typical conversation produces one row. Long ones are distributed across tasks in sections of
    ``section_turns`` turns, and a row ends after the turn that makes it exceed ``part_chars``.
    Concatenating rows by ``section`` (nulls last) and ``part`` gives the full conversation. A single
    task emits all rows of a section, consecutively and in order.

    A null role or text is treated as empty, null ``conv_id`` values form a separate conversation,
    and a null turn or ``seq`` sorts last. Events with an unknown or null kind are ignored. Events
    are not deduplicated. Ties are broken by ``EVENT_KINDS`` order, then role and text. An event with
    no open message opens one. A conversation whose messages are all deleted produces no rows.
    """
    if min(section_turns, part_chars) < 1:
        raise ValueError("section_turns and part_chars must be positive")
    kind_rank = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sort_keys = asc_nulls_last("turn"), asc_nulls_last("seq"), kind_rank
    sorted_events = (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .select(
            *(col(name).cast("bigint") for name in ("conv_id", "turn")),
            expr(f"turn div {section_turns}").alias("section"),
            "seq",
            "kind",
            *(text_or_empty(name).alias(name) for name in ("role", "text")),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", *sort_keys, "role", "text")
        .select(*ChatEvent._fields)
    )
    return map_batches(
        sorted_events, partial(_format_sections, template, part_chars), _PARTS_SCHEMA
    )


def fold(events: Iterable[ChatEvent]) -> Iterator[Message]:
    """Replay a conversation's sorted events, buffering one message at a time."""
    for _, turn_events in groupby(events, attrgetter("turn")):
        role, chunks, is_deleted = "", [], False
        for event in turn_events:
            if event.kind == "message":
                if chunks:
                    yield Message(role, "".join(chunks))
                role = ""
            role = role or event.role
            if event.kind == "delete":
                chunks, is_deleted = [], True
            elif event.kind != "delta":
                chunks, is_deleted = [event.text], False
            elif not is_deleted:
                chunks.append(event.text)
        if chunks:
            yield Message(role, "".join(chunks))


def _format_sections(
    template: ChatTemplate, part_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    events = (
        event
        for batch in batches
        for event in map(ChatEvent, *batch.to_pydict().values())
    )
    rows = (
        (*section_key, part_index, len(messages), *template.render(messages))
        for section_key, section_events in groupby(
            events, attrgetter("conv_id", "section")
        )
        for part_index, messages in enumerate(
            _split_into_parts(fold(section_events), part_chars)
        )
    )
    columns = "conv_id", "section", "part", "n_turns", "formatted", "loss_spans"
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield dict(zip(columns, zip(*batch)))


def _split_into_parts(
    messages: Iterable[Message], part_chars: int
) -> Iterator[list[Message]]:
    part, length = [], 0
    for message in messages:
        part.append(message)
        length += len(_START) + len(message.role) + len(message.text) + len(_END)
        if length > part_chars:
            yield part
            part, length = [], 0
    if part:
        yield part
