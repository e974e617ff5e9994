"""Test event log replay and lossless chat template round trips. All turns are synthetic."""

import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabsmith.llm import jobs
from tabsmith.llm.chat import (
    Message,
    ChatTemplate,
    turns_to_events,
    format_conversations,
    unescape_markers,
)
from tabsmith.llm.corpus import SCHEMAS
from tabsmith.sources.storage import create_small_dataframe
from tests.llm import made_up

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
adversarial_text = st.lists(
    st.sampled_from(["<|im_start|>", "<|im_end|>", *"<|\\\n%é🙂a"])
).map("".join)


def build_conversations(events, **options) -> dict[int | None, list[tuple[str, str]]]:
    rows = format_conversations(events, **options).collect()
    conversations = {}
    for row in sorted(
        rows, key=lambda row: (row.section is None, row.section, row.part)
    ):
        assert len(turns := ChatTemplate.parse(row.formatted)) == row.n_turns
        conversations.setdefault(row.conv_id, []).extend(turns)
    return conversations


@given(
    st.lists(
        st.builds(Message, st.just("assistant") | adversarial_text, adversarial_text)
    )
)
def test_text_and_role_cannot_inject_markers(messages):
    formatted, spans = ChatTemplate().render(messages)
    assert ChatTemplate.parse(formatted) == messages
    assert formatted.count("<|") == 2 * len(messages)
    assistant_texts = [text for role, text in messages if role == "assistant"]
    assert [
        unescape_markers(formatted[start:end]) for start, end in spans
    ] == assistant_texts


def test_template_renders_text_and_loss_spans():
    messages = [Message("user", "a\\b"), Message("assistant", "<|x|>")]
    formatted, [(start, end)] = ChatTemplate(train_on_end=True).render(messages)
    assert formatted == (
        "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\n<\\|x|><|im_end|>\n"
    )
    assert formatted[start:end] == "<\\|x|><|im_end|>"


def test_out_of_order_events_resolve_to_final_messages(spark):
    log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Wrong "),
        (1, "delta", None, "answer"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (1, "typing", None, "ignored"),
        (1, None, None, "ignored"),
        (1, "delta", None, "there"),
        (2, "message", "user", "Never mind"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delta", "assistant", "Unopened"),
    ]
    rows = [(7, turn, seq, *event) for seq, (turn, *event) in enumerate(log)]
    rows += [(8, 0, 0, "message", "user", "gone"), (8, 0, 0, "delete", None, None)]
    random.Random(1).shuffle(rows)
    expected = [("user", "Hello"), ("assistant", "Hi there"), ("assistant", "Unopened")]
    assert build_conversations(create_small_dataframe(spark, rows, EVENT_SCHEMA)) == {
        7: expected
    }


def test_preserves_turns_with_nulls_ties_and_duplicates(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (None, 0, "assistant", ""),
    ]
    events = turns_to_events(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"])
    )
    extra_columns = {
        name: lit("mine") for name in ("section", "part", "n_turns", "formatted")
    }
    assert build_conversations(events.withColumns(extra_columns)) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "")],
    }


def test_splits_large_conversation_without_losing_turns(spark):
    texts = [f"turn {turn}" for turn in range(3000)]
    texts[1234] = "long " * 400_000
    turns = [(1, turn - 5, "user", text) for turn, text in enumerate(texts)]
    events = turns_to_events(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"])
    )
    assert build_conversations(events, part_chars=2000) == {
        1: [("user", text) for text in texts]
    }
    assert format_conversations(events).select("section").distinct().count() == 12


def test_section_rows_are_contiguous_and_ordered(spark):
    turns = [(turn % 7, turn, "user", f"turn {turn}") for turn in range(1000)]
    events = turns_to_events(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"])
    )
    rows = format_conversations(events, part_chars=100).collect()
    sections = groupby(rows, lambda row: (row.conv_id, row.section))
    section_parts = [[row.part for row in section] for _, section in sections]
    assert len(section_parts) == 7 * 4
    assert all(
        len(parts) > 1 and parts == list(range(len(parts))) for parts in section_parts
    )


def test_empty_log_returns_no_conversations(spark):
    assert build_conversations(create_small_dataframe(spark, [], EVENT_SCHEMA)) == {}


def test_job_renders_every_turn(spark, corpus):
    rows = sorted(jobs.formatted_conversations(spark, corpus).collect())
    turns = sorted(
        tuple(turn.values())
        for turn in made_up.read_supplied_rows(corpus, "conversations")
    )
    parsed = [
        (row.conv_id, *message)
        for row in rows
        for message in ChatTemplate.parse(row.formatted)
    ]
    assert parsed == [(conv_id, role, text) for conv_id, _, role, text in turns]
