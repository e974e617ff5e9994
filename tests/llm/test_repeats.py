"""Test suffix sorting against Python's sort, and repeat removal against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.llm import jobs
from tabsmith.llm.repeats import remove_repeats, deduplicate_text
from tabsmith.llm.suffix_sort import sort_suffixes
from tabsmith.llm.workers import SLICE_BYTES
from tests.llm import made_up


def brute_force_remove_repeats(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and retained bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return results


def removed(
    spark, texts: dict[int, str | None], **options
) -> dict[int, tuple[list, bytes]]:
    rows = remove_repeats(
        made_up.documents(spark, texts.values(), texts), **options
    ).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed], row.kept_bytes)
        for row in rows
    }


@settings(deadline=None, max_examples=150)
@given(st.randoms(use_true_random=True), st.integers(8, 60), st.integers(1, 40))
def test_suffix_sort_is_stable_within_buckets(rng, depth, period):
    data = bytearray(
        bytes(rng.choices(b"\x00\x01\x80\xff", k=period)) * (400 // period)
    )
    for _ in range(rng.randrange(12)):
        data[rng.randrange(len(data))] = rng.randrange(256)
    starts = rng.choices(range(len(data) - depth + 1), k=300)
    bucket_sizes = [1, 2, 0, 40, 257]
    keys = [
        (b, data[s : s + depth])
        for b, s in zip(np.repeat(range(5), bucket_sizes), starts)
    ]

    order, is_tied = sort_suffixes(
        np.array(data), np.array(starts), depth, np.array(bucket_sizes)
    )

    assert order.tolist() == sorted(range(300), key=keys.__getitem__)
    assert is_tied.tolist() == [
        False,
        *(keys[a] == keys[b] for a, b in zip(order, order[1:])),
    ]


@pytest.mark.parametrize("min_bytes, crowd", [(100, 4096), (100, 3), (8, 50), (27, 1)])
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, min_bytes, crowd
):
    rng = random.Random(1)
    original = made_up.generate_prose(rng, 300)
    passage = made_up.generate_prose(rng, 60)
    texts = [
        *made_up.EDGE_CASE_TEXTS * 2,
        *[original] * 8,
        *(
            made_up.replace_random_words(rng, original, n_edits)
            for n_edits in (1, 3, 10, 40)
        ),
        *(
            f"{made_up.generate_prose(rng, n)} {passage} {made_up.generate_prose(rng, 20 - n)}"
            for n in range(21)
        ),
        *(passage[:length] for length in range(80, 104)),
        made_up.generate_prose(rng, 40) * 3,
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    assert removed(
        spark, texts_by_id, min_bytes=min_bytes, crowd=crowd
    ) == brute_force_remove_repeats(texts_by_id, min_bytes)


def test_matches_require_min_length_within_one_document(spark):
    text = "".join(f"{number:04d}" for number in range(50))
    results = removed(
        spark, {1: text[:60], 2: text[60:], 3: text, 4: text[:99], 2**62: text[:100]}
    )
    spans = [results[doc_id][0] for doc_id in sorted(results)]
    assert spans == [[], [], [(60, 200)], [], [(0, 100)]]


def test_long_texts_are_fully_scanned(spark):
    rng = random.Random(2)
    text = made_up.generate_prose(rng, 170_000)
    assert len(text.encode()) > SLICE_BYTES
    texts = {
        1: f"{text} {text[5000:5400]}",
        2: made_up.replace_random_words(rng, text, 300),
        3: "z" * 100_000,
    }
    assert removed(spark, texts) == brute_force_remove_repeats(texts, 100)


def test_deduplication_drops_partial_characters_and_preserves_extra_columns(spark):
    # Both suffixes start with the same UTF-8 byte, so the removed span ends mid-character.
    shared_prefix = made_up.generate_prose(random.Random(3), 30)
    texts = [
        shared_prefix + "é",
        shared_prefix + "è!",
        None,
        "first",
        "second",
        "no id",
    ]
    docs = made_up.with_conflicting_columns(
        made_up.documents(spark, texts, [1, 2, 3, 4, 4, None]), "removed"
    )
    result = deduplicate_text(docs)
    rows = result.collect()
    assert result.columns == docs.columns
    assert {row.doc_id: row.text for row in rows} == {
        1: texts[0],
        2: "!",
        3: None,
        4: "first",
    }
    assert [row.removed for row in rows] == ["mine"] * 4
    made_up.assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, {}) == {}


def test_job_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in made_up.read_supplied_rows(corpus)}
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_remove_repeats(
            texts, 100
        ).items()
        for n_bytes in [len((texts[doc_id] or "").encode())]
    ]
    assert (
        sorted(map(tuple, jobs.repeated_passages(spark, corpus).collect())) == expected
    )
