"""Test water-filling allocation against hand-computed targets, and sampling to those targets."""

from collections import Counter, defaultdict

import pytest

from tabsmith.llm import jobs
from tabsmith.llm.mixing import Mixture, allocate_budget
from tabsmith.sources.storage import create_small_dataframe
from tests.llm import made_up


def brute_force_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 2 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap
    return capped


def make_weights_df(spark, weights: dict):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


@pytest.mark.parametrize(
    "budget, expected",
    [
        (16, [10, 4, 2, 0, 0]),
        (80, [20, 40, 20, 0, 0]),
        (200, [20, 60, 120, 0, 0]),
        (9999, [20, 60, 2000, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, expected):
    sources = [(10, 5), (30, 2), (1000, 1), (0, 5), (50, 0)]
    allocations = allocate_budget(
        create_small_dataframe(spark, sources, "source_size bigint, weight int"),
        budget,
        2,
    )
    assert [row.target for row in allocations.collect()] == pytest.approx(expected)


def test_skewed_source_meets_target_regardless_of_partitioning(spark, no_broadcast):
    source_expr = (
        "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'small' END AS source"
    )
    docs = spark.range(50_000).selectExpr("id AS doc_id", source_expr, "10L AS size")
    weights = make_weights_df(spark, {"hot": 2, "small": 8, None: 1})
    mixture = Mixture.fit(docs, weights, budget=335_000, max_epochs=2.5)
    sample_counts = Counter(map(tuple, mixture.apply(docs).collect()))

    copies = Counter((source, count) for (_, source, _), count in sample_counts.items())
    expected_small = {("small", 2): 2500, ("small", 3): 2500}
    expected_null = {(None, 1): 3000, (None, 2): 2000}
    assert copies == {("hot", 1): 14_000, **expected_small, **expected_null}
    refitted = Mixture.fit(docs.repartition(3), weights, 335_000, 2.5)
    assert set(refitted.sources.collect()) == set(mixture.sources.collect())


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 2),
        (2, "a", None),
        (3, "blank", 0),
        (4, "unweighted", 7),
        (5, "negative", 7),
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, source string, size bigint"
    )
    docs = made_up.with_conflicting_columns(docs, "copies", "target")
    mixture = Mixture.fit(
        docs, make_weights_df(spark, {"a": 1, "blank": 1, "negative": -1}), 99, 2
    )
    mixed = mixture.apply(docs).collect()
    assert Counter(row[:3] for row in mixed) == Counter(rows[:4] * 2)
    assert {(row.copies, row.target) for row in mixed} == {("mine", "mine")}
    made_up.assert_extra_columns_preserved(mixed)
    planned = Counter(
        (row.copies, row.target) for row in mixture.with_copies(docs).collect()
    )
    assert planned == {(2, 20): 4, (0, 0): 3}


def test_word_counts_cover_full_text(spark):
    texts = [*made_up.EDGE_CASE_TEXTS, "word " * 400_000]
    word_counts = sorted(
        jobs.compute_word_counts(made_up.documents(spark, texts)).collect()
    )
    assert [row.size for row in word_counts] == [
        len(made_up.tokenize_words(text)) for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    word_counts = jobs.compute_word_counts(made_up.documents(spark, []))
    assert jobs.plan_mixture(word_counts).with_copies(word_counts).collect() == []


def test_job_meets_each_target_within_half_a_document(spark, corpus):
    by_source = defaultdict(list)
    for row in jobs.source_mix(spark, corpus).collect():
        by_source[row.source].append(row)
    sizes = Counter()
    for doc in made_up.read_supplied_rows(corpus):
        sizes[doc["source"]] += len(made_up.tokenize_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }

    for source, target in brute_force_targets(
        sizes, weights, 1.5 * sizes.total()
    ).items():
        rows = by_source[source]
        [reported] = {(row.source_size, row.target) for row in rows}
        assert reported == (sizes[source], pytest.approx(target))
        abs_error = abs(sum(row.taken for row in rows) - target)
        assert abs_error <= min(max(row.size for row in rows) / 2, 0.04 * target)
        assert max(row.copies for row in rows) <= min(
            2, min(row.copies for row in rows) + 1
        )
