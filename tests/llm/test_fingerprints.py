"""Test bottom-k sketches against the full shingle sets."""

import random

import pytest
from pyspark.sql.functions import expr

from tabsmith.llm import jobs
from tabsmith.llm.fingerprints import BottomK, from_fingerprint
from tabsmith.sources.storage import create_small_dataframe
from tests.llm import made_up


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = made_up.tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarity(spark, sketcher: BottomK, pairs: list[tuple]) -> list[tuple]:
    """Estimate Jaccard similarity, containment and the first text's shingle set size per pair."""
    texts = create_small_dataframe(spark, pairs, "a string, b string")
    sketches = texts.select(
        sketcher.sketch("a").alias("a"), sketcher.sketch("b").alias("b")
    )
    similarities = sketcher.resemblance("a", "b"), sketcher.containment("a", "b")
    estimates = *similarities, sketcher.distinct_count("a")
    return [tuple(row) for row in sketches.select(*estimates).collect()]


def compute_exact_similarity(a: str, b: str) -> tuple[float, float, int]:
    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y), len(x & y) / len(x), len(x)


def test_similarity_is_exact_for_small_sets(spark):
    rng = random.Random(1)
    texts = [made_up.generate_prose(rng, n) for n in (8, 30, 120)]
    pairs = [(text, made_up.replace_random_words(rng, text, 2)) for text in texts]
    pairs += [
        ("ab c", "a bc"),
        ("a b", "b a"),
        ("a  b\n", "a b"),
        ("x " * 900, "x " * 5),
    ]
    assert estimate_similarity(spark, BottomK(), pairs) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    rng = random.Random(2)
    text = made_up.generate_prose(rng, 30_000)
    half = text[len(text) // 2 :]
    pairs = [
        (text, made_up.replace_random_words(rng, text, 1500)),
        (half, text),
        (text, half),
        (text, text),
    ]
    for pair, actual in zip(pairs, estimate_similarity(spark, BottomK(k=1024), pairs)):
        assert actual[:2] == pytest.approx(
            compute_exact_similarity(*pair)[:2], abs=0.05
        )
        assert actual[2] == pytest.approx(compute_exact_similarity(*pair)[2], rel=0.1)


def test_blank_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, " \n"), ("", "word"), ("word", None)]
    assert estimate_similarity(spark, BottomK(), pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_merged_partial_sketches_match_full_sketch(spark):
    rng = random.Random(3)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *(made_up.generate_prose(rng, 90) for _ in range(9)),
    ]
    docs = made_up.documents(spark, texts * 2)
    docs = docs.withColumn(
        "source", expr("IF(text = '', 'blank', nullif(source, 'source0'))")
    )
    sketcher = BottomK(k=16, part_shingles=7)
    sketched = sketcher.fingerprint(docs).withColumn(
        "all", BottomK(k=10_000).sketch("text")
    )
    rows = sketched.collect()
    assert [len(row.all) for row in rows] == [len(shingles(row.text)) for row in rows]
    assert [row.sketch for row in rows] == [row.all[:16] for row in rows]

    expected = {
        source: sorted(
            {value for row in rows if row.source == source for value in row.all}
        )[:16]
        for source in (None, "blank", "source1", "source2")
    }
    assert dict(sketcher.merge_by(sketched, ["source"]).collect()) == expected


def test_fingerprints_depend_only_on_text_and_round_trip(spark):
    docs = made_up.documents(
        spark, made_up.EDGE_CASE_TEXTS * 2, [None, 1] * len(made_up.EDGE_CASE_TEXTS)
    )
    result = BottomK().fingerprint(
        made_up.with_conflicting_columns(docs, "sketch", "fingerprint")
    )
    rows = result.withColumn("read", from_fingerprint("fingerprint")).collect()
    assert len(rows) == 2 * len({(row.text, row.fingerprint) for row in rows})
    assert all(row.read == row.sketch for row in rows)
    made_up.assert_extra_columns_preserved(rows)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_rows(spark):
    sketched = BottomK().fingerprint(made_up.documents(spark, []))
    assert (
        sketched.collect() == BottomK().merge_by(sketched, ["source"]).collect() == []
    )


def test_job_shingle_count_estimates_are_unbiased(spark, corpus):
    actual = {
        row.doc_id: row for row in jobs.document_fingerprints(spark, corpus).collect()
    }
    exact_counts = {
        doc["doc_id"]: len(shingles(doc["text"]))
        for doc in made_up.read_supplied_rows(corpus)
    }
    assert all(
        actual[i].n_shingles == pytest.approx(n, rel=0.45)
        for i, n in exact_counts.items()
    )
    total = sum(row.n_shingles for row in actual.values())
    assert total == pytest.approx(sum(exact_counts.values()), rel=0.02)
