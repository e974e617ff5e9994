"""Test classification metrics and AUC against known values."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tabsmith.operators import curves, metrics
from tabsmith.sources.storage import create_small_dataframe
from tests.compare import assert_same_rows

PREDICTIONS = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 1), (0, 0), (0, 0), (2, 0)]
SCORES = [
    (1, 0.9),
    (0, 0.9),
    (1, 0.8),
    (1, 0.7),
    (0, 0.5),
    (1, 0.4),
    (0, 0.2),
    (0, 0.1),
]


@pytest.fixture
def scores(spark):
    invalid_rows = [(None, 0.3), (1, None), (2, 0.3)]
    return create_small_dataframe(
        spark, SCORES + invalid_rows, "label int, score double"
    )


@pytest.mark.parametrize("types", ["int int", "double int", "int double"])
def test_classes_are_compared_by_value(spark, types):
    df = create_small_dataframe(
        spark, PREDICTIONS, "label {}, prediction {}".format(*types.split())
    )
    assert sorted(metrics.class_report(df, classes=[9, 1]).collect()) == [
        (0, 2, 2, 2, 0.5, 0.5, 0.5),
        (1, 2, 2, 1, 0.5, 2 / 3, 4 / 7),
        (2, 0, 0, 1, 0, 0, 0),
        (9, 0, 0, 0, 0, 0, 0),
    ]
    assert metrics.accuracy(df).collect() == [(8, 0, 4, 0.5)]


def test_exact_auc_groups_tied_scores(scores):
    assert_same_rows(curves.exact_auc(scores).collect(), [(4, 4, 0.71875, 0.60625)])
    assert curves.exact_auc(scores.filter("label = 1")).collect() == [
        (4, 0, None, None)
    ]
    assert curves.exact_auc(scores.filter("label = 5")).collect() == [
        (0, 0, None, None)
    ]


def test_exact_auc_matches_builtin_spark_ml_evaluator(spark):
    df = spark.range(20_000).selectExpr(
        "double(pmod(hash(id), 3000) - 1000) AS score",
        "double(pmod(hash(id, 1), 4000) < score) AS label",
    )
    auc_row = curves.exact_auc(df).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for metric, auc in (
        ("areaUnderROC", auc_row.roc_auc),
        ("areaUnderPR", auc_row.pr_auc),
    ):
        assert auc == pytest.approx(
            evaluator.setMetricName(metric).evaluate(df), abs=1e-12
        )


def test_approximate_auc_is_within_reported_error_bound(spark):
    df = spark.range(60_000).selectExpr(
        "element_at(array('spread', 'rare', 'crowded', NULL), int(id % 4) + 1) AS model",
        "pmod(hash(id), 1000003) / 1000003D AS draw",
        "IF(model = 'crowded', 0.5 + draw * 1e-9, draw) AS score",
        "int(pmod(hash(id, 1), 1000) / 1000 < IF(model = 'rare', draw / 100, draw)) AS label",
    )
    exact = {row.model: row for row in curves.exact_auc(df, by=["model"]).collect()}
    estimated = {
        row.model: row for row in curves.approximate_areas(df, by=["model"]).collect()
    }
    assert estimated.keys() == exact.keys()
    assert estimated["crowded"].error_bound == 0 < estimated["spread"].error_bound
    for model, row in estimated.items():
        assert row.error_bound <= 0.005
        assert row[1:5] == pytest.approx(exact[model][1:], abs=row.error_bound + 1e-12)


def test_best_threshold_maximizes_f1(scores):
    assert curves.best_f1_threshold(scores).collect() == [(0.4, 4, 2, 0, 0.8)]


def test_sweep_includes_thresholds_outside_score_range(scores):
    sweep_df = metrics.threshold_sweep(scores, [0.7, -1, 0.75, 0.76, 2, 3])
    assert sorted(sweep_df.select("threshold", "tp", "fp", "fn", "tn").collect()) == [
        (-1, 4, 4, 0, 0),
        (0.7, 3, 1, 1, 3),
        (0.75, 2, 1, 2, 3),
        (0.76, 2, 1, 2, 3),
        (2, 0, 0, 4, 4),
        (3, 0, 0, 4, 4),
    ]
