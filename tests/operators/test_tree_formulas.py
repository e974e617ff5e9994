"""Tests that tree models inlined as SQL expressions produce exactly the same scores as MLlib."""

import pytest

from tabsmith.operators import estimators, tree_formulas
from tabsmith.operators.classifier import fit_classifier
from tabsmith.operators.encoding import Predictors

PREDICTORS = Predictors(["the.x", "y"], ["flag"], ["kind"])


@pytest.fixture
def rows(spark):
    return spark.range(0, 2_000, 1, 2).selectExpr(
        "hash(id) % 500 AS `the.x`",
        "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE hash(id, 1) / 3 END AS y",
        "id % 2 = 0 AS flag",
        "IF(id % 70 = 0, NULL, string(id % 5)) AS kind",
        "`the.x` + 100 * (id % 5) + 200 * int(flag) + hash(id, 2) % 400 AS signal",
        "int(signal > 400) AS label",
        "10 * (label + int(signal > 0)) AS grade",
    )


@pytest.mark.parametrize(
    ("estimator", "label", "threshold"),
    [
        (estimators.random_forest, "label", 0.3),
        (estimators.random_forest, "grade", None),
        (estimators.decision_tree, "grade", None),
    ],
)
def test_inlined_tree_scores_match_mllib(rows, estimator, label, threshold):
    classifier = fit_classifier(
        rows.filter("kind != '2'"), PREDICTORS, estimator(), label, None
    )
    inlined_df = classifier.score(rows, threshold, inline_trees=True)
    assert "UDF" not in inlined_df._jdf.queryExecution().executedPlan().toString()
    mllib_df = classifier.score(rows, threshold)
    assert inlined_df.drop("y").collect() == mllib_df.drop("y").collect()


def test_model_with_class_thresholds_cannot_be_inlined(rows):
    tree = fit_classifier(
        rows, PREDICTORS, estimators.decision_tree().setThresholds([0.9, 0.1])
    )
    assert not tree_formulas.can_inline_model(tree.model)
