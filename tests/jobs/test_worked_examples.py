"""Test jobs on small synthetic tables against hand-computed results."""

from datetime import date, datetime

import pytest

from tabsmith import catalog
from tests import made_up_tables
from tests.compare import assert_same_rows


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "parties": make_rows(
        "prty_id birthdate segment income tenure_months credit_score has_loan is_paperless label",
        (1, date(2000, 2, 29), "a", 10.0, 5, 600.0, 1, True, 1),
        (2, None, "b", 20.0, 5, 500.0, 0, False, 0),
        (3, date(1990, 1, 1), "b", 30.0, 5, 400.0, 0, True, None),
    ),
    "payments": make_rows(
        "payment_id prty_id datestamp amount memo label",
        (1, 1, date(2023, 2, 28), 10.0, "ab1!", 1),
        (1, 1, date(2023, 2, 28), 10.0, "ab1!", 1),
        (2, 1, date(2024, 2, 22), 40.0, "", 0),
        (3, 2, date(2024, 1, 1), float("nan"), None, 0),
        (4, 9, None, 5.0, "77", None),
    ),
    "party_activity": make_rows(
        "prty_id inflow outflow",
        (1, 3.0, 0.0),
        (1, 1.0, 0.0),
        (2, 1.0, 5.0),
        (2, -1.0, None),
        (3, 99.0, 99.0),
    ),
    "offer_scores": make_rows(
        "score_id prty_id model_identifier scored_at probability prediction label",
        (1, 1, "m", datetime(2024, 1, 5), [0.1, 0.9], 1, 1),
        (2, 1, "m", datetime(2024, 1, 6), [0.2, 0.8], 1, 0),
        (3, 1, "m", datetime(2024, 1, 7), [0.2, 0.8], 1, 1),
        (4, 1, "m", datetime(2024, 1, 8), [0.9, 0.1], 0, 0),
    ),
    "purpose_reviews": make_rows(
        "review_id label prediction",
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 1),
        (4, 1, 1),
        (5, None, 1),
    ),
}
# The PR curve has recall values 0, 1/2, 1 and precision values 1, 1, 2/3.
EXPECTED_PR_AUC = 1 / 2 + (1 + 2 / 3) / 4
FEATURE_NAMES = (
    "income tenure_months credit_score has_loan is_paperless segment=b".split()
)
EXPECTED_FEATURES = {
    1: [-1, 0, 1, 1, 1, 0],
    2: [0, 0, 0, 0, 0, 1],
    3: [1, 0, -1, 0, 1, 1],
}

# Job name -> (filter condition, columns to compare, expected rows).
EXPECTED_RESULTS = {
    "confusion_matrix": (
        "true",
        "label prediction n share_of_label share_of_prediction",
        [
            (0, 0, 2, 2 / 3, 1.0),
            (0, 1, 1, 1 / 3, 0.5),
            (1, 0, 0, 0.0, 0.0),
            (1, 1, 1, 1.0, 0.5),
        ],
    ),
    "label_correlations": (
        "rank <= 2",
        "feature n corr rank",
        [("outflow", 3, -1.0, 1), ("inflow", 4, 0.5**0.5, 2)],
    ),
    "roc_pr_curves": (
        "true",
        "threshold tp fp precision",
        [(0.9, 1, 0, 1.0), (0.8, 2, 1, 2 / 3), (0.1, 2, 2, 0.5)],
    ),
    "monthly_model_scorecard": (
        "true",
        "month_start n roc_auc pr_auc precision recall accuracy",
        [(date(2024, 1, 1), 4, 0.875, EXPECTED_PR_AUC, 2 / 3, 1.0, 0.75)],
    ),
    "segment_model_scorecard": (
        "true",
        "segment tp fp fn tn precision recall f1 accuracy",
        [("a", 2, 1, 0, 1, 2 / 3, 1.0, 0.8, 0.75)],
    ),
    "birthday_week_spend": (
        "true",
        "segment weeks_before n_payments n_parties mean_amount label_rate",
        [("a", 0, 2, 1, 10.0, 1.0), ("a", 1, 1, 1, 40.0, 0.0)],
    ),
    "party_feature_table": (
        "true",
        "prty_id label n_payments mean_amount mean_digit_ratio mean_punct_ratio week_counts",
        [
            (1, 1, 3, 20.0, 1 / 6, 1 / 6, [2, 1, 0, 0, 0]),
            (2, 0, 1, None, None, None, [0] * 5),
            (3, None, 0, None, None, None, [0] * 5),
        ],
    ),
    "payment_feature_table": (
        "true",
        "payment_id segment tenure_months digit_ratio punct_ratio week_0 week_1 week_2",
        [
            *[(1, "a", 5, 0.25, 0.25, 1, 0, 0)] * 2,
            (2, "a", 5, 0.0, 0.0, 0, 1, 0),
            (3, "b", 5, None, None, 0, 0, 0),
            (4, None, None, 1.0, 0.0, 0, 0, 0),
        ],
    ),
    "named_features": (
        "true",
        "prty_id slot feature value",
        [
            (party_id, index, FEATURE_NAMES[index], float(value))
            for party_id, values in EXPECTED_FEATURES.items()
            for index, value in enumerate(values)
        ],
    ),
    "null_profile_by_label": (
        "column_name = 'amount'",
        "label n_rows n_missing missing_fraction",
        [(1, 2, 0, 0.0), (0, 2, 1, 0.5), (None, 1, 0, 0.0)],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, tables, job):
    condition, columns, expected = EXPECTED_RESULTS[job]
    result = (
        catalog.get_jobs()[job](spark, tables)
        .filter(condition)
        .select(*columns.split())
    )
    assert_same_rows(result.collect(), expected)
