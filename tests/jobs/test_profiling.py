"""Test approximate and iterative profiling jobs against NumPy."""

import numpy as np
import pytest

from tabsmith.plans import correlations, profiling
from tabsmith.plans.bank import PAYMENT_MEASURES
from tabsmith.sources.tables import ACTIVITY_MEASURES
from tabsmith.sources.versions import Table
from tests import brute_force
from tests.compare import (
    assert_approx_quantile,
    assert_same_rows,
    filter_finite,
    read_pandas,
)


def assert_quartiles(row, values):
    for value, probability in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert_approx_quantile(value, values, probability, rel_error=0.01)
    if len(values):
        assert (
            values.min() == row["min"] <= row.q1 <= row.median <= row.q3 <= row["max"]
        )
        assert row["max"] == values.max()


def assert_moments(row, values):
    assert row.n == len(values)
    assert row.mean == (
        pytest.approx(values.mean(), rel=1e-11) if len(values) else None
    )
    assert row.stddev == (
        pytest.approx(values.std(ddof=1), rel=1e-9) if len(values) > 1 else None
    )


def assert_outlier_counts(row, values):
    if len(values) == 0:
        assert (row.n_low, row.n_high) == (0, 0)
        return
    fence_offset = 1.5 * (row.q3 - row.q1)
    assert row.n_low == np.sum(values < row.q1 - fence_offset)
    assert row.n_high == np.sum(values > row.q3 + fence_offset)


def test_summary_stats(spark, any_bank):
    payments = read_pandas(any_bank, "payments")
    rows = profiling.summary_stats(spark, any_bank).collect()
    assert tuple(row.column_name for row in rows) == PAYMENT_MEASURES
    for row in rows:
        assert_moments(row, filter_finite(payments[row.column_name]))
        assert_quartiles(row, filter_finite(payments[row.column_name]))


def test_wide_table_profile(spark, any_bank):
    activity = read_pandas(any_bank, "party_activity")
    rows = profiling.wide_table_profile(spark, any_bank).collect()
    assert tuple(row.column_name for row in rows) == ACTIVITY_MEASURES
    for row in rows:
        column = activity[row.column_name]
        assert row.n_missing == column.isna().sum()
        assert row.missing_fraction == (
            row.n_missing / len(column) if len(column) else None
        )
        for check in (assert_moments, assert_quartiles, assert_outlier_counts):
            check(row, filter_finite(column))


def test_segment_summary_stats(spark, any_bank):
    segments = read_pandas(any_bank, "parties").set_index("prty_id").segment.to_dict()
    groups = {}
    for payment in read_pandas(any_bank, "payments").itertuples():
        key = (segments.get(payment.prty_id), payment.channel)
        groups.setdefault(key, []).append(payment.amount)
    rows = profiling.segment_summary_stats(spark, any_bank).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row.segment, row.channel]
        assert (row.n_rows, row.n_missing) == (len(amounts), np.isnan(amounts).sum())
        assert_moments(row, filter_finite(amounts))
        assert_quartiles(row, filter_finite(amounts))


def test_outlier_report(spark, any_bank):
    payments = read_pandas(any_bank, "payments")
    rows = profiling.outlier_report(spark, any_bank).collect()
    assert tuple(row.column_name for row in rows) == PAYMENT_MEASURES
    for row in rows:
        values = filter_finite(payments[row.column_name])
        assert_quartiles(row, values)
        assert_outlier_counts(row, values)
        assert row.n_rows == len(payments)
        assert row.high_fence == (
            row.q3 + 1.5 * (row.q3 - row.q1) if len(values) else None
        )
        assert row.pct_high == (
            100 * row.n_high / len(payments) if len(payments) else None
        )


def test_outlier_rows_match_reported_fences(spark, varied_bank):
    payments = read_pandas(varied_bank, "payments")
    report = profiling.outlier_report(spark, varied_bank).first()
    low, high = report.low_fence, report.high_fence
    outliers = payments[
        np.isfinite(payments.amount) & ~payments.amount.between(low, high)
    ]
    assert_same_rows(
        profiling.outlier_rows(spark, varied_bank)
        .drop("prty_id", "datestamp")
        .collect(),
        [
            (
                row.payment_id,
                row.amount,
                "low" if row.amount < low else "high",
                low,
                high,
            )
            for row in outliers.itertuples()
        ],
    )


def test_trim_outliers_until_stable(spark, any_bank, tmp_path):
    expected_history, expected_amounts = brute_force.trim_until_stable(
        filter_finite(read_pandas(any_bank, "payments").amount)
    )
    result = profiling.trim_outliers_until_stable(spark, any_bank, str(tmp_path))
    assert_same_rows(result.collect(), expected_history, rel=0, margin=0)
    trimmed_df = Table(spark, tmp_path / "payments").read().toPandas()
    assert sorted(trimmed_df.amount) == list(expected_amounts)


def test_screen_features(spark, any_bank):
    measures = read_pandas(any_bank, "party_activity")[list(ACTIVITY_MEASURES)].astype(
        float
    )
    expected = {}
    for name, column in measures.items():
        if column.isna().sum() > len(column) / 2:
            expected[name] = ("mostly_missing", None, None)
        elif len(set(filter_finite(column))) < 2:
            expected[name] = ("constant", None, None)
    candidates = measures.drop(columns=list(expected))
    corr_matrix = candidates[np.isfinite(candidates).all(axis=1)].corr()
    selected_features = []
    for name in candidates:
        abs_correlations = corr_matrix.loc[name, selected_features].abs()
        if abs_correlations.max() >= 0.75:
            most_correlated = abs_correlations.idxmax()
            expected[name] = (
                "redundant",
                most_correlated,
                float(corr_matrix.loc[name, most_correlated]),
            )
        else:
            expected[name] = ("kept", None, None)
            selected_features.append(name)
    result = correlations.screen_features(spark, any_bank)
    assert_same_rows(
        result.collect(), [(name, *outcome) for name, outcome in expected.items()]
    )


def test_correlated_features_writes_full_matrix(spark, small_bank, tmp_path):
    correlations.correlated_features(spark, small_bank, str(tmp_path))
    assert Table(spark, tmp_path / "matrix").read().count() == 45 * 45
