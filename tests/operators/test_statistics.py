"""Tests for quantiles, summary statistics, outliers and density estimates on small DataFrames."""

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tabsmith.operators import density, outliers, profile
from tabsmith.operators.resampling import (
    Subsamples,
    mean_confidence_interval,
    resample_means,
)
from tabsmith.operators.statistics import describe_columns
from tabsmith.sources.storage import create_small_dataframe
from tests import brute_force
from tests.compare import assert_approx_quantile, assert_same_rows, filter_finite

SKEWED_VALUES = [-50.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0, None]


def make_numeric_df(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


def test_null_profile_counts_null_and_float_nan_as_missing(spark):
    day = dt.date(2021, 1, 1)
    rows = [
        ("a", day, 1.0, [None]),
        ("NaN", day, math.nan, []),
        ("", None, None, []),
        (None, day, math.inf, []),
    ]
    df = create_small_dataframe(
        spark, rows, "`a.b` string, d date, x float, `it``s` array<int>"
    )
    assert profile.null_profile(df).collect() == [
        ("x", 4, 2, 0.5, 1),
        ("a.b", 4, 1, 0.25, 2),
        ("d", 4, 1, 0.25, 3),
        ("it`s", 4, 0, 0.0, 4),
    ]


@settings(max_examples=12, deadline=None)
@example([1 + step * 2.0**-52 for step in range(30)] + [1.001, 1.000001, 1.000000001])
@example(
    [
        -1.7e308,
        -1.69e308,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1e-323,
        1.69e308,
        1.695e308,
        1.7e308,
    ]
)
@given(
    st.lists(st.none() | st.floats() | st.floats(1e9, 1e9 + 1), min_size=1, max_size=60)
)
def test_quantiles_are_exact_for_any_doubles(spark, values):
    probabilities = (0, 0.005, 0.07, 0.25, 0.5, 0.9, 1)
    [stats] = describe_columns(
        make_numeric_df(spark, values), ["x"], probabilities, rel_error=0
    )
    sorted_values = sorted(filter_finite(values))
    ranks = [
        max(1, math.ceil(len(sorted_values) * Fraction(str(p)))) for p in probabilities
    ]
    assert list(stats.quantiles) == [
        sorted_values[r - 1] if sorted_values else None for r in ranks
    ]


@pytest.mark.parametrize("rel_error", [0.05, 0.001])
def test_quantiles_meet_error_bound_regardless_of_partitioning(spark, rel_error):
    values = 1e9 + np.random.default_rng(0).standard_cauchy(20_000)
    probabilities = (0.1, 0.25, 0.5, 0.75)
    stats = [
        describe_columns(
            make_numeric_df(spark, values).repartition(n),
            ["x"],
            probabilities,
            rel_error,
        )[0]
        for n in (1, 5)
    ]
    assert stats[0].quantiles == stats[1].quantiles
    assert stats[0].stddev == pytest.approx(values.std(ddof=1), rel=1e-6)
    for probability, value in zip(probabilities, stats[0].quantiles):
        assert_approx_quantile(value, values, probability, rel_error)


def test_summary_and_outliers(spark):
    df = make_numeric_df(spark, SKEWED_VALUES)
    summary = profile.summary_stats(df, ["x"]).first()
    assert summary[1:] == pytest.approx((10, 8.6, 36.460633, -50, 2, 4, 7, 100))
    report = outliers.outlier_report(df, ["x"]).first()
    assert report[7:] == pytest.approx((-5.5, 14.5, 1, 1, 100 / 11, 100 / 11))


def test_outliers_exclude_boundary_and_non_finite_values(spark):
    df = make_numeric_df(spark, [-3, 1, 2, 3, 4, 5, 6, 7, 12, 12.5, math.nan, math.inf])
    assert outliers.outlier_rows(df, "x", k=1).collect() == [(12.5, "high", -3, 12)]


def test_trimmed_values_stay_removed_when_iqr_fences_widen(spark):
    values = [0.0, 1.0, 4.0, 4.0, 5.0, 8.0, 8.0, 10.0, 16.0]
    history, remaining = brute_force.trim_until_stable(values)
    low_fence, high_fence = history[-1][4:6]
    assert any(
        low_fence <= removed <= high_fence for removed in set(values) - set(remaining)
    )
    trimmed = outliers.trim_until_stable(make_numeric_df(spark, values), "x")
    assert trimmed.history.collect() == history
    assert sorted(x for (x,) in trimmed.remaining.collect()) == list(remaining)


def test_histogram_has_unit_area_and_closed_last_bin(spark):
    bins = density.histogram(make_numeric_df(spark, SKEWED_VALUES), ["x"], bins=3).drop(
        "column_name"
    )
    expected = [
        (0, -50.0, 0.0, 1, 0.002),
        (1, 0.0, 50.0, 8, 0.016),
        (2, 50.0, 100.0, 1, 0.002),
    ]
    assert_same_rows(bins.collect(), expected)


def test_exact_kde_is_accurate_in_extreme_tails(spark):
    values = np.r_[np.random.default_rng(1).normal(size=500), 9.0]
    curve = density.kernel_density(
        make_numeric_df(spark, values), ["x"], bandwidth=0.08
    ).toPandas()
    expected = brute_force.kernel_density(values, curve.x, 0.08)
    assert expected.min() < 1e-200
    assert curve.density.to_numpy() == pytest.approx(expected, rel=1e-10, abs=1e-300)


@pytest.mark.parametrize("tolerance", [0.01, 1e-3, 1e-7])
def test_approximate_kde_is_within_tolerance_for_single_value(spark, tolerance):
    df = make_numeric_df(spark, [5.0])
    curve = density.kernel_density(
        df, ["x"], bandwidth=2, tolerance=tolerance
    ).toPandas()
    assert len(curve) == 200
    expected = brute_force.kernel_density([5.0], curve.x, 2)
    assert np.abs(curve.density - expected).max() <= tolerance / 2


def test_confidence_interval_matches_subsample_means_regardless_of_row_order(spark):
    df = spark.range(1000).selectExpr("id", "double(id) AS x")
    subsamples = Subsamples(["id"], fraction=0.3, replicates=20)
    means = resample_means(df, "x", subsamples).toPandas()
    assert means.n.mean() == pytest.approx(300, abs=15)
    shuffled_df = df.repartition(3).sortWithinPartitions("x", ascending=False)
    interval = mean_confidence_interval(
        shuffled_df, "x", subsamples, confidence=0.8
    ).first()
    lower, upper = means["mean"].quantile([0.1, 0.9])
    assert tuple(interval) == pytest.approx(
        (1000, 499.5, 20, lower, means["mean"].mean(), upper)
    )
