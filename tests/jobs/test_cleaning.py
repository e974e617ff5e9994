"""Test cleaning jobs that use approximate cut points against pandas."""

import numpy as np
import pandas as pd

from tabsmith.operators.cleaning import Cleaner
from tabsmith.plans import cleaning
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table
from tabsmith.sources.versions import Table, VersionedFolder
from tests.compare import (
    assert_approx_quantile,
    assert_same_rows,
    filter_finite,
    read_pandas,
)

COLUMNS = ["amount", "balance", "distance_km"]


def assert_percentile_bounds(n, low, high, values):
    assert n == len(values)
    assert_approx_quantile(low, values, 0.005, rel_error=1e-4)
    assert_approx_quantile(high, values, 0.995, rel_error=1e-4)


def test_percentile_bounds(spark, any_bank):
    activity = read_pandas(any_bank, "party_activity")
    rows = cleaning.percentile_bounds(spark, any_bank).collect()
    assert tuple(row.column_name for row in rows) == ACTIVITY_MEASURES
    for name, *bounds in rows:
        assert_percentile_bounds(*bounds, filter_finite(activity[name]))


def test_winsorize(spark, any_bank, tmp_path):
    result = cleaning.winsorize(spark, any_bank, str(tmp_path))
    payments = read_table(spark, any_bank, "payments")
    cut_points = {
        name: bounds
        for name, *bounds in Table(spark, tmp_path / "cut_points").read().collect()
    }
    for name in COLUMNS:
        assert_percentile_bounds(
            *cut_points[name], filter_finite(read_pandas(any_bank, "payments")[name])
        )

    def clip_value(value, n, low, high):
        return value if value is None or n == 0 else float(np.clip(value, low, high))

    expected = [
        (
            row.payment_id,
            *(clip_value(row[name], *cut_points[name]) for name in COLUMNS),
        )
        for row in payments.collect()
    ]
    assert_same_rows(result.collect(), expected, rel=0, margin=0)
    assert Table(spark, tmp_path / "payments").read().columns == payments.columns


def test_impute_group_mean_writes_full_table(spark, odd_bank, tmp_path):
    cleaning.impute_group_mean(spark, odd_bank, str(tmp_path))
    payments = read_table(spark, odd_bank, "payments")
    imputed_df = Table(spark, tmp_path / "payments").read()
    imputed_columns = ["amount", "distance_km", "session_seconds"]
    assert imputed_df.columns == payments.columns
    assert_same_rows(
        imputed_df.drop(*imputed_columns).collect(),
        payments.drop(*imputed_columns).collect(),
    )


def test_clean_new_payments(spark, any_bank, tmp_path):
    result = cleaning.clean_new_payments(spark, any_bank, str(tmp_path)).toPandas()
    saved_cleaner = Cleaner.load(VersionedFolder(spark, tmp_path / "cleaner").latest())
    payments = read_pandas(any_bank, "payments")
    channel = payments.channel.map(repr)
    is_historical = payments.datestamp < "2024-08-01"

    expected = payments.loc[~is_historical, ["payment_id", "channel"]]
    for name, (n, low, high) in saved_cleaner.cut_points.columns.items():
        assert_percentile_bounds(
            n, low, high, filter_finite(payments[name][is_historical])
        )
        clipped = payments[name].clip(low, high)
        means = (
            clipped[is_historical & np.isfinite(payments[name])].groupby(channel).mean()
        )
        expected[name] = clipped.fillna(channel.map(means))[~is_historical]
    expected["n_missing"] = payments.loc[~is_historical, COLUMNS].isna().sum(axis=1)
    pd.testing.assert_frame_equal(
        result.sort_values("payment_id", ignore_index=True),
        expected.sort_values("payment_id", ignore_index=True),
        check_dtype=False,
        rtol=1e-10,
    )


def test_rerun_overwrites_cleaned_table(spark, odd_bank, constant_bank, tmp_path):
    cleaning.clean_new_payments(spark, odd_bank, str(tmp_path))
    cleaning.clean_new_payments(spark, constant_bank, str(tmp_path))
    assert Table(spark, tmp_path / "payments").read().count() == 1
