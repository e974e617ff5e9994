"""Tests that joins, totals, ranks and permutations stay exact on skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from tabsmith.operators import correlation, ordering, outliers, skew
from tabsmith.sources.storage import create_small_dataframe
from tests.compare import assert_same_rows

NUM_ROWS = 90_000


@pytest.fixture
def lopsided(spark):
    """Return skewed data: key 7, the null key and x = 0 each cover a third of the rows."""
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key",
        "IF(id % 9 < 3, 0D, double(pmod(hash(id), 5000)) * pmod(hash(id), 7) - 900) AS x",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so shuffle partitions are not coalesced and their sizes can be checked."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_hot_keys_include_null(lopsided):
    hot_keys = skew.find_hot_keys(lopsided, ["key"])
    assert {row.key for row in lopsided.where(hot_keys.predicate).collect()} == {
        7,
        None,
    }
    assert not skew.find_hot_keys(lopsided, ["id"])
    assert not skew.find_hot_keys(lopsided.where("id < 0"), ["key"])


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.usefixtures("no_broadcast", "fixed_partitions")
def test_salted_lookup_join_preserves_rows_and_balances_partitions(
    spark, lopsided, match_nulls
):
    names = {None: "nobody", **{key: f"party {key}" for key in range(500)}}
    lookup_df = create_small_dataframe(spark, names.items(), "key bigint, name string")
    joined_df = skew.lookup_join(lopsided, lookup_df, ["key"], match_nulls)
    assert joined_df.columns == ["id", "key", "x", "name"]

    rows = joined_df.select(
        "id", "key", "name", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.id for row in rows) == list(range(NUM_ROWS))
    expected = names if match_nulls else names | {None: None}
    assert all(row.name == expected.get(row.key) for row in rows)
    assert np.bincount([row.task for row in rows]).max() < NUM_ROWS / 4


@pytest.mark.parametrize(("partitions", "payment"), [(1, "id"), (64, "0L")])
@pytest.mark.usefixtures("no_broadcast", "fixed_partitions")
def test_hot_key_is_salted_with_single_partition_or_duplicate_rows(
    spark, partitions, payment
):
    ids_df = spark.range(0, NUM_ROWS, 1, partitions)
    df = ids_df.selectExpr(f"{payment} AS payment", f"id div {NUM_ROWS} AS key")
    joined_df = skew.lookup_join(
        df,
        create_small_dataframe(spark, [(0, "a")], "key bigint, name string"),
        ["key"],
    )
    row_counts = dict(
        joined_df.groupBy(spark_partition_id()).agg(count("name")).collect()
    )
    assert (
        sum(row_counts.values()) == NUM_ROWS and max(row_counts.values()) < NUM_ROWS / 3
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(lopsided, no_broadcast, descending):
    totals_df = ordering.running_totals(
        lopsided, "x", {"n": "count(*)"}, ["key"], descending
    )
    actual = totals_df.toPandas().sort_values("x", ascending=not descending)
    groups = actual.groupby("key", dropna=False).n
    assert actual.n.sum() == NUM_ROWS and not actual.duplicated(["key", "x"]).any()
    assert actual.n_through.equals(groups.cumsum())
    assert actual.n_total.equals(groups.transform("sum"))


@pytest.mark.parametrize("sketches_per_task", [4, 256])
def test_range_buckets_are_balanced(lopsided, monkeypatch, sketches_per_task):
    monkeypatch.setattr(ordering, "_SKETCHES_PER_TASK", sketches_per_task)
    dense_df = lopsided.selectExpr("0.5 + exp(id / 3000) * 1e-15 + id * 1e-15 AS x")
    bucketed_df = ordering.with_range_id(
        dense_df, "x", ordering.range_boundaries(dense_df, "x")
    )
    assert (
        max(dict(bucketed_df.groupBy("_range").count().collect()).values())
        < NUM_ROWS / 100
    )


def test_ranks_average_over_ties_of_any_size(lopsided, no_broadcast):
    actual = ordering.centred_ranks(lopsided, ["id", "x"]).toPandas().sort_values("id")
    expected = lopsided.select("id", "x").toPandas().rank() - (NUM_ROWS + 1) / 2
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_ranks_of_extreme_and_adjacent_doubles(spark, n_rows):
    max_double = float(np.finfo(float).max)
    extremes = [0.0, -0.0, 5e-324, -5e-324, max_double, -max_double]
    rows = [(float(i), extremes[i % 6], 1 + i // 2 * 2.0**-52) for i in range(n_rows)]
    df = create_small_dataframe(spark, rows, "id double, extreme double, close double")
    actual = sorted(ordering.centred_ranks(df, df.columns).collect())
    expected = pd.DataFrame(rows).rank() - (n_rows + 1) / 2
    assert [list(row) for row in actual] == expected.to_numpy().tolist()


def test_row_numbers_are_consecutive_across_partitions(lopsided, fixed_partitions):
    numbered_pdf = ordering.with_row_number(
        lopsided, ["x", desc("id")], "number"
    ).toPandas()
    sorted_pdf = numbered_pdf.sort_values(["x", "id"], ascending=[True, False])
    assert list(sorted_pdf.number) == list(range(NUM_ROWS))


def test_grouped_quartiles_are_exact_for_hot_and_regular_keys(lopsided):
    expected = []
    for key, values in lopsided.toPandas().groupby("key", dropna=False).x:
        q1, median, q3 = np.quantile(
            values, [0.25, 0.5, 0.75], method="inverted_cdf"
        ).tolist()
        outlier_masks = (values < q1 - 0.5 * (q3 - q1), values > q3 + 0.5 * (q3 - q1))
        key = None if pd.isna(key) else int(key)
        expected.append(
            (key, len(values), q1, median, q3, *(int(m.sum()) for m in outlier_masks))
        )
    report = outliers.grouped_outlier_report(lopsided, "x", ["key"], k=0.5)
    assert_same_rows(report.collect(), expected)


@pytest.mark.parametrize("sql_columns", [0, 10])
@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlation_with_offset_and_constant_columns(
    lopsided, monkeypatch, method, sql_columns
):
    monkeypatch.setattr(correlation, "MAX_SQL_COLUMNS", sql_columns)
    df = lopsided.selectExpr(
        "*", "x + id / 8 AS `x.y`", "x + 1e13 AS far", "0.1D AS constant"
    )
    actual = correlation.correlation_array(
        df, ["key", "x.y", "far", "constant"], method
    )
    expected = df.select("key", "`x.y`", "x").toPandas().dropna().corr(method)
    assert actual[:3, :3] == pytest.approx(expected.to_numpy(), abs=1e-12)
    np.testing.assert_array_equal(actual[3], [np.nan, np.nan, np.nan, 1])


@pytest.mark.parametrize("first_sentinel", [0, 1_999_995])
def test_pearson_is_numerically_stable_regardless_of_sentinel_position(
    spark, first_sentinel
):
    is_sentinel = f"id BETWEEN {first_sentinel} AND {first_sentinel + 4}"
    df = spark.range(0, 2_000_000, 1, 2).selectExpr(
        f"IF({is_sentinel}, -99999.9D, hash(id) / 2e7) AS x",
        "x + hash(id, 1) / 7e6 AS y",
    )
    expected = np.corrcoef([column.to_numpy() for column in df.toArrow().columns])
    actual = correlation.correlation_array(df, ["x", "y"], "pearson")
    assert actual == pytest.approx(expected, abs=1e-10)
