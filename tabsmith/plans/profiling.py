"""Jobs that profile the raw tables: missing values, summary statistics and outliers."""

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import outliers, profile
from tabsmith.plans.bank import PARTY_KEY, PAYMENT_MEASURES, with_party_columns
from tabsmith.plans.outputs import save_outputs
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table, table_path


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value rate of each payments column, highest first.

    Infers the schema from the files so that undeclared columns are profiled too.
    """
    return profile.null_profile(spark.read.parquet(table_path(data_dir, "payments")))


def null_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value rate of each payments column, grouped by label.

    Open cases form their own group. If the rates differ across labels, missingness is informative
    and imputation would hide that signal.
    """
    payments = read_table(spark, data_dir, "payments")
    return profile.grouped_null_profile(
        payments, payments.drop("label").columns, by=["label"]
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles for each payment measure."""
    return profile.summary_stats(
        read_table(spark, data_dir, "payments"), PAYMENT_MEASURES
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and tail quantiles for amount, balance and distance."""
    quantiles = profile.quantile_table(
        read_table(spark, data_dir, "payments"),
        ["amount", "balance", "distance_km"],
        [0.005, 0.25, 0.5, 0.75, 0.995],
    )
    per_mille_expr = "int(round(1000 * probability)) AS per_mille"
    return quantiles.selectExpr("column_name", per_mille_expr, "n", "quantile_value")


def segment_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of payment amounts by customer segment and channel."""
    payments = with_party_columns(
        read_table(spark, data_dir, "payments"), data_dir, "segment"
    )
    return profile.grouped_summary(payments, "amount", by=["segment", "channel"])


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every activity measure: missing values, moments, quartiles and outlier counts."""
    activity = read_table(spark, data_dir, "party_activity")
    return outliers.column_profile(activity, ACTIVITY_MEASURES).selectExpr(
        "column_name",
        "n_missing",
        "try_divide(n_missing, n_rows) AS missing_fraction",
        "* EXCEPT (column_name, n_missing, n_rows, low_fence, high_fence)",
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles and the outlier count beyond each Tukey fence for each payment measure."""
    return outliers.outlier_report(
        read_table(spark, data_dir, "payments"), PAYMENT_MEASURES
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose amount is outside the Tukey fences, tagged low or high."""
    payments = read_table(spark, data_dir, "payments")
    payment_amounts = payments.select("payment_id", "prty_id", "datestamp", "amount")
    return outliers.outlier_rows(payment_amounts, "amount")


def party_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amount outliers per party, using each party's own exact quartiles."""
    payments = read_table(spark, data_dir, "payments").filter("prty_id IS NOT NULL")
    return outliers.grouped_outlier_report(payments, "amount", by=PARTY_KEY)


def trim_outliers_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively remove amount outliers, recomputing the fences until no outliers remain.

    Saves the remaining payments and returns the iteration history.
    """
    trim_result = outliers.trim_until_stable(
        read_table(spark, data_dir, "payments"), "amount"
    )
    save_outputs(spark, output_dir, payments=trim_result.remaining)
    return trim_result.history
