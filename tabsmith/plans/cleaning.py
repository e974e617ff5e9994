"""Jobs that clip outliers and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import cleaning
from tabsmith.operators.cleaning import Cleaner, CutPoints, with_missing_count
from tabsmith.plans.bank import BEFORE_CUTOFF, SINCE_CUTOFF_OR_UNDATED, PARTY_KEY
from tabsmith.plans.outputs import save_outputs, get_default_output_dir, save_artifact
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table
from tabsmith.sources.versions import Table

_HEAVY_TAILED_COLUMNS = ("amount", "balance", "distance_km")


def percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 0.5th and 99.5th percentiles of every activity measure as clipping bounds."""
    activity = read_table(spark, data_dir, "party_activity")
    return CutPoints.fit(activity, ACTIVITY_MEASURES).to_frame(spark)


def winsorize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip amount, balance and distance to their 0.5th and 99.5th percentiles, keeping every row.

    Saves the full winsorized table and the percentile bounds.
    """
    payments = read_table(spark, data_dir, "payments")
    winsorized_df, cut_points = cleaning.winsorize(payments, _HEAVY_TAILED_COLUMNS)
    save_outputs(
        spark, output_dir, payments=winsorized_df, cut_points=cut_points.to_frame(spark)
    )
    return winsorized_df.select("payment_id", *_HEAVY_TAILED_COLUMNS)


def impute_group_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing amounts, distances and session lengths with the per-channel mean.

    Saves the full imputed table.
    """
    columns = ["amount", "distance_km", "session_seconds"]
    payments = read_table(spark, data_dir, "payments")
    imputed_df = cleaning.impute_group_mean(payments, columns, by=["channel"])
    save_outputs(spark, output_dir, payments=imputed_df)
    return imputed_df.select("payment_id", "channel", *columns)


def impute_party_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts and balances with the per-payer mean, and count the imputed values."""
    columns = ["amount", "balance"]
    payments = with_missing_count(
        read_table(spark, data_dir, "payments"), columns, "before"
    )
    imputed_df = cleaning.impute_group_mean(payments, columns, by=PARTY_KEY)
    return with_missing_count(imputed_df, columns, "after").selectExpr(
        "payment_id", "prty_id", *columns, "before - after AS n_filled"
    )


def clean_new_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip and impute new payments using bounds and channel means fitted on historical payments.

    Saves the fitted cleaner for later runs, and overwrites the cleaned table.
    """
    output_dir = output_dir or get_default_output_dir(
        spark, "clean_new_payments", data_dir
    )
    payments = read_table(spark, data_dir, "payments")
    cleaner = Cleaner.fit(
        payments.filter(BEFORE_CUTOFF), _HEAVY_TAILED_COLUMNS, by=["channel"]
    )
    save_artifact(spark, output_dir, "cleaner", cleaner)

    new_payments = payments.filter(SINCE_CUTOFF_OR_UNDATED).select(
        "payment_id", "channel", *_HEAVY_TAILED_COLUMNS
    )
    cleaned_df = cleaner.clean(
        with_missing_count(new_payments, _HEAVY_TAILED_COLUMNS, "n_missing")
    )
    return Table(spark, f"{output_dir}/payments").replace(cleaned_df)
