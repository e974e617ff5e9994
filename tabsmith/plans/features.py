"""Jobs that derive features from text, date and vector columns, and build feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit

from tabsmith.functions import dates, sql, text
from tabsmith.operators import vectors
from tabsmith.plans.bank import (
    BIRTHDAY_WEEKS,
    birthday_flags,
    with_party_columns,
    with_payment_features,
    with_text_ratios,
)
from tabsmith.plans.outputs import get_default_output_dir
from tabsmith.sources.tables import read_table
from tabsmith.sources.versions import Table

# Characters that are special in a regex character class, plus two non-ASCII characters.
_CUSTOM_PUNCTUATION = "\\]^-\N{EM DASH}\N{IDEOGRAPHIC FULL STOP}"


def digit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each memo's characters that are Unicode decimal digits."""
    payments = read_table(spark, data_dir, "payments")
    return payments.select("payment_id", text.digit_ratio("memo").alias("digit_ratio"))


def punctuation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each memo's punctuation ratio for both the ASCII set and a custom character set."""
    return read_table(spark, data_dir, "payments").select(
        "payment_id",
        text.punctuation_ratio("memo").alias("punct_ratio"),
        text.punctuation_ratio("memo", _CUSTOM_PUNCTUATION).alias("custom_ratio"),
    )


def anniversary_week_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the five weeks before the payer's next birthday each payment falls in."""
    payments = with_party_columns(
        read_table(spark, data_dir, "payments"), data_dir, "birthdate"
    )
    flags = dates.anniversary_week_flags("datestamp", "birthdate", BIRTHDAY_WEEKS[-1])
    return payments.select("payment_id", flags.alias("flags"))


def payment_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the payment feature table: payer attributes, text ratios and birthday week flags.

    Overwrites the existing table.
    """
    output_dir = output_dir or get_default_output_dir(
        spark, "payment_feature_table", data_dir
    )
    payments = read_table(spark, data_dir, "payments")
    features_df = with_payment_features(
        payments, data_dir, "segment", "tenure_months"
    ).selectExpr(
        "payment_id",
        "datestamp",
        "amount",
        "label",
        "segment",
        "tenure_months",
        "digit_ratio",
        "punct_ratio",
        *(f"flags[{week}] AS week_{week}" for week in BIRTHDAY_WEEKS),
    )
    return Table(spark, f"{output_dir}/features").replace(features_df)


def party_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment features to one row per customer, including customers with no payments.

    Payments are pre-aggregated by payer and day to limit join skew from high-volume payers.
    """
    measures = "amount", "digit_ratio", "punct_ratio"
    daily_aggs = {
        f"{agg_func}_{name}": f"{agg_func}({sql.finite_or_null(name)})"
        for name in measures
        for agg_func in ("sum", "count")
    }
    daily_df = (
        with_text_ratios(read_table(spark, data_dir, "payments"))
        .groupBy("prty_id", "datestamp")
        .agg(*sql.aliased_columns(n="count(*)", **daily_aggs))
    )
    mean_exprs = {
        f"mean_{name}": f"try_divide(sum(sum_{name}), sum(count_{name}))"
        for name in measures
    }
    week_counts = sql.array(
        f"coalesce(sum(n * flags[{week}]), 0)" for week in BIRTHDAY_WEEKS
    )
    return (
        read_table(spark, data_dir, "parties")
        .join(daily_df, "prty_id", "left")
        .withColumn("flags", birthday_flags())
        .groupBy("prty_id", "label")
        .agg(
            *sql.aliased_columns(
                n_payments="coalesce(sum(n), 0)", **mean_exprs, week_counts=week_counts
            )
        )
    )


def birthday_week_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending and the label rate by segment and weeks until the payer's birthday.

    Week 5 is an overflow bucket for five or more weeks.
    """
    valid_payments = read_table(spark, data_dir, "payments").filter(
        "prty_id IS NOT NULL AND datestamp IS NOT NULL"
    )
    payments = with_party_columns(valid_payments, data_dir, "segment", "birthdate")
    overflow_bucket = lit(len(BIRTHDAY_WEEKS))
    weeks_before = least(
        dates.weeks_to_anniversary("datestamp", "birthdate"), overflow_bucket
    )
    return (
        payments.filter("birthdate IS NOT NULL")
        .groupBy("segment", weeks_before.alias("weeks_before"))
        .agg(
            *sql.aliased_columns(
                n_payments="count(*)",
                n_parties="count(DISTINCT prty_id)",
                mean_amount=f"avg({sql.finite_or_null('amount')})",
                label_rate="avg(IF(label IN (0, 1), label, NULL))",
            )
        )
    )


def unpack_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each party's sparse or dense merchant affinity vector to an array of floats."""
    affinities = read_table(spark, data_dir, "party_vectors")
    return vectors.unpack_vector(affinities, "affinity", "dense").select(
        "prty_id", "dense"
    )


def segment_vector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise mean of the merchant affinity vectors for each customer segment."""
    affinities = with_party_columns(
        read_table(spark, data_dir, "party_vectors"), data_dir, "segment"
    )
    return vectors.compute_vector_means(affinities, "affinity", by=["segment"])
