"""Jobs for correlation analysis and feature screening before model training."""

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import correlation
from tabsmith.operators.classifier import filter_labelled_rows
from tabsmith.plans.bank import (
    IMPUTED_ACTIVITY_MEASURES,
    PAYMENT_MEASURES,
    with_party_columns,
)
from tabsmith.plans.outputs import save_outputs
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of payment measures."""
    payments = read_table(spark, data_dir, "payments")
    return correlation.correlation_matrix(payments, PAYMENT_MEASURES, "pearson")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of payment measures (robust to heavy tails)."""
    payments = read_table(spark, data_dir, "payments")
    return correlation.correlation_matrix(payments, PAYMENT_MEASURES, "spearman")


def correlated_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each activity measure, list the others with an absolute Spearman correlation >= 0.75.

    Saves the full correlation matrix.
    """
    activity = read_table(spark, data_dir, "party_activity")
    matrix = correlation.correlation_matrix(
        activity, IMPUTED_ACTIVITY_MEASURES, "spearman"
    )
    save_outputs(spark, output_dir, matrix=matrix)
    return correlation.correlated_features(matrix)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the activity measures by their correlation with the party's churn label."""
    activity = with_party_columns(
        read_table(spark, data_dir, "party_activity"), data_dir, "label"
    )
    return correlation.label_correlations(
        filter_labelled_rows(activity), ACTIVITY_MEASURES
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen out the activity measures that are mostly missing, constant or redundant."""
    activity = read_table(spark, data_dir, "party_activity")
    return correlation.screen_features(activity, ACTIVITY_MEASURES)
