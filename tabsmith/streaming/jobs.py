"""Streaming jobs over the bank's tables.

Each job processes all available rows in micro-batches and returns its result table. Rerun it with
the same ``output_dir`` to resume after a stop or to ingest new files. Without an ``output_dir``, it
starts from the beginning in a new directory.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import estimators, metrics, profile
from tabsmith.operators.classifier import Classifier, fit_classifier
from tabsmith.operators.cleaning import Cleaner
from tabsmith.plans.bank import BEFORE_CUTOFF, PAYMENT_PREDICTORS, with_payment_features
from tabsmith.plans.outputs import Saveable
from tabsmith.sources.storage import get_shared_dir
from tabsmith.sources.tables import read_table
from tabsmith.sources.versions import VersionedFolder
from tabsmith.streaming.sinks import append_deduplicated, append_rows, upsert_groups
from tabsmith.streaming.source import stream_table

logger = logging.getLogger(__name__)


def stream_null_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each column's missing-value rate per booking day as payments arrive."""
    output_dir = output_dir or _create_output_dir(spark, "stream_null_profile")
    payments = stream_table(spark, data_dir, "payments", output_dir)
    payments_with_day = payments.selectExpr("*", "date(booked_at) AS booked_day")
    missing_rates = profile.grouped_null_profile(
        payments_with_day, payments.columns, by=["booked_day"]
    )
    return upsert_groups(missing_rates, ["booked_day", "column_name"], output_dir)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain amount statistics per payment date and channel, including late-arriving payments."""
    output_dir = output_dir or _create_output_dir(spark, "stream_daily_summary")
    group_keys = ["datestamp", "channel"]
    payments = stream_table(
        spark, data_dir, "payments", output_dir, [*group_keys, "amount"]
    )
    summary = profile.grouped_moments(payments, "amount", by=group_keys).drop(
        "n_missing"
    )
    return upsert_groups(summary, group_keys, output_dir)


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily precision, recall, F1 and accuracy per offer model as new scores arrive."""
    output_dir = output_dir or _create_output_dir(spark, "stream_model_metrics")
    columns = ["model_identifier", "scored_at", "label", "prediction"]
    offer_scores = stream_table(spark, data_dir, "offer_scores", output_dir, columns)
    group_keys = ["model_identifier", "scored_day"]
    daily_metrics = metrics.binary_metrics(
        offer_scores.selectExpr("*", "date(scored_at) AS scored_day"), by=group_keys
    )
    return upsert_groups(daily_metrics, group_keys, output_dir)


def stream_payment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add text ratios and birthday-week flags to payments as they arrive."""
    output_dir = output_dir or _create_output_dir(spark, "stream_payment_features")
    columns = ["payment_id", "prty_id", "datestamp", "memo"]

    def featurize_batch(batch_df: DataFrame) -> DataFrame:
        features_df = with_payment_features(batch_df, data_dir)
        return features_df.select("payment_id", "digit_ratio", "punct_ratio", "flags")

    payments = stream_table(spark, data_dir, "payments", output_dir, columns)
    return append_rows(payments, featurize_batch, output_dir)


def stream_clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip and impute incoming payments with exact bounds and channel means of pre-cutoff data."""
    output_dir = output_dir or _create_output_dir(spark, "stream_clean_payments")
    train_df = read_table(spark, data_dir, "payments").filter(BEFORE_CUTOFF)
    cleaner_path = _get_or_fit_artifact(
        VersionedFolder(spark, f"{output_dir}/cleaner"),
        lambda: Cleaner.fit(
            train_df, ["amount", "balance"], by=["channel"], rel_error=0
        ),
    )
    columns = ["payment_id", "channel", "amount", "balance"]
    payments = stream_table(spark, data_dir, "payments", output_dir, columns)
    return append_rows(payments, Cleaner.load(cleaner_path).clean, output_dir)


def stream_score_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Score incoming payments and flag alerts, deduplicating by payment ID.

    The classifier is trained on pre-cutoff payments.
    """
    output_dir = output_dir or _create_output_dir(spark, "stream_score_payments")
    train_df = read_table(spark, data_dir, "payments").filter(BEFORE_CUTOFF)
    classifier_path = _get_or_fit_artifact(
        VersionedFolder(spark, f"{output_dir}/classifier"),
        lambda: fit_classifier(train_df, PAYMENT_PREDICTORS, estimators.logistic()),
    )
    classifier = Classifier.load(classifier_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return classifier.score(batch_df, threshold).selectExpr(
            "payment_id",
            "probability IS NOT NULL AS scored",
            "probability",
            "predicted = 1 AS alert",
        )

    columns = ["payment_id", *PAYMENT_PREDICTORS.names]
    payments = stream_table(spark, data_dir, "payments", output_dir, columns)
    return append_deduplicated(payments, score_batch, "payment_id", output_dir)


def _create_output_dir(spark: SparkSession, job: str) -> str:
    output_dir = get_shared_dir(spark, "jobs", job, uuid.uuid4().hex)
    logger.info("%s writes to %s; pass that as output_dir to resume", job, output_dir)
    return output_dir


def _get_or_fit_artifact(
    artifact_folder: VersionedFolder, fit_fn: Callable[[], Saveable]
) -> str:
    """Return the artifact's path. It is fitted and saved on the first run and reused on restart."""
    return artifact_folder.latest() or artifact_folder.commit(fit_fn().save)
