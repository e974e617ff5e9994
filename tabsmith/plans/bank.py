"""Shared definitions for the bank's jobs: keys, predictors, date filters and derived inputs."""

from pyspark.sql import Column, DataFrame, SparkSession

from tabsmith.functions.dates import anniversary_week_flags
from tabsmith.functions.scores import positive_score
from tabsmith.functions.text import digit_ratio, punctuation_ratio
from tabsmith.operators.encoding import Predictors
from tabsmith.operators.skew import lookup_join
from tabsmith.operators.splitting import TrainTest
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table

PAYMENT_KEY = ("payment_id",)
PARTY_KEY = ("prty_id",)

PAYMENT_MEASURES = (
    "amount",
    "fee",
    "balance",
    "distance_km",
    "device_trust",
    "session_seconds",
)
# Exclude survey_score, which is mostly missing and would leave almost no complete rows.
IMPUTED_ACTIVITY_MEASURES = tuple(
    name for name in ACTIVITY_MEASURES if name != "survey_score"
)

PAYMENT_PREDICTORS = Predictors(
    numerical=("amount", "balance", "device_trust", "session_seconds"),
    binary=("is_abroad", "is_recurring"),
    categorical=("channel", "card_type"),
)
PARTY_PREDICTORS = Predictors(
    numerical=("income", "tenure_months", "credit_score"),
    binary=("has_loan", "is_paperless"),
    categorical=("segment",),
)

# Statistics and models are fitted on the historical payments dated before this cutoff.
_CUTOFF = "DATE '2024-08-01'"
BEFORE_CUTOFF = f"datestamp < {_CUTOFF}"
SINCE_CUTOFF = f"datestamp >= {_CUTOFF}"
SINCE_CUTOFF_OR_UNDATED = f"{SINCE_CUTOFF} OR datestamp IS NULL"

# Week offsets before a birthday, with one flag per offset.
BIRTHDAY_WEEKS = range(5)


def split_payments_by_date(spark: SparkSession, data_dir: str) -> TrainTest:
    """Split payments into a training set before the cutoff date and a test set on or after it."""
    payments = read_table(spark, data_dir, "payments")
    return TrainTest(payments.filter(BEFORE_CUTOFF), payments.filter(SINCE_CUTOFF))


def read_scored_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offer models' prediction log, adding the class-1 probability as ``score``."""
    offers = read_table(spark, data_dir, "offer_scores")
    return offers.withColumn("score", positive_score("probability"))


def with_party_columns(df: DataFrame, data_dir: str, *columns: str) -> DataFrame:
    """Left-join the given party columns; they are null if the join key is null or unmatched."""
    parties = read_table(df.sparkSession, data_dir, "parties").select(
        *PARTY_KEY, *columns
    )
    return lookup_join(df, parties, PARTY_KEY)


def with_text_ratios(payments: DataFrame) -> DataFrame:
    """Replace ``memo`` with ``digit_ratio`` and ``punct_ratio`` to avoid shuffling the raw text."""
    ratios = {
        "digit_ratio": digit_ratio("memo"),
        "punct_ratio": punctuation_ratio("memo"),
    }
    return payments.withColumns(ratios).drop("memo")


def birthday_flags() -> Column:
    """Return flags for the number of weeks from ``datestamp`` to the ``birthdate`` anniversary."""
    return anniversary_week_flags("datestamp", "birthdate", BIRTHDAY_WEEKS[-1])


def with_payment_features(
    payments: DataFrame, data_dir: str, *party_columns: str
) -> DataFrame:
    """Add both text ratios, the birthday ``flags`` and any requested columns of the payer."""
    enriched_df = with_party_columns(
        with_text_ratios(payments), data_dir, "birthdate", *party_columns
    )
    return enriched_df.withColumn("flags", birthday_flags())
