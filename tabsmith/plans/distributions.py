"""Jobs that profile distributions: histograms, densities and confidence intervals for means."""

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import density, resampling
from tabsmith.operators.classifier import filter_labelled_rows
from tabsmith.operators.skew import with_copy_index
from tabsmith.plans.bank import PAYMENT_KEY, read_scored_offers
from tabsmith.plans.outputs import log_and_save_reports
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table

_SUBSAMPLES = resampling.Subsamples(PAYMENT_KEY, fraction=0.1, replicates=50)


def resample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean device trust in 50 seeded 10% subsamples to assess its stability.

    Duplicate payments are indexed first, so that each is sampled independently.
    """
    payments = read_table(spark, data_dir, "payments").select(
        *PAYMENT_KEY, "device_trust"
    )
    subsamples = resampling.Subsamples([*PAYMENT_KEY, "copy"])
    return resampling.resample_means(
        with_copy_index(payments, "copy"), "device_trust", subsamples
    )


def mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% percentile interval for the mean balance from 50 seeded 10% subsamples."""
    payments = read_table(spark, data_dir, "payments")
    return resampling.mean_confidence_interval(payments, "balance", _SUBSAMPLES).drop(
        "group_mean"
    )


def channel_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each channel's mean device trust by subsampling."""
    payments = read_table(spark, data_dir, "payments")
    return resampling.mean_confidence_interval(
        payments, "device_trust", _SUBSAMPLES, by=["channel"]
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of balances with ten equal-width bins, normalized to unit area."""
    payments = read_table(spark, data_dir, "payments")
    return density.histogram(payments, ["balance"]).drop("column_name")


def histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of three payment predictors, sharing bins across classes."""
    payments = filter_labelled_rows(read_table(spark, data_dir, "payments"))
    predictors = ["balance", "device_trust", "session_seconds"]
    return density.histogram(payments, predictors, by=["label"]).drop("upper")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all logged offer scores."""
    curve = density.kernel_density(read_scored_offers(spark, data_dir), ["score"])
    return curve.select("point", "x", "density")


def wide_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel densities for all activity measures at once, to within 0.001 / bandwidth."""
    activity = read_table(spark, data_dir, "party_activity")
    return density.kernel_density(activity, ACTIVITY_MEASURES, tolerance=0.001)


def distribution_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the histogram, density curve and interval markers of device trust from 0.2 to 0.95.

    Logs and saves the column's summary statistics.
    """
    payments = read_table(spark, data_dir, "payments")
    profile = density.distribution_profile(
        payments, "device_trust", x_min=0.2, x_max=0.95, subsamples=_SUBSAMPLES
    )
    log_and_save_reports(spark, output_dir, summary=profile.summary)
    return profile.layers
