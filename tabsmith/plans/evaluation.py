"""Jobs that evaluate deployed models from their logged scores and predictions."""

from pyspark.sql import DataFrame, SparkSession

from tabsmith.functions.scores import apply_threshold
from tabsmith.operators import curves, metrics
from tabsmith.operators.classifier import filter_labelled_rows
from tabsmith.plans.bank import read_scored_offers, with_party_columns
from tabsmith.sources.tables import read_table

_MODEL_KEY = ("model_identifier",)
# Purpose classes that are reported even if they never occur.
_MONITORED_CLASSES = (99,)


def threshold_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Reclassify every logged offer at a probability threshold, keeping the original prediction."""
    predicted = apply_threshold("score", threshold).alias("predicted")
    return read_scored_offers(spark, data_dir).select(
        "score_id", "prediction", "score", predicted
    )


def precision_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision for each purpose class."""
    return _build_purpose_report(spark, data_dir).select(
        "label", "tp", "fp", "precision"
    )


def recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall for each purpose class."""
    return _build_purpose_report(spark, data_dir).select("label", "tp", "fn", "recall")


def f1_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score for each purpose class."""
    return _build_purpose_report(spark, data_dir).select(
        "label", "tp", "fp", "fn", "f1"
    )


def _build_purpose_report(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "purpose_reviews")
    return metrics.class_report(reviews, classes=_MONITORED_CLASSES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the purpose classes."""
    return metrics.confusion_matrix(read_table(spark, data_dir, "purpose_reviews"))


def accuracy(spark: SparkSession, data_dir: str, delimiter: str = "_") -> DataFrame:
    """Compute each legacy model's accuracy from delimited label/prediction strings.

    Malformed strings count as incorrect predictions.
    """
    outcome_lines = read_table(spark, data_dir, "outcome_lines")
    return metrics.packed_accuracy(
        outcome_lines, "labels_predictions", delimiter, by=_MODEL_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each offer model's ROC curve."""
    return curves.exact_auc(read_scored_offers(spark, data_dir), by=_MODEL_KEY).drop(
        "pr_auc"
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each offer model's precision-recall curve."""
    return curves.exact_auc(read_scored_offers(spark, data_dir), by=_MODEL_KEY).drop(
        "roc_auc"
    )


def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer model's ROC AUC and PR AUC to within 0.005, without sorting scores."""
    auc_df = curves.approximate_areas(
        read_scored_offers(spark, data_dir), by=_MODEL_KEY, tolerance=0.005
    )
    return auc_df.drop("error_bound")


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each offer model's ROC and precision-recall curves."""
    return curves.curve_points(read_scored_offers(spark, data_dir), by=_MODEL_KEY)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each offer model's F1, with every score as a candidate."""
    return curves.best_f1_threshold(read_scored_offers(spark, data_dir), by=_MODEL_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer model's confusion counts and rates at thresholds in steps of 0.01."""
    thresholds = [percent / 100 for percent in range(101)]
    sweep = metrics.threshold_sweep(
        read_scored_offers(spark, data_dir), thresholds, by=_MODEL_KEY
    )
    return sweep.withColumnRenamed("step", "threshold_pct").drop("threshold")


def monthly_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics for each offer model to monitor performance degradation."""
    month_start_expr = "trunc(date(scored_at), 'month') AS month_start"
    offers = read_scored_offers(spark, data_dir).selectExpr("*", month_start_expr)
    group_cols = [*_MODEL_KEY, "month_start"]
    return curves.evaluation_report(offers, by=group_cols).select(
        *group_cols, "n", "accuracy", "precision", "recall", "roc_auc", "pr_auc"
    )


def segment_model_scorecard(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Compare each offer model's metrics across customer segments at the given threshold."""
    offers = filter_labelled_rows(read_scored_offers(spark, data_dir)).filter(
        "score IS NOT NULL"
    )
    predictions = offers.withColumn("predicted", apply_threshold("score", threshold))
    return metrics.binary_metrics(
        with_party_columns(predictions, data_dir, "segment"),
        prediction="predicted",
        by=[*_MODEL_KEY, "segment"],
    ).drop("n_unjudged")
