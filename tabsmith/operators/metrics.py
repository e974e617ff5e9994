"""Count-based classification metrics. All are aggregations, so class skew cannot overload a task.

Precision, recall and F1 are 0 when their denominator is zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tabsmith.functions import sql
from tabsmith.functions.scores import parse_label_and_prediction
from tabsmith.operators.ordering import with_range_id

RATE_EXPRESSIONS = {
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
}
# The (label, prediction) pair for each outcome, with 1 as the positive class.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def outcome_counts(
    label: str = "label", prediction: str = "prediction"
) -> dict[str, str]:
    """Build SQL aggregates for ``tp, fp, fn, tn`` over rows where both columns are 0 or 1."""
    label, prediction = sql.as_double(label), sql.as_double(prediction)
    return {
        outcome: f"count_if({label} = {actual} AND {prediction} = {predicted})"
        for outcome, (actual, predicted) in OUTCOMES.items()
    }


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``precision, recall, f1, accuracy`` to outcome counts. Accuracy is null for zero rows."""
    rates = sql.aliased_columns(
        **RATE_EXPRESSIONS, accuracy="try_divide(tp + tn, tp + fp + fn + tn)"
    )
    return counts_df.select("*", *rates)


def binary_metrics(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``by, tp, fp, fn, tn, n_unjudged`` and the four rates for batch or streaming input."""
    counts_df = df.groupBy(*sql.names(by)).agg(
        *sql.aliased_columns(**outcome_counts(label, prediction), _rows="count(*)")
    )
    invalid_count_expr = "_rows - tp - fp - fn - tn AS n_unjudged"
    return with_rates(counts_df.selectExpr("* EXCEPT (_rows)", invalid_count_expr))


def class_report(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[int | float | str] = (),
) -> DataFrame:
    """Return ``label, tp, fp, fn, precision, recall, f1`` for each class.

    Covers every class in the labels, the predictions or ``classes``. Rows with a null label or
    prediction are excluded.
    """
    # Each row contributes counts to both its actual class and its predicted class.
    outcomes_df = _select_valid_predictions(df, label, prediction).selectExpr(
        "stack(2, label, int(label = prediction), 0, int(label != prediction),"
        " prediction, 0, int(label != prediction), 0) AS (label, tp, fp, fn)"
    )
    if classes:
        classes_df = df.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(list(classes)))
        )
        outcomes_df = outcomes_df.union(classes_df.selectExpr("*", "0", "0", "0"))
    counts_df = outcomes_df.groupBy("label").agg(
        *sql.aliased_columns(tp="sum(tp)", fp="sum(fp)", fn="sum(fn)")
    )
    return counts_df.select("*", *sql.aliased_columns(**RATE_EXPRESSIONS))


def accuracy(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``by, n, n_unjudged, n_correct, accuracy`` for any number of classes.

    Rows with a null label or prediction are counted in ``n_unjudged`` and treated as incorrect.
    """
    is_correct = f"({sql.name(label)} = {sql.name(prediction)})"
    return df.groupBy(*sql.names(by)).agg(
        *sql.aliased_columns(
            n="count(*)",
            n_unjudged=f"count(*) - count({is_correct})",
            n_correct=f"count_if({is_correct})",
            accuracy=f"try_divide(count_if({is_correct}), count(*))",
        )
    )


def packed_accuracy(
    df: DataFrame, column: str, delimiter: str = "_", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy`` from delimited label/prediction strings, reporting ``n_malformed``."""
    label, prediction = parse_label_and_prediction(sql.name(column), delimiter)
    parsed_df = df.select(
        *sql.names(by), label.alias("_label"), prediction.alias("_prediction")
    )
    counts_df = accuracy(parsed_df, "_label", "_prediction", by)
    return counts_df.withColumnRenamed("n_unjudged", "n_malformed")


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``label, prediction, n, share_of_label, share_of_prediction``, empty cells included.

    Only the classes, whose number is the model's and not the table's, are laid out as a square.
    """
    cells_df = (
        _select_valid_predictions(df, label, prediction)
        .groupBy("label", "prediction")
        .count()
    )
    empty_cells_df = (
        cells_df.selectExpr(
            "array_union(collect_set(label), collect_set(prediction)) AS classes"
        )
        .selectExpr("explode(classes) AS label", "classes")
        .repartition("label")
        .selectExpr("label", "explode(classes) AS prediction", "0L AS count")
    )
    share_exprs = {
        f"share_of_{column}": f"coalesce(try_divide(n, sum(n) OVER (PARTITION BY {column})), 0D)"
        for column in ("label", "prediction")
    }
    matrix_df = (
        cells_df.union(empty_cells_df)
        .groupBy("label", "prediction")
        .agg(*sql.aliased_columns(n="sum(count)"))
    )
    return matrix_df.select("*", *sql.aliased_columns(**share_exprs))


def threshold_sweep(
    df: DataFrame,
    thresholds: Sequence[float],
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute outcome counts and rates per group and threshold, predicting 1 if score >= threshold.

    ``step`` is the zero-based index of the threshold in ascending order. Each row is counted once,
    bucketed by how many thresholds its score meets, so a finer grid adds almost no cost.
    """
    thresholds = sorted({float(threshold) for threshold in thresholds})
    group_cols = sql.names(by)
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    desc_window = f"OVER ({partition_clause} ORDER BY _range DESC)"
    # Each bucket emits the steps down to the next non-empty bucket. The highest bucket also emits
    # the steps above it.
    return with_rates(
        with_range_id(filter_scored_rows(df, label, score, by), "_score", thresholds)
        .groupBy(*group_cols, "_range")
        .agg(
            *sql.aliased_columns(
                _pos="count_if(_label = 1)", _neg="count_if(_label = 0)"
            )
        )
        .selectExpr(
            "*",
            f"lead(_range, 1, 0) {desc_window} AS _first",
            f"IF(row_number() {desc_window} = 1, {len(thresholds)}, _range) - 1 AS _last",
            *(
                f"sum({column}) {desc_window} AS {column}_through"
                for column in ("_pos", "_neg")
            ),
            *(
                f"sum({column}) OVER ({partition_clause}) AS {column}_total"
                for column in ("_pos", "_neg")
            ),
        )
        .filter("_first <= _last")
        .selectExpr("*", "explode(sequence(_first, _last)) AS step")
        .selectExpr(
            *group_cols,
            "step",
            f"{sql.double_array_literal(thresholds)}[step] AS threshold",
            "IF(step < _range, _pos_through, 0) AS tp",
            "IF(step < _range, _neg_through, 0) AS fp",
            "_pos_total - tp AS fn",
            "_neg_total - fp AS tn",
        )
    )


def filter_scored_rows(
    df: DataFrame, label: str, score: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols, _label, _score`` from rows with a 0/1 label and a finite score."""
    return df.selectExpr(
        *sql.names(passthrough_cols),
        f"{sql.as_double(label)} AS _label",
        f"{sql.as_double(score)} AS _score",
    ).filter(f"_label IN (0, 1) AND {sql.is_finite('_score')}")


def _select_valid_predictions(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Select ``label`` and ``prediction``, coerced to a common type, where neither is null."""
    label = sql.name(label)
    prediction = sql.name(prediction)
    return df.filter(f"{label} IS NOT NULL AND {prediction} IS NOT NULL").selectExpr(
        f"coalesce({label}, {prediction}) AS label",
        f"coalesce({prediction}, {label}) AS prediction",
    )
