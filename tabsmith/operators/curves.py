"""ROC and precision-recall curves and their AUCs, for any number of groups of any size.

Only rows with label 0 or 1 and a finite score are used. Every distinct score is an inclusive
threshold, so tied rows share a curve point. Both AUCs use the trapezoidal rule, and are null unless
both classes occur. The precision-recall curve starts at recall 0 with its first point's precision;
its AUC is not the same as average precision.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsmith.functions import sql
from tabsmith.operators.metrics import (
    OUTCOMES,
    RATE_EXPRESSIONS,
    outcome_counts,
    filter_scored_rows,
)
from tabsmith.operators.ordering import running_totals
from tabsmith.operators.skew import lookup_join
from tabsmith.sources.storage import materialize

_CLASS_COUNT_AGGS = {"pos": "count_if(_label = 1)", "neg": "count_if(_label = 0)"}

# `pos` and `neg` are the counts at one curve step; `pos_through` and `neg_through` are cumulative.
_PRECISION_AFTER = "(pos_through / (pos_through + neg_through))"
_PRECISION_BEFORE = (
    "try_divide(pos_through - pos, pos_through - pos + neg_through - neg)"
)
_STEP_PRECISION = (
    f"(({_PRECISION_AFTER} + coalesce({_PRECISION_BEFORE}, {_PRECISION_AFTER})) / 2)"
)
_POS_NEG_PAIRS = "(double(sum(pos)) * sum(neg))"
_AUC_AGGS = {
    "n_pos": "coalesce(sum(pos), 0)",
    "n_neg": "coalesce(sum(neg), 0)",
    "roc_auc": f"try_divide(sum(neg * (pos_through - pos / 2)), {_POS_NEG_PAIRS})",
    "pr_auc": f"IF({_POS_NEG_PAIRS} > 0, sum(pos * {_STEP_PRECISION}) / sum(pos), NULL)",
}

# About 14,000 bins of equal width in log odds, which get narrower near probabilities 0 and 1.
_CLIPPED_SCORE = "least(greatest(_score, 1e-12D), 1 - 1e-12D)"
_SCORE_BIN = f"floor(256 * ln({_CLIPPED_SCORE} / (1 - {_CLIPPED_SCORE})))"


def curve_points(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC and precision-recall curve points, numbered by descending threshold.

    Returns ``by, point, threshold, tp, fp, recall, false_positive_rate, precision``.
    """
    return _cumulative_counts_by_score(
        filter_scored_rows(df, label, score, by), by, point="1L"
    ).selectExpr(
        *sql.names(by),
        "point_through AS point",
        "_score AS threshold",
        "pos_through AS tp",
        "neg_through AS fp",
        "coalesce(try_divide(pos_through, pos_total), 0D) AS recall",
        "coalesce(try_divide(neg_through, neg_total), 0D) AS false_positive_rate",
        f"{_PRECISION_AFTER} AS precision",
    )


def exact_auc(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact AUCs per group, returning ``by, n_pos, n_neg, roc_auc, pr_auc``."""
    cumulative_df = _cumulative_counts_by_score(
        filter_scored_rows(df, label, score, by), by
    )
    return cumulative_df.groupBy(*sql.names(by)).agg(*sql.aliased_columns(**_AUC_AGGS))


def evaluation_report(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    correct: str | None = None,
) -> DataFrame:
    """Compute all metrics per group: the AUCs from the score, the rest from the 0/1 prediction.

    Returns ``by, n, tp, fp, fn, tn, roc_auc, pr_auc, precision, recall, f1, accuracy``. If 0
    represents several classes, pass a boolean column as ``correct`` to compute accuracy from.
    """
    matches_label = f"{sql.as_double(label)} = {sql.as_double(prediction)}"
    predictions_df = df.filter(f"{sql.as_double(prediction)} IN (0, 1)").selectExpr(
        "*", f"{sql.name(correct) if correct else matches_label} AS _correct"
    )
    scored_df = filter_scored_rows(
        predictions_df, label, score, [*by, prediction, "_correct"]
    )
    counts = outcome_counts("_label", prediction)
    totals = dict(
        zip(OUTCOMES, ("sum(tp)", "sum(fp)", "sum(pos - tp)", "sum(neg - fp)"))
    )
    return (
        _cumulative_counts_by_score(
            scored_df,
            by,
            tp=counts["tp"],
            fp=counts["fp"],
            correct="count_if(_correct)",
        )
        .groupBy(*sql.names(by))
        .agg(
            *sql.aliased_columns(
                n="coalesce(sum(pos + neg), 0)",
                **{
                    outcome: f"coalesce({total}, 0)"
                    for outcome, total in totals.items()
                },
                roc_auc=_AUC_AGGS["roc_auc"],
                pr_auc=_AUC_AGGS["pr_auc"],
                _correct="sum(correct)",
            )
        )
        .select(
            "*",
            *sql.aliased_columns(
                **RATE_EXPRESSIONS, accuracy="try_divide(_correct, n)"
            ),
        )
        .drop("_correct")
    )


def best_f1_threshold(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, threshold, tp, fp, fn, f1`` at the highest threshold that maximizes F1."""
    # Doubles cannot distinguish all ratios beyond 1e8 rows, so divide with 25 decimal places.
    half_f1 = "CAST(tp AS decimal(13, 0)) / CAST(2 * tp + fp + fn AS decimal(24, 0))"
    return (
        _cumulative_counts_by_score(filter_scored_rows(df, label, score, by), by)
        .selectExpr(
            "*",
            "pos_through AS tp",
            "neg_through AS fp",
            "pos_total - pos_through AS fn",
        )
        .groupBy(*sql.names(by))
        .agg(
            *sql.aliased_columns(
                _best=f"max(struct({half_f1} AS f1, _score AS threshold, tp, fp, fn))"
            )
        )
        .select(*sql.names(by), "_best.*")
        .selectExpr("* EXCEPT (f1)", f"{RATE_EXPRESSIONS['f1']} AS f1")
    )


def approximate_areas(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate ``exact_auc`` within ``tolerance`` by binning the scores.

    This usually takes one scan and shuffles only bin counts. The counts also bound the error from
    ignoring order within bins, which is returned as ``error_bound``. Groups whose bound exceeds
    the tolerance fall back to the exact computation.
    """
    group_key = f"{sql.group_key(by)} AS _group"
    scored_df = filter_scored_rows(df, label, score, by).selectExpr(
        group_key, "_label", "_score"
    )
    auc_df = materialize(_binned_auc(scored_df))
    exceeds_tolerance = expr(f"error_bound > {sql.number(tolerance)}")
    fallback_groups_df = auc_df.filter(exceeds_tolerance).selectExpr(
        "_group", "true AS _crowded"
    )
    if not fallback_groups_df.isEmpty():
        fallback_rows_df = lookup_join(
            scored_df, fallback_groups_df, ["_group"]
        ).filter("_crowded")
        exact_df = exact_auc(fallback_rows_df, "_label", "_score", ["_group"])
        auc_df = auc_df.filter(~exceeds_tolerance).unionByName(
            exact_df.selectExpr("*", "0D AS error_bound")
        )
    return auc_df.selectExpr(
        *(f"_group.{key}" for key in sql.names(by)), "* EXCEPT (_group)"
    )


def _binned_auc(df: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY _group ORDER BY _bin DESC ROWS UNBOUNDED PRECEDING)"
    # Within a bin, precision is highest if its positives come first, and lowest if they come last.
    max_precision = "try_divide(pos_through, pos_through + neg_through - neg)"
    min_precision = (
        "coalesce(try_divide(pos_through - pos, pos_through - pos + neg_through), 1D)"
    )
    precision_error = f"greatest({max_precision} - {_STEP_PRECISION}, {_STEP_PRECISION} - {min_precision})"
    roc_error = f"sum(IF(mixed, pos / 2 * neg, 0)) / {_POS_NEG_PAIRS}"
    pr_error = f"sum(IF(mixed, pos * {precision_error}, 0)) / sum(pos)"
    error_bound = f"IF({_POS_NEG_PAIRS} > 0, greatest({roc_error}, {pr_error}), 0D)"
    return (
        df.groupBy("_group", *sql.aliased_columns(_bin=_SCORE_BIN))
        .agg(
            *sql.aliased_columns(**_CLASS_COUNT_AGGS, mixed="min(_score) < max(_score)")
        )
        .selectExpr(
            "*",
            *(
                f"sum({column}) {window} AS {column}_through"
                for column in _CLASS_COUNT_AGGS
            ),
        )
        .groupBy("_group")
        .agg(*sql.aliased_columns(**_AUC_AGGS, error_bound=error_bound))
    )


def _cumulative_counts_by_score(
    df: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    return running_totals(
        df, "_score", {**_CLASS_COUNT_AGGS, **extra_aggs}, by, descending=True
    )
