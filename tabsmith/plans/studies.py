"""Jobs that engineer features from several raw tables and train classifiers on them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tabsmith.functions import sql
from tabsmith.operators import estimators, validation
from tabsmith.operators.classifier import (
    BINARY_CLASSES,
    fit_classifier,
    filter_labelled_rows,
    training_set,
)
from tabsmith.operators.cleaning import Cleaner
from tabsmith.operators.concurrency import side_by_side
from tabsmith.operators.curves import evaluation_report
from tabsmith.operators.encoding import Predictors
from tabsmith.operators.splitting import assign_split, separate_train_test
from tabsmith.plans.bank import (
    BIRTHDAY_WEEKS,
    BEFORE_CUTOFF,
    PARTY_KEY,
    with_payment_features,
)
from tabsmith.plans.outputs import save_outputs, log_and_save_reports
from tabsmith.sources.storage import materialize, create_small_dataframe
from tabsmith.sources.tables import read_table

_AGGREGATE_FEATURES = ("n_payments", "mean_amount", "mean_outflow")
_CHURN_PREDICTORS = Predictors(("tenure_months", "credit_score", *_AGGREGATE_FEATURES))

_RAW_FEATURES = ("amount", "balance", "device_trust")
_TEXT_RATIO_FEATURES = ("digit_ratio", "punct_ratio")
_BIRTHDAY_WEEK_FEATURES = tuple(f"week_{week}" for week in BIRTHDAY_WEEKS)
_FEATURE_SETS = {
    "raw": Predictors(_RAW_FEATURES),
    "text": Predictors(_RAW_FEATURES + _TEXT_RATIO_FEATURES),
    "birthday": Predictors(_RAW_FEATURES, _BIRTHDAY_WEEK_FEATURES),
    "all": Predictors(_RAW_FEATURES + _TEXT_RATIO_FEATURES, _BIRTHDAY_WEEK_FEATURES),
}


def party_churn_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each party's churn risk from its attributes, payments and account activity.

    Labelled parties are split 80/20, and the rest are assigned to the 'open' split. Clipping
    bounds, imputation values, scaling and the logistic regression are all fitted on the training
    set. Saves the cleaner and the classifier, and reports test metrics.
    """
    parties = assign_split(_read_parties_with_aggregates(spark, data_dir), PARTY_KEY)
    parties = parties.withColumn("split", expr("IF(label IN (0, 1), split, 'open')"))
    parties = materialize(parties, partition_by=["split"])

    train_df = separate_train_test(parties).train
    feature_names = _CHURN_PREDICTORS.names
    cleaner = Cleaner.fit(
        train_df, feature_names, by=["segment"], rel_error=0, fill_all=True
    )
    classifier = fit_classifier(
        cleaner.clean(train_df), _CHURN_PREDICTORS, estimators.logistic()
    )
    save_outputs(spark, output_dir, cleaner=cleaner, classifier=classifier)

    scored_parties = classifier.score(
        cleaner.clean(parties.withColumn("raw", struct(*_AGGREGATE_FEATURES)))
    )
    scores = materialize(
        scored_parties.select(
            "prty_id", "label", "split", "raw.*", "probability", "prediction"
        )
    )
    log_and_save_reports(
        spark,
        output_dir,
        metrics=evaluation_report(
            separate_train_test(scores).test, score="probability"
        ),
    )
    return scores.drop("prediction")


def _read_parties_with_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    def aggregate_by_party(table: str, **aggregates: str) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .groupBy("prty_id")
            .agg(*sql.aliased_columns(**aggregates))
        )

    payment_stats = aggregate_by_party(
        "payments",
        n_payments="count(*)",
        mean_amount=f"avg({sql.finite_or_null('amount')})",
    )
    activity_stats = aggregate_by_party(
        "party_activity", mean_outflow=f"avg({sql.finite_or_null('outflow')})"
    )
    return (
        read_table(spark, data_dir, "parties")
        .join(payment_stats, "prty_id", "left")
        .join(activity_stats, "prty_id", "left")
        .select("prty_id", "label", "segment", *_CHURN_PREDICTORS.names)
        .fillna({"n_payments": 0})
    )


def derived_feature_lift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the lift from adding text ratios and birthday-week flags to the raw features.

    Trains four logistic regressions, one per feature set, on pre-cutoff payments and evaluates them
    on the out-of-time holdout. ``lift`` is the gain in ROC AUC over the 'raw' baseline. Features
    are derived and encoded only once. Saves each feature set's classifier and test predictions.
    """
    payments = filter_labelled_rows(read_table(spark, data_dir, "payments"))
    valid_payments = payments.filter(
        f"datestamp IS NOT NULL AND {sql.all_finite(_RAW_FEATURES)}"
    )
    features_df = with_payment_features(valid_payments, data_dir).selectExpr(
        *("payment_id", "label", *_RAW_FEATURES),
        *(f"coalesce({ratio}, 0D) AS {ratio}" for ratio in _TEXT_RATIO_FEATURES),
        *(
            f"flags[{week}] AS {name}"
            for week, name in zip(BIRTHDAY_WEEKS, _BIRTHDAY_WEEK_FEATURES)
        ),
        f"IF({BEFORE_CUTOFF}, 'train', 'test') AS split",
    )
    train_df, test_df = separate_train_test(
        materialize(features_df, partition_by=["split"])
    )

    with training_set(train_df, _FEATURE_SETS["all"]) as train_set:
        subsets = [
            train_set.restricted(predictors) for predictors in _FEATURE_SETS.values()
        ]
        classifiers = side_by_side(
            spark, [partial(subset.fit, estimators.logistic()) for subset in subsets]
        )
    evaluations = [
        validation.evaluate(classifier, test_df, name, classes=BINARY_CLASSES)
        for name, classifier in zip(_FEATURE_SETS, classifiers)
    ]
    for evaluation in evaluations:
        model_dir = output_dir and f"{output_dir}/{evaluation.name}"
        save_outputs(
            spark,
            model_dir,
            classifier=evaluation.classifier,
            predictions=evaluation.predictions,
        )

    metrics_by_model = {
        row.model_name: row
        for row in validation.build_leaderboard(evaluations).collect()
    }
    return create_small_dataframe(
        spark,
        [
            (name, train_set.n_rows, row.n, row.roc_auc, row.pr_auc)
            for name, row in metrics_by_model.items()
        ]
        or [(name, train_set.n_rows, 0, None, None) for name in _FEATURE_SETS],
        "feature_set string, n_train bigint, n_test bigint, roc_auc double, pr_auc double",
    ).withColumn(
        "lift",
        col("roc_auc")
        - (metrics_by_model["raw"].roc_auc if metrics_by_model else None),
    )
