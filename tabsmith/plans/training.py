"""Jobs for training, scoring and evaluating classifiers.

Unless stated otherwise, each job predicts whether a payment is challenged, using the payments that
have label 0 or 1 and no missing predictors.
"""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Observation, SparkSession

from tabsmith.functions import sql
from tabsmith.operators import estimators, metrics, validation
from tabsmith.operators.classifier import BINARY_CLASSES, Classifier, fit_classifier
from tabsmith.operators.cleaning import Cleaner
from tabsmith.operators.curves import evaluation_report
from tabsmith.operators.encoding import Predictors
from tabsmith.operators.importance import coefficient_importance
from tabsmith.operators.splitting import assign_split, separate_train_test
from tabsmith.operators.vectors import with_ml_features
from tabsmith.plans.bank import (
    PARTY_KEY,
    PARTY_PREDICTORS,
    PAYMENT_KEY,
    PAYMENT_PREDICTORS,
    split_payments_by_date,
    with_party_columns,
)
from tabsmith.plans.outputs import (
    save_outputs,
    get_default_output_dir,
    log_and_save_reports,
    save_artifact,
)
from tabsmith.sources.storage import materialize
from tabsmith.sources.tables import read_table
from tabsmith.sources.versions import Table


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
    name: str = "logistic",
    threshold: float | None = None,
) -> DataFrame:
    """Train a classifier on pre-cutoff payments and return its metrics on the out-of-time holdout.

    Defaults to logistic regression. Saves the classifier and its test predictions.
    """
    evaluation = validation.train_and_evaluate(
        split_payments_by_date(spark, data_dir),
        PAYMENT_PREDICTORS,
        estimator or estimators.logistic(),
        name,
        threshold,
        classes=BINARY_CLASSES,
    )
    save_outputs(
        spark,
        output_dir,
        classifier=evaluation.classifier,
        predictions=evaluation.predictions,
    )
    return evaluation.metrics().selectExpr(
        "model_name",
        f"{evaluation.classifier.n_train}L AS n_train",
        "n AS n_test",
        *("roc_auc", "pr_auc", "precision", "recall", "f1", "accuracy"),
    )


def fit_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression and score the out-of-time holdout.

    Also adds a prediction at threshold 0.3. Saves the classifier and reports its metrics at that
    threshold.
    """
    return _score_holdout(
        spark, data_dir, output_dir, estimators.logistic(), "logistic", 0.3
    )


def decision_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree and score the out-of-time holdout.

    Saves the classifier and reports its metrics.
    """
    return _score_holdout(
        spark, data_dir, output_dir, estimators.decision_tree(), "tree"
    )


def random_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest and score the out-of-time holdout.

    Saves the classifier and reports its metrics.
    """
    return _score_holdout(
        spark, data_dir, output_dir, estimators.random_forest(), "forest"
    )


def boosted_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees and score the out-of-time holdout.

    Saves the classifier and reports its metrics.
    """
    return _score_holdout(
        spark, data_dir, output_dir, estimators.boosted_trees(), "boosted"
    )


def perceptron_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small multilayer perceptron and score the out-of-time holdout.

    Saves the classifier and reports its metrics.
    """
    return _score_holdout(
        spark, data_dir, output_dir, estimators.Perceptron(), "perceptron"
    )


def _score_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    estimator: Estimator,
    name: str,
    threshold: float | None = None,
) -> DataFrame:
    splits = split_payments_by_date(spark, data_dir)
    evaluation = validation.train_and_evaluate(
        splits, PAYMENT_PREDICTORS, estimator, name, threshold, classes=BINARY_CLASSES
    )
    save_outputs(spark, output_dir, classifier=evaluation.classifier)
    columns = ["payment_id", "label", "probability", "prediction", "predicted"]
    scores = materialize(evaluation.predictions.select(*columns))
    log_and_save_reports(
        spark,
        output_dir,
        metrics=evaluation_report(scores, "label", "probability", "predicted"),
    )
    return scores.drop("predicted") if threshold is None else scores


def compare_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train five classifier types on the same random split and rank them by test ROC AUC.

    Saves each classifier and its test predictions.
    """
    candidates = {
        "boosted": estimators.boosted_trees(),
        "perceptron": estimators.Perceptron(),
        "forest": estimators.random_forest(),
        "logistic": estimators.logistic(),
        "tree": estimators.decision_tree(),
    }
    splits = separate_train_test(
        assign_split(read_table(spark, data_dir, "payments"), PAYMENT_KEY)
    )
    evaluations = validation.train_candidates(
        splits, PAYMENT_PREDICTORS, candidates, classes=BINARY_CLASSES
    )
    for evaluation in evaluations:
        model_dir = output_dir and f"{output_dir}/{evaluation.name}"
        save_outputs(
            spark,
            model_dir,
            classifier=evaluation.classifier,
            predictions=evaluation.predictions,
        )
    return validation.build_leaderboard(evaluations).select(
        "model_name",
        *metrics.OUTCOMES,
        "accuracy",
        *metrics.RATE_EXPRESSIONS,
        "roc_auc",
        "pr_auc",
        "rank",
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute out-of-fold logistic regression scores for all valid payments.

    Both the encoding and the model are fitted without the held-out fold. Reports F1, ROC AUC and
    PR AUC per fold, with their mean and standard deviation.
    """
    payments = read_table(spark, data_dir, "payments")
    cv_result = validation.cross_validate(
        payments,
        PAYMENT_PREDICTORS,
        estimators.logistic(),
        PAYMENT_KEY,
        classes=BINARY_CLASSES,
    )
    columns = ["payment_id", "label", "fold", "probability", "prediction"]
    scores = materialize(cv_result.scores().select(*columns))
    fold_metrics = evaluation_report(scores, score="probability", by=["fold"])
    log_and_save_reports(
        spark, output_dir, metrics=validation.aggregate_fold_metrics(fold_metrics)
    )
    return scores.drop("prediction")


def tuned_threshold_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the decision threshold by out-of-fold F1 and evaluate it on the out-of-time holdout.

    Returns one row for the default threshold ('own') and one for the tuned threshold ('tuned').
    Tuning uses only pre-cutoff payments, so leakage does not inflate the gain. Saves the
    classifier.
    """
    train_df, test_df = split_payments_by_date(spark, data_dir)
    estimator = estimators.logistic()
    cv_result = validation.cross_validate(
        train_df, PAYMENT_PREDICTORS, estimator, PAYMENT_KEY, classes=BINARY_CLASSES
    )
    threshold = cv_result.best_threshold()
    classifier = fit_classifier(cv_result.folds.rows, PAYMENT_PREDICTORS, estimator)
    save_outputs(spark, output_dir, classifier=classifier)
    evaluation = validation.evaluate(
        classifier, test_df, "logistic", threshold, classes=BINARY_CLASSES
    )
    stacked_predictions = evaluation.predictions.selectExpr(
        "label",
        f"stack(2, 'own', 0.5D, prediction, 'tuned', {sql.number(threshold)}, predicted)"
        " AS (decision, threshold, decided)",
    )
    threshold_metrics = metrics.binary_metrics(
        stacked_predictions, prediction="decided", by=["decision", "threshold"]
    )
    return threshold_metrics.drop("n_unjudged")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then reload it and score all payments, including open cases.

    Overwrites the scores table.
    """
    output_dir = output_dir or get_default_output_dir(
        spark, "score_with_saved_model", data_dir
    )
    payments = read_table(spark, data_dir, "payments")
    classifier = fit_classifier(
        payments, PAYMENT_PREDICTORS, estimators.random_forest()
    )
    loaded_classifier = Classifier.load(
        save_artifact(spark, output_dir, "classifier", classifier)
    )
    scores = loaded_classifier.score(payments).selectExpr(
        "payment_id",
        "label",
        "probability IS NOT NULL AS scored",
        "probability",
        "prediction",
    )
    return Table(spark, f"{output_dir}/scores").replace(scores)


def one_vs_rest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each party's account plan with one-vs-rest logistic regression.

    Saves the classifier and reports accuracy and per-class metrics on the test set.
    """
    parties = read_table(spark, data_dir, "parties").filter("plan_class IS NOT NULL")
    parties = assign_split(parties.filter(PARTY_PREDICTORS.complete), PARTY_KEY)
    train_df = separate_train_test(parties).train
    estimator = estimators.one_vs_rest(estimators.logistic())
    classifier = fit_classifier(
        train_df, PARTY_PREDICTORS, estimator, "plan_class", classes=None
    )
    predictions = classifier.score(parties).select(
        "prty_id", "plan_class", "split", "prediction"
    )
    test_predictions = separate_train_test(predictions).test
    save_outputs(spark, output_dir, classifier=classifier)
    log_and_save_reports(
        spark,
        output_dir,
        accuracy=metrics.accuracy(test_predictions, "plan_class"),
        classes=metrics.class_report(test_predictions, "plan_class"),
    )
    return predictions


def multiclass_train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Train a multiclass account plan classifier and return per-class metrics on a holdout set.

    Defaults to multinomial logistic regression. Saves the classifier and its test predictions.
    """
    parties = read_table(spark, data_dir, "parties").filter("plan_class IS NOT NULL")
    parties = assign_split(parties.filter(PARTY_PREDICTORS.complete), PARTY_KEY)
    columns = [*PARTY_KEY, *PARTY_PREDICTORS.names, "plan_class", "split"]
    parties = materialize(parties.select(*columns), partition_by=["split"])
    estimator = estimator or estimators.logistic(multinomial=True)
    evaluation = validation.train_and_evaluate(
        separate_train_test(parties),
        PARTY_PREDICTORS,
        estimator,
        "plans",
        label="plan_class",
    )
    save_outputs(
        spark,
        output_dir,
        classifier=evaluation.classifier,
        predictions=evaluation.predictions,
    )

    count_columns = sql.aliased_columns(
        n_rows="count(*)", n_train="count_if(split = 'train')"
    )
    class_metrics = materialize(
        metrics.class_report(evaluation.predictions, "plan_class")
    )
    accuracy = class_metrics.selectExpr("try_divide(sum(tp), sum(tp + fn))").scalar()
    return (
        parties.groupBy("plan_class")
        .agg(*count_columns)
        .join(
            class_metrics.withColumnRenamed("label", "plan_class"), "plan_class", "left"
        )
        .withColumn("accuracy", accuracy)
        .fillna(0)
    )


def sparse_vector_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each party's churn risk from its stored merchant affinity vector.

    Trains a logistic regression on the unscaled features and saves it.
    """
    affinities = with_party_columns(
        read_table(spark, data_dir, "party_vectors"), data_dir, "label"
    )
    parties = with_ml_features(affinities, "affinity")
    classifier = fit_classifier(parties, None, estimators.logistic())
    save_outputs(spark, output_dir, classifier=classifier)
    return classifier.score(parties).select(
        "prty_id", "label", "probability", "prediction"
    )


def clean_train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, clean and encode raw payments, then train and evaluate a classifier.

    All preprocessing is fitted on the training set. Returns a single row of metrics, with row
    counts that reconcile to the input. Saves the cleaner, the classifier, the test predictions and
    the coefficient-based feature importances.
    """
    predictors = Predictors(
        ("amount", "balance", "device_trust"), ("is_abroad",), ("channel",)
    )
    valid_condition = (
        "label IN (0, 1) AND channel IS NOT NULL AND is_abroad IS NOT NULL"
    )
    payments = read_table(spark, data_dir, "payments")
    observation = Observation()
    payments = payments.observe(
        observation,
        *sql.aliased_columns(all="count(*)", usable=f"count_if({valid_condition})"),
    )
    valid_payments = payments.filter(valid_condition).select(
        *PAYMENT_KEY, *predictors.names, "label"
    )
    split_df = materialize(
        assign_split(valid_payments, PAYMENT_KEY), partition_by=["split"]
    )
    n_input = observation.get["all"]
    n_usable = observation.get["usable"]

    cleaner = Cleaner.fit(
        separate_train_test(split_df).train, predictors.numerical, by=["channel"]
    )
    evaluation = validation.train_and_evaluate(
        separate_train_test(cleaner.clean(split_df)),
        predictors,
        estimators.logistic(),
        "logistic",
        classes=BINARY_CLASSES,
    )
    classifier = evaluation.classifier
    save_outputs(
        spark,
        output_dir,
        cleaner=cleaner,
        classifier=classifier,
        predictions=evaluation.predictions,
        importance=coefficient_importance(
            classifier.model, classifier.encoding.slots(spark)
        ),
    )
    row_counts = sql.aliased_columns(
        n_input=f"{n_input}L",
        n_usable=f"{n_usable}L",
        n_dropped=f"{n_usable - classifier.n_train}L - n",
        n_train=f"{classifier.n_train}L",
        n_test="n",
    )
    return evaluation.metrics().select(
        *row_counts,
        *metrics.OUTCOMES,
        "accuracy",
        "precision",
        "recall",
        "roc_auc",
        "pr_auc",
    )
