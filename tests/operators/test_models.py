"""Tests for training, scoring, saving and explaining classifiers on data with known labels."""

import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tabsmith.operators import estimators
from tabsmith.operators.classifier import (
    Classifier,
    fit_classifier,
    get_distinct_classes,
    training_set,
)
from tabsmith.operators.encoding import FeatureEncoder, Predictors, split_and_featurize
from tabsmith.operators.splitting import assign_folds, assign_split, separate_train_test
from tabsmith.operators.validation import cross_validate, train_and_evaluate
from tests.compare import assert_same_rows

PREDICTORS = Predictors(numerical=["the.noise", "the signal"])
ESTIMATORS = {
    "logistic": estimators.logistic,
    "multinomial": lambda: estimators.logistic(multinomial=True),
    "boosted": lambda: estimators.boosted_trees(trees=2, depth=1),
    "perceptron": lambda: estimators.Perceptron(iterations=10),
    "one_vs_rest": lambda: estimators.one_vs_rest(estimators.decision_tree()),
    "support_vectors": lambda: LinearSVC(
        maxIter=5, featuresCol="other", labelCol="names"
    ),
    "naive_bayes": lambda: NaiveBayes(modelType="gaussian"),
}


@pytest.fixture
def table(spark):
    return spark.range(0, 400, 1, 2).selectExpr(
        "id",
        "id % 2 AS label",
        "double(label) AS `the signal`",
        "id div 2 % 2 AS `the.noise`",
    )


def test_split_and_fold_depend_only_on_key(table):
    def assign_split_and_fold(df):
        return assign_folds(assign_split(df, ["id"], weights=(3, 1)), ["id"], folds=5)

    subset_rows = assign_split_and_fold(
        table.filter("id > 100").repartition(7)
    ).collect()
    assert set(subset_rows) < set(assign_split_and_fold(table).collect())
    assert len({(row.split, row.fold) for row in subset_rows}) == 10


def test_encoding_does_not_leak_test_data(table):
    split_df = assign_split(table, ["id"]).withColumn(
        "shift", expr("IF(split = 'test', 99, 0)")
    )
    shifted_df = split_df.withColumn("the signal", expr("`the signal` + shift"))
    base_train, shifted_train = (
        split_and_featurize(df, FeatureEncoder(PREDICTORS), ["id"]).sides().train
        for df in (table, shifted_df)
    )
    assert (
        base_train.select("features").collect()
        == shifted_train.select("features").collect()
    )


@pytest.mark.parametrize("name", ESTIMATORS)
def test_classifier_train_evaluate_save_and_load(table, tmp_path, name):
    data = separate_train_test(
        assign_split(table.withColumn("won", expr("label = 1")), ["id"])
    )
    evaluation = train_and_evaluate(
        data, PREDICTORS, ESTIMATORS[name](), name, label="won"
    )
    metrics = evaluation.metrics().first()
    assert (metrics.roc_auc, metrics.pr_auc, metrics.f1, metrics.accuracy) == (
        1,
        1,
        1,
        1,
    )
    assert metrics.n + evaluation.classifier.n_train == 400

    evaluation.classifier.save(str(tmp_path))
    loaded = Classifier.load(str(tmp_path))
    assert_same_rows(
        loaded.score(data.test).collect(), evaluation.predictions.collect()
    )
    incomplete_df = loaded.score(
        table.withColumn("the signal", expr("IF(id < 0, 0D, NULL)"))
    )
    assert incomplete_df.select("margin", "probability", "prediction").first() == (
        None,
        None,
        None,
    )


def test_scoring_works_in_session_with_observed_metrics(table):
    table.observe(Observation(), count("*")).collect()
    classifier = fit_classifier(
        table, PREDICTORS, estimators.logistic(multinomial=True)
    )
    assert classifier.score(table).filter("prediction = label").count() == 400
    assert classifier.model.hasSummary


def test_sql_scoring_matches_mllib(table):
    predictors = Predictors(
        numerical=["id"], binary=["the signal"], categorical=["the.noise"]
    )
    df = table.withColumn(
        "label", expr("int(id + 150 * `the.noise` > 300 OR id % 7 = 0)")
    )
    classifier = fit_classifier(
        df, predictors, LogisticRegression(regParam=0.1, threshold=0.3)
    )
    without_encoding = Classifier(None, classifier.model)
    assert_same_rows(
        classifier.score(df, threshold=0.6).collect(),
        without_encoding.score(classifier.encoding.transform(df), 0.6)
        .drop("features")
        .collect(),
    )


@pytest.mark.parametrize(
    "estimator", [estimators.decision_tree, estimators.random_forest]
)
def test_seeded_model_is_independent_of_partitioning_and_parallelism(
    spark, monkeypatch, estimator
):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "hash(id) % 500 AS x",
        "hash(id, 1) / 3 AS y",
        "int(x + hash(id, 2) % 900 > 0) AS label",
    )

    def fit_and_score(train_df):
        classifier = fit_classifier(
            train_df, Predictors(["x", "y"]), estimator(depth=3)
        )
        return classifier.score(df).toArrow()

    expected = fit_and_score(df)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert (
            fit_and_score(df.repartition(7).sortWithinPartitions("y").cache())
            == expected
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.catalog.clearCache()


def test_training_set_balances_duplicate_rows_across_partitions(spark):
    df = spark.range(100_000).selectExpr("IF(id % 3 = 0, 0, id) AS x", "x % 2 AS label")
    with training_set(df, Predictors(["x"])) as prepared:
        partition_sizes = dict(
            prepared.examples.groupBy(spark_partition_id()).count().collect()
        )
    assert list(partition_sizes.values()) == pytest.approx([25_000] * 4, rel=0.03)


def test_threshold_predicts_original_class_labels(table):
    df = table.withColumn("label", col("label") + 1)
    classifier = fit_classifier(df, PREDICTORS, estimators.logistic(), classes=[1, 2])
    for positive in (1, 2):
        scored_rows = classifier.score(df, threshold=0.6, positive=positive).collect()
        assert all(row.predicted == row.label for row in scored_rows)
        assert all(
            (row.probability > 0.6) == (row.label == positive) for row in scored_rows
        )


@pytest.mark.parametrize("name", ["logistic", "one_vs_rest"])
def test_score_column_does_not_overwrite_predictor_with_same_name(table, name):
    df = table.withColumnRenamed("the signal", "margin")
    classifier = fit_classifier(df, Predictors(["margin"]), ESTIMATORS[name]())
    with pytest.raises(ValueError, match="margin"):
        classifier.score(df)
    scored_df = classifier.score(df, prefix="model_")
    assert (
        scored_df.filter("margin = label AND model_prediction = label").count() == 400
    )


def test_class_count_is_unlimited_unless_limit_is_set(spark):
    assert len(get_distinct_classes(spark.range(10_500), "id")) == 10_500
    with pytest.raises(ValueError, match="over 10 values"):
        get_distinct_classes(spark.range(11), "id", limit=10)


def test_supports_non_consecutive_class_labels(table):
    df = table.withColumn("label", expr("IF(label = 1, 40, `the.noise` - 5)"))
    classes = get_distinct_classes(df, "label")
    tree = fit_classifier(df, PREDICTORS, estimators.decision_tree(), classes=classes)
    assert classes == [-5, -4, 40]
    assert tree.score(df).filter("prediction = label").count() == 400


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("name", ["logistic", "multinomial", "one_vs_rest"])
def test_model_trained_on_single_class_predicts_that_class(table, name, label):
    df = table.withColumn("label", lit(label))
    scored_df = fit_classifier(df, PREDICTORS, ESTIMATORS[name]()).score(df)
    assert {row.prediction for row in scored_df.collect()} == {label}


def test_threshold_requires_probabilities(table):
    classifier = fit_classifier(table, PREDICTORS, LinearSVC(maxIter=1))
    with pytest.raises(ValueError, match="probabilities"):
        classifier.score(table, threshold=0.3)


def test_fit_rejects_empty_training_set(table):
    with pytest.raises(ValueError, match="no complete, labelled rows"):
        fit_classifier(table.filter("id < 0"), PREDICTORS, estimators.logistic())
