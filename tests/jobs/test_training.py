"""Test logistic models against an exact reference fit and other models on holdout metrics."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tabsmith.operators import estimators
from tabsmith.operators.classifier import Classifier
from tabsmith.operators.cleaning import Cleaner
from tabsmith.operators.splitting import assign_split
from tabsmith.plans import evaluation, features, training
from tabsmith.plans.bank import SINCE_CUTOFF, PARTY_PREDICTORS, PAYMENT_PREDICTORS
from tabsmith.sources.tables import read_table
from tabsmith.sources.versions import Table, VersionedFolder
from tests import brute_force, made_up_tables
from tests.compare import assert_same_rows, read_pandas

_LABEL_AND_PREDICTION_COLUMNS = "plan_class", "prediction"


def read_usable_payments(data_dir):
    payments = read_pandas(data_dir, "payments").sort_values("payment_id")
    return brute_force.filter_usable_rows(payments, PAYMENT_PREDICTORS)


def to_sorted_pandas(df, key="payment_id"):
    return df.toPandas().sort_values(key, ignore_index=True)


def load_classifier(spark, output_dir):
    return Classifier.load(VersionedFolder(spark, output_dir / "classifier").latest())


def assert_metrics(row, labels, scores, predictions, margin=1e-9):
    all_metrics = brute_force.compute_auc_metrics(
        labels, scores
    ) | brute_force.compute_classification_metrics(labels, predictions)
    expected = {name: value for name, value in all_metrics.items() if name in row}
    assert len(expected) >= 5
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=margin)


def test_train_and_evaluate(spark, varied_bank):
    train, test = brute_force.split_by_date(read_usable_payments(varied_bank))
    expected_scores = brute_force.fit_logistic_scorer(train, PAYMENT_PREDICTORS)(test)
    [row] = training.train_and_evaluate(spark, varied_bank).collect()
    assert (row.model_name, row.n_train, row.n_test) == (
        "logistic",
        len(train),
        len(test),
    )
    assert_metrics(
        row,
        test.label,
        expected_scores,
        expected_scores > 0.5,
        margin=0.005 + 3 / test.label.sum(),
    )


def test_train_and_evaluate_accepts_custom_classifier_and_threshold(
    spark, small_bank, tmp_path
):
    [row] = training.train_and_evaluate(
        spark,
        small_bank,
        str(tmp_path),
        estimators.decision_tree(depth=2),
        "stump",
        threshold=0.2,
    ).collect()
    scored = Table(spark, tmp_path / "predictions").read().toPandas()
    assert row.model_name == "stump"
    assert_metrics(row, scored.label, scored.probability, scored.probability >= 0.2)


def test_fit_and_score(spark, varied_bank, tmp_path):
    train, test = brute_force.split_by_date(read_usable_payments(varied_bank))
    scored = to_sorted_pandas(training.fit_and_score(spark, varied_bank, str(tmp_path)))
    expected_scores = brute_force.fit_logistic_scorer(train, PAYMENT_PREDICTORS)(test)
    assert list(scored.payment_id) == list(test.payment_id)
    assert np.abs(scored.probability - expected_scores).max() <= 0.005
    assert list(scored.prediction) == list(scored.probability > 0.5)
    assert list(scored.predicted) == list(scored.probability >= 0.3)
    report = Table(spark, tmp_path / "metrics").read().first()
    assert_metrics(report, scored.label, scored.probability, scored.predicted)


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (training.decision_tree_scores, 0.77),
        (training.random_forest_scores, 0.8),
        (training.boosted_tree_scores, 0.8),
        (training.perceptron_scores, 0.8),
    ],
)
def test_holdout_scores(spark, bank, tmp_path, job, least_area):
    _, test = brute_force.split_by_date(read_usable_payments(bank))
    scored = to_sorted_pandas(job(spark, bank, str(tmp_path)))
    assert list(scored.payment_id) == list(test.payment_id)
    assert list(scored.prediction) == list(scored.probability > 0.5)
    assert (scored.probability.nunique() <= 32) == (
        job is training.decision_tree_scores
    )
    assert abs(scored.probability.mean() - scored.label.mean()) <= 0.05

    report = Table(spark, tmp_path / "metrics").read().first()
    assert_metrics(report, scored.label, scored.probability, scored.prediction)
    assert least_area <= report.roc_auc <= 0.92

    saved_classifier = load_classifier(spark, tmp_path)
    unlabelled = spark.createDataFrame(test[["payment_id", *PAYMENT_PREDICTORS.names]])
    rescored = to_sorted_pandas(saved_classifier.score(unlabelled))
    assert list(rescored.probability) == list(scored.probability)


def test_compare_classifiers(spark, bank, tmp_path):
    rows = (
        training.compare_classifiers(spark, bank, str(tmp_path))
        .orderBy("rank")
        .collect()
    )
    names = {row.model_name for row in rows}
    assert names == {"logistic", "tree", "forest", "boosted", "perceptron"}
    assert [row.roc_auc for row in rows] == sorted(
        (row.roc_auc for row in rows), reverse=True
    )
    [(positives, negatives)] = {(row.tp + row.fn, row.fp + row.tn) for row in rows}
    assert 0.18 <= (positives + negatives) / len(read_usable_payments(bank)) <= 0.22
    for row in rows:
        scored = (
            Table(spark, tmp_path / row.model_name / "predictions").read().toPandas()
        )
        assert_metrics(row, scored.label, scored.probability, scored.probability > 0.5)
        assert 0.77 <= row.roc_auc <= 0.92


def test_out_of_fold_scores(spark, varied_bank, tmp_path, count_scans):
    payments = read_usable_payments(varied_bank)
    scored = to_sorted_pandas(
        training.out_of_fold_scores(spark, varied_bank, str(tmp_path))
    )
    assert count_scans("payments") == 1
    assert list(scored.payment_id) == list(payments.payment_id)
    f1_scores = []
    for fold, fold_df in scored.groupby("fold"):
        held_out = scored.fold.to_numpy() == fold
        expected_scores = brute_force.fit_logistic_scorer(
            payments[~held_out], PAYMENT_PREDICTORS
        )(payments[held_out])
        assert np.abs(fold_df.probability - expected_scores).max() <= 0.005
        f1_scores.append(
            brute_force.compute_classification_metrics(
                fold_df.label, fold_df.probability > 0.5
            )["f1"]
        )
    report = {
        row.metric: row for row in Table(spark, tmp_path / "metrics").read().collect()
    }
    assert set(report) == {"f1", "roc_auc", "pr_auc"}
    assert report["f1"].per_fold == pytest.approx(dict(enumerate(f1_scores)))
    assert report["f1"][2:] == pytest.approx((np.mean(f1_scores), np.std(f1_scores)))


def test_tuned_threshold_is_near_optimal_on_holdout(spark, bank, count_scans):
    train, test = brute_force.split_by_date(read_usable_payments(bank))
    expected_scores = brute_force.fit_logistic_scorer(train, PAYMENT_PREDICTORS)(test)

    def compute_f1(threshold):
        return brute_force.compute_classification_metrics(
            test.label, expected_scores >= threshold
        )["f1"]

    default, tuned = sorted(training.tuned_threshold_evaluation(spark, bank).collect())
    assert (default.f1, tuned.f1) == pytest.approx(
        (compute_f1(0.5), compute_f1(tuned.threshold)), abs=0.005
    )
    assert default.f1 < max(map(compute_f1, np.linspace(0, 1, 101))) - 0.02 < tuned.f1
    assert count_scans("payments") == 2


def test_holdout_labels_do_not_leak_into_scores(spark, small_bank, tmp_path):
    flipped = read_table(spark, small_bank, "payments").withColumn(
        "label", expr(f"IF({SINCE_CUTOFF}, 1 - label, label)")
    )
    flipped.write.parquet(str(tmp_path / "payments.parquet"))
    original_scores, flipped_scores = (
        to_sorted_pandas(training.random_forest_scores(spark, data_dir))
        for data_dir in (small_bank, tmp_path)
    )
    assert list(original_scores.probability) == list(flipped_scores.probability)
    assert list(original_scores.label) == list(1 - flipped_scores.label)


def test_score_with_saved_model(spark, varied_bank, tmp_path):
    payments = read_pandas(varied_bank, "payments")
    result = to_sorted_pandas(
        training.score_with_saved_model(spark, varied_bank, str(tmp_path))
    )
    complete = brute_force.filter_complete_rows(payments, PAYMENT_PREDICTORS)
    assert list(result.payment_id) == sorted(payments.payment_id)
    assert list(result.payment_id[result.scored]) == sorted(complete.payment_id)
    assert list(result.prediction.notna()) == list(result.scored)
    assert Table(spark, tmp_path / "scores").read().count() == len(payments)


def test_saved_forest_roc_auc_is_in_expected_range(spark, bank):
    labelled_df = training.score_with_saved_model(spark, bank).where(
        "scored AND label IN (0, 1)"
    )
    scored = labelled_df.toPandas()
    assert (
        0.8
        <= brute_force.compute_auc_metrics(scored.label, scored.probability)["roc_auc"]
        <= 0.92
    )


def test_one_vs_rest_predictions(spark, varied_bank, tmp_path):
    parties = (
        read_pandas(varied_bank, "parties")
        .dropna(subset="plan_class")
        .sort_values("prty_id")
    )
    parties = brute_force.filter_complete_rows(parties, PARTY_PREDICTORS)
    result = to_sorted_pandas(
        training.one_vs_rest_predictions(spark, varied_bank, str(tmp_path)), "prty_id"
    )
    assert list(result.prty_id) == list(parties.prty_id)

    train = parties[result.split.to_numpy() == "train"]
    scorers = {
        plan: brute_force.fit_logistic_scorer(
            train, PARTY_PREDICTORS, train.plan_class == plan
        )
        for plan in train.plan_class.unique()
    }
    expected_scores = pd.DataFrame(
        {plan: scorer(parties) for plan, scorer in scorers.items()}
    )
    predicted_class_scores = [
        expected_scores.loc[row, plan] for row, plan in result.prediction.items()
    ]
    assert (expected_scores.max(axis=1) - predicted_class_scores).max() <= 0.01

    test = result[result.split == "test"]
    accuracy = Table(spark, tmp_path / "accuracy").read().first()
    class_metrics = Table(spark, tmp_path / "classes").read().toPandas()
    assert (
        accuracy.n_correct
        == class_metrics.tp.sum()
        == (test.plan_class == test.prediction).sum()
    )
    saved_classifier = load_classifier(spark, tmp_path)
    rescored = saved_classifier.score(
        read_table(spark, varied_bank, "parties").where("plan_class IS NOT NULL")
    )
    assert len(saved_classifier.model.models) == len(scorers)
    assert list(to_sorted_pandas(rescored, "prty_id").prediction.dropna()) == list(
        result.prediction
    )


@pytest.mark.parametrize("tables", ["large_bank", "odd_bank"])
def test_multiclass_train_and_evaluate(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    parties = brute_force.filter_complete_rows(
        read_pandas(data_dir, "parties"), PARTY_PREDICTORS
    )
    rows = training.multiclass_train_and_evaluate(
        spark, data_dir, str(tmp_path)
    ).collect()
    scored = Table(spark, tmp_path / "predictions").read().toPandas()
    assert {row.plan_class: row.n_rows for row in rows} == dict(
        parties.plan_class.value_counts()
    )
    assert load_classifier(spark, tmp_path).n_train == sum(row.n_train for row in rows)
    for row in rows:
        expected = brute_force.compute_classification_metrics(
            *(
                scored[column] == row.plan_class
                for column in _LABEL_AND_PREDICTION_COLUMNS
            )
        )
        expected["accuracy"] = (scored.plan_class == scored.prediction).mean()
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.n_rows == row.n_train + row.tp + row.fn
        assert tables == "odd_bank" or (0.63 <= row.accuracy <= 0.74 and row.f1 > 0.55)


def test_sparse_vector_classifier(spark, varied_bank, tmp_path):
    vectors = to_sorted_pandas(
        features.unpack_vector(spark, varied_bank), "prty_id"
    ).dropna()
    vectors = vectors[vectors.dense.map(lambda vector: np.isfinite(vector).all())]
    scored = to_sorted_pandas(
        training.sparse_vector_classifier(spark, varied_bank, str(tmp_path)), "prty_id"
    )
    assert list(scored.prty_id) == list(vectors.prty_id)

    labels = vectors.prty_id.map(
        read_pandas(varied_bank, "parties").set_index("prty_id").label
    )
    feature_matrix = np.stack(vectors.dense)
    is_labelled = labels.isin([0, 1])
    weights = brute_force.fit_logistic(feature_matrix[is_labelled], labels[is_labelled])
    expected_scores = brute_force.sigmoid(
        brute_force.add_intercept(feature_matrix) @ weights
    )
    np.testing.assert_array_equal(scored.label, labels)
    assert np.abs(scored.probability - expected_scores).max() <= 0.005
    saved_model = load_classifier(spark, tmp_path).model
    margins = (
        feature_matrix @ saved_model.coefficients.toArray() + saved_model.intercept
    )
    assert list(scored.probability) == pytest.approx(
        brute_force.sigmoid(margins), abs=1e-5
    )


def test_clean_train_and_evaluate(spark, bank, varied_bank, tmp_path, count_scans):
    payments = read_pandas(varied_bank, "payments")
    usable = payments[payments.label.isin([0, 1])].dropna(
        subset=["channel", "is_abroad"]
    )
    [row] = training.clean_train_and_evaluate(
        spark, varied_bank, str(tmp_path)
    ).collect()
    assert (row.n_input, row.n_usable, row.n_dropped) == (len(payments), len(usable), 0)
    assert row.n_train + row.n_test == row.n_usable
    assert row.tp + row.fp + row.fn + row.tn == row.n_test

    scored = Table(spark, tmp_path / "predictions").read().toPandas()
    n_ids = usable.payment_id.nunique()
    assert abs(scored.payment_id.nunique() / n_ids - 0.2) <= 2 / math.sqrt(n_ids)
    assert_metrics(row, scored.label, scored.probability, scored.probability > 0.5)
    assert (0.8 if varied_bank == bank else 0.75) <= row.roc_auc <= 0.92
    assert count_scans("payments") == 1
    importance = Table(spark, tmp_path / "importance").read()
    assert importance.where("rank = 1").first().feature == "device_trust"
    assert VersionedFolder(spark, tmp_path / "cleaner").latest()


def test_cleaner_fits_on_train_split_and_unimputable_rows_are_dropped(spark, tmp_path):
    splits = assign_split(spark.range(200).toDF("payment_id"), ["payment_id"]).collect()
    payment = {"channel": "web", "balance": 1.0, "device_trust": 0.5, "is_abroad": 0}
    rows = [
        payment
        | {
            "payment_id": key,
            "label": key % 2,
            "amount": 10.0 if split == "train" else 1e6,
        }
        for key, split in splits
    ]
    # This channel has only null amounts, so there is no group mean to impute with.
    rows += [
        row | {"channel": "void", "amount": None, "payment_id": -1} for row in rows[:1]
    ] * 3
    data_dir = made_up_tables.write(tmp_path, {"payments": rows})
    [row] = training.clean_train_and_evaluate(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert (row.n_usable, row.n_dropped, row.n_train + row.n_test) == (203, 3, 200)
    cleaner = Cleaner.load(VersionedFolder(spark, f"{tmp_path}/out/cleaner").latest())
    assert cleaner.cut_points.columns["amount"] == (row.n_train, 10, 10)
    means = cleaner.group_means.table.select("channel", "amount")
    assert dict(means.collect()) == {"web": 10, "void": None}


def test_approximate_auc(spark, any_bank):
    join_keys = ["model_identifier", "n_pos", "n_neg"]
    exact = evaluation.roc_auc(spark, any_bank).join(
        evaluation.pr_auc(spark, any_bank), join_keys
    )
    estimated = evaluation.approximate_auc(spark, any_bank)
    assert_same_rows(estimated.collect(), exact.collect(), margin=0.005)
