"""Test jobs that derive their own features against an exact logistic fit on pandas features."""

import math

import numpy as np
import pandas as pd
import pytest

from tabsmith import catalog
from tabsmith.operators.classifier import Classifier
from tabsmith.operators.cleaning import Cleaner
from tabsmith.operators.encoding import Predictors
from tabsmith.plans import studies
from tabsmith.sources.versions import Table, VersionedFolder
from tests import brute_force
from tests.compare import filter_finite, read_pandas, run_sql


def compute_party_means(df, column):
    return df[np.isfinite(df[column])].groupby("prty_id")[column].mean()


def test_party_churn_scores(spark, varied_bank, tmp_path):
    result = studies.party_churn_scores(spark, varied_bank, str(tmp_path)).toPandas()
    parties = read_pandas(varied_bank, "parties").set_index("prty_id").sort_index()
    payments = read_pandas(varied_bank, "payments")
    result = result.set_index("prty_id").sort_index()
    parties["n_payments"] = payments.prty_id.value_counts().reindex(
        parties.index, fill_value=0
    )
    parties["mean_amount"] = compute_party_means(payments, "amount")
    parties["mean_outflow"] = compute_party_means(
        read_pandas(varied_bank, "party_activity"), "outflow"
    )
    agg_columns = ["n_payments", "mean_amount", "mean_outflow"]
    np.testing.assert_allclose(
        result[["label", *agg_columns]], parties[["label", *agg_columns]]
    )
    assert list(result.split != "open") == list(parties.label.isin([0, 1]))

    predictors = Predictors(["tenure_months", "credit_score", *agg_columns])
    is_train = result.split == "train"
    segment = parties.segment.map(repr)
    cleaner = Cleaner.load(VersionedFolder(spark, tmp_path / "cleaner").latest())
    for name in predictors.names:
        values = np.sort(filter_finite(parties[name][is_train]))
        bounds = tuple(
            values[math.ceil(len(values) * numerator / 200) - 1]
            for numerator in (1, 199)
        )
        assert cleaner.cut_points.columns[name][1:] == pytest.approx(bounds)
        clipped = parties[name].clip(*bounds)
        train_values = clipped[is_train & np.isfinite(parties[name])]
        segment_means = segment.map(train_values.groupby(segment).mean())
        parties[name] = clipped.fillna(segment_means).fillna(train_values.mean())
    expected_scores = brute_force.fit_logistic_scorer(parties[is_train], predictors)(
        parties
    )
    assert np.abs(result.probability - expected_scores).max(skipna=False) <= 0.005

    test = result[result.split == "test"]
    expected = brute_force.compute_auc_metrics(test.label, test.probability)
    expected |= brute_force.compute_classification_metrics(
        test.label, test.probability > 0.5
    )
    report = Table(spark, tmp_path / "metrics").read().first()
    assert {name: report[name] for name in expected} == pytest.approx(expected)


def test_derived_feature_lift(spark, varied_bank, tmp_path):
    raw_columns = ["amount", "balance", "device_trust"]
    ratio_columns = ["digit_ratio", "punct_ratio"]
    week_columns = [f"week_{week}" for week in range(5)]
    columns, rows = run_sql(
        varied_bank, catalog.get_equivalent_sql()["payment_feature_table"]
    )
    derived = pd.DataFrame(rows, columns=columns)[
        ["payment_id", *ratio_columns, *week_columns]
    ].fillna(0)
    payments = read_pandas(varied_bank, "payments").merge(derived.drop_duplicates())
    train, test = brute_force.split_by_date(
        brute_force.filter_usable_rows(payments, Predictors(raw_columns))
    )

    result = studies.derived_feature_lift(spark, varied_bank, str(tmp_path)).collect()
    by_feature_set = {row.feature_set: row for row in result}
    feature_sets = {
        "raw": Predictors(raw_columns),
        "text": Predictors(raw_columns + ratio_columns),
        "birthday": Predictors(raw_columns, week_columns),
        "all": Predictors(raw_columns + ratio_columns, week_columns),
    }
    assert len(result) == len(feature_sets)
    for name, predictors in feature_sets.items():
        row, tolerance = by_feature_set[name], 0.002 + 3 / test.label.sum()
        expected_auc = brute_force.compute_auc_metrics(
            test.label, brute_force.fit_logistic_scorer(train, predictors)(test)
        )
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            tuple(expected_auc.values()), abs=tolerance
        )
        assert row.lift == row.roc_auc - by_feature_set["raw"].roc_auc
    saved_classifier = Classifier.load(
        VersionedFolder(spark, tmp_path / "birthday/classifier").latest()
    )
    assert saved_classifier.encoding.predictors.names == raw_columns + week_columns
    assert Table(spark, tmp_path / "text/predictions").read().count() == len(test)
