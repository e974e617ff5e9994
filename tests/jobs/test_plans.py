"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tabsmith import catalog
from tabsmith.operators import skew
from tabsmith.plans.bank import with_payment_features
from tabsmith.sources.tables import read_table


def get_final_plan(spark, data_dir, job):
    result = catalog.get_jobs()[job](spark, data_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        "digit_ratio",
        "winsorize",
        "standard_scale",
        "train_test_split",
        "featurize_new_payments",
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, small_bank, job):
    assert "Exchange" not in get_final_plan(spark, small_bank, job)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_bank):
    plan = get_final_plan(spark, small_bank, "anniversary_week_flags")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "payment_id:bigint,prty_id:bigint,datestamp:date",
        "prty_id:bigint,birthdate:date",
    }
    plan = get_final_plan(spark, small_bank, "outlier_rows")
    assert re.search(r"PushedFilters: \[.*LessThan\(amount", plan)


@pytest.mark.parametrize("job", ["roc_auc", "roc_pr_curves", "monthly_model_scorecard"])
def test_running_totals_and_offsets_share_one_scan(
    spark, small_bank, no_broadcast, job
):
    plan = get_final_plan(spark, small_bank, job)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    "job", ["party_feature_table", "impute_party_mean", "index_categories"]
)
def test_does_not_force_broadcast_of_unbounded_tables(spark, bank, no_broadcast, job):
    assert "Broadcast" not in get_final_plan(spark, bank, job)


def test_memo_column_is_not_shuffled(spark, small_bank, no_broadcast, capsys):
    payments = read_table(spark, small_bank, "payments")
    with_payment_features(payments, small_bank).explain("formatted")
    catalog.get_jobs()["party_feature_table"](spark, small_bank).explain("formatted")
    plans = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    assert len(shuffle_inputs) >= 4 and not any(
        "memo" in columns for columns in shuffle_inputs
    )
    assert plans.count("parties.parquet") == 2


def test_salted_join_preserves_date_filter_pushdown(
    spark, bank, no_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    plan = get_final_plan(spark, bank, "birthday_week_spend")
    assert "_row_salt" in plan and re.search(
        r"PushedFilters: \[.*IsNotNull\(datestamp", plan
    )
