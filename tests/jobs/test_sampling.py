"""Test that splits, folds and permutations cover every row and are properly randomized."""

import math

import numpy as np
import pytest

from tabsmith.operators.encoding import FeatureEncoding
from tabsmith.plans import encoding, sampling
from tabsmith.plans.bank import PAYMENT_PREDICTORS
from tabsmith.sources.tables import read_table
from tabsmith.sources.versions import Table, VersionedFolder
from tests import brute_force
from tests.compare import assert_same_rows, read_pandas


def group_distinct_ids(assignments):
    """Deduplicate by payment ID and return all rows, then their groups by label and ID modulo 10."""
    deduplicated_df = assignments.drop_duplicates("payment_id")
    groups = [
        *deduplicated_df.groupby("label"),
        *deduplicated_df.groupby(deduplicated_df.payment_id % 10),
    ]
    return [deduplicated_df, *(group for _, group in groups)]


def test_train_test_split(spark, bank):
    split_df = sampling.train_test_split(spark, bank).toPandas()
    assert sorted(split_df.payment_id) == sorted(
        read_pandas(bank, "payments").payment_id
    )
    assert split_df.groupby("payment_id").split.nunique().max() == 1
    for group in group_distinct_ids(split_df):
        assert abs((group.split == "test").mean() - 0.2) <= 2 / math.sqrt(len(group))
    assert not split_df.equals(
        sampling.train_test_split(spark, bank, seed=1).toPandas()
    )


def test_assign_folds(spark, bank, tmp_path):
    folds = sampling.assign_folds(spark, bank, str(tmp_path)).toPandas()
    assert sorted(folds.payment_id) == sorted(read_pandas(bank, "payments").payment_id)
    assert folds.groupby("payment_id").fold.nunique().max() == 1
    for fold in range(3):
        for group in group_distinct_ids(folds):
            assert abs((group.fold == fold).mean() - 1 / 3) <= 2.4 / math.sqrt(
                len(group)
            )
        assert (
            Table(spark, tmp_path / f"test_{fold}").read().count()
            == (folds.fold == fold).sum()
        )
        assert (
            Table(spark, tmp_path / f"train_{fold}").read().count()
            == (folds.fold != fold).sum()
        )


def test_each_row_is_recipient_and_donor_once_per_permutation(spark, any_bank):
    payments = read_table(spark, any_bank, "payments").collect()
    permuted_rows = sampling.permute_columns(spark, any_bank).collect()
    assert_same_rows(
        [(row.shuffle, row.payment_id, row.label) for row in permuted_rows],
        [
            (permutation, row.payment_id, row.label)
            for row in payments
            for permutation in range(3)
        ],
    )
    assert_same_rows(
        [(row.shuffle, row.donor_id, row.amount, row.channel) for row in permuted_rows],
        [
            (k, row.payment_id, row.amount, row.channel)
            for row in payments
            for k in range(3)
        ],
    )


def test_donors_are_uncorrelated_with_recipients(spark, bank):
    permuted_df = sampling.permute_columns(spark, bank).toPandas()
    for _, group in permuted_df.groupby("shuffle"):
        assert abs(
            group.payment_id.rank().corr(group.donor_id.rank())
        ) <= 5 / math.sqrt(len(group))
        assert (group.payment_id == group.donor_id).mean() < 0.002
    assert permuted_df.duplicated(["payment_id", "donor_id"]).mean() < 0.002


def test_split_and_featurize_fits_on_training_set_only(spark, varied_bank, tmp_path):
    result = encoding.split_and_featurize(spark, varied_bank, str(tmp_path)).toPandas()
    result = result.sort_values("payment_id")
    complete_df = brute_force.filter_complete_rows(
        read_pandas(varied_bank, "payments"), PAYMENT_PREDICTORS
    )
    complete_df = complete_df.sort_values("payment_id")
    assert list(result.payment_id) == list(complete_df.payment_id)

    train_df = complete_df[result.split.to_numpy() == "train"]
    expected = brute_force.encode(complete_df, train_df, PAYMENT_PREDICTORS)
    assert np.stack(result.features) == pytest.approx(expected.to_numpy(), abs=1e-8)

    saved_encoding = FeatureEncoding.load(
        VersionedFolder(spark, tmp_path / "encoding").latest()
    )
    assert sorted(saved_encoding.slots(spark).collect()) == list(
        enumerate(expected.columns)
    )
    assert Table(spark, tmp_path / "train").read().count() == len(train_df)
    assert Table(spark, tmp_path / "test").read().count() == len(complete_df) - len(
        train_df
    )
