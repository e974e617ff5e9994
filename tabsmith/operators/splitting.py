"""Seeded train/test splits and cross-validation folds, without a shuffle or a sort.

Rows are assigned by hashing their key, so rows with the same key stay together and assignments are
unaffected by row order, other rows or executor loss. If a table has no key, use all of its columns
as the key. Splits and folds are not stratified.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tabsmith.functions import sql
from tabsmith.functions.draws import uniform

# Default seed for all splits, folds, subsamples, permutations and models.
DEFAULT_SEED = 2021


class TrainTest(NamedTuple):
    """A pair of training and test DataFrames."""

    train: DataFrame
    test: DataFrame


def assign_split(
    df: DataFrame,
    key: Sequence[str],
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that labels rows 'train' or 'test' in proportion to ``weights``."""
    train_weight, test_weight = weights
    if min(train_weight, test_weight) < 0 or train_weight + test_weight <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    in_train = uniform(seed, "split", *sql.names(key)) < train_weight / (
        train_weight + test_weight
    )
    return df.withColumn("split", when(in_train, "train").otherwise("test"))


def separate_train_test(df: DataFrame) -> TrainTest:
    """Split a DataFrame into training and test sets by its ``split`` column."""
    return TrainTest(df.filter("split = 'train'"), df.filter("split = 'test'"))


def assign_folds(
    df: DataFrame, key: Sequence[str], folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 0 to ``folds - 1``."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn(
        "fold", (uniform(seed, "fold", *sql.names(key)) * folds).cast("int")
    )


def cross_validation_splits(df: DataFrame, folds: int = 3) -> list[TrainTest]:
    """Return one split per value of the ``fold`` column, holding out that fold as the test set."""
    return [
        TrainTest(df.filter(f"fold != {k}"), df.filter(f"fold = {k}"))
        for k in range(folds)
    ]
