"""Jobs that generate seeded train/test splits, folds and permutations of payments."""

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import splitting
from tabsmith.operators.permutation import with_donors
from tabsmith.plans.bank import PAYMENT_KEY
from tabsmith.plans.outputs import save_outputs
from tabsmith.sources.tables import read_table


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = splitting.DEFAULT_SEED
) -> DataFrame:
    """Assign each payment to the training or test set using a deterministic 80/20 split."""
    payments = read_table(spark, data_dir, "payments").select("payment_id", "label")
    return splitting.assign_split(payments, PAYMENT_KEY, seed=seed)


def assign_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each payment to one of three cross-validation folds.

    Saves the training and test sets for each fold.
    """
    payments = splitting.assign_folds(
        read_table(spark, data_dir, "payments"), PAYMENT_KEY
    )
    for fold, split in enumerate(splitting.cross_validation_splits(payments)):
        save_outputs(
            spark,
            output_dir,
            **{f"train_{fold}": split.train, f"test_{fold}": split.test},
        )
    return payments.select("payment_id", "label", "fold")


def permute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute amount and channel across all payments three times, recording each donor row's ID."""
    donor_columns = ["payment_id", "amount", "channel"]
    payments = read_table(spark, data_dir, "payments").select(*donor_columns, "label")
    return with_donors(payments, donor_columns, shuffles=3).selectExpr(
        "payment_id",
        "shuffle",
        "label",
        "donor.payment_id AS donor_id",
        "donor.amount",
        "donor.channel",
    )
