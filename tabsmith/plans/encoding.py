"""Jobs that scale numeric columns, encode categorical columns and assemble feature vectors."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import categories, encoding, slots
from tabsmith.operators.encoding import FeatureEncoder, FeatureEncoding, Predictors
from tabsmith.operators.scaling import Scaling
from tabsmith.operators.splitting import separate_train_test
from tabsmith.operators.steps import DummyEncoder, MeanImputer
from tabsmith.plans.bank import (
    BEFORE_CUTOFF,
    SINCE_CUTOFF_OR_UNDATED,
    PARTY_KEY,
    PARTY_PREDICTORS,
    PAYMENT_KEY,
    PAYMENT_PREDICTORS,
)
from tabsmith.plans.outputs import save_outputs, get_default_output_dir, save_artifact
from tabsmith.sources.tables import ACTIVITY_MEASURES, read_table

_CATEGORICAL_COLUMNS = ("channel", "card_type", "category_code")
_MERCHANT_PREDICTORS = Predictors(
    numerical=("amount", "balance", "device_trust"),
    binary=("is_abroad", "is_recurring"),
    categorical=("channel", "category_code"),
)
_PROFILE_PREDICTORS = Predictors(PARTY_PREDICTORS.numerical, categorical=("segment",))


def index_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the categorical payment columns with indices ordered by frequency.

    Saves each column's category levels.
    """
    payments = read_table(spark, data_dir, "payments").select(
        "payment_id", *_CATEGORICAL_COLUMNS
    )
    fitted_levels = categories.fit_levels(payments, _CATEGORICAL_COLUMNS)
    save_outputs(
        spark,
        output_dir,
        **{
            f"{levels.column}_levels": levels.to_frame(spark)
            for levels in fitted_levels
        },
    )
    return categories.index_categories(payments, fitted_levels).drop(
        *_CATEGORICAL_COLUMNS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode channel, card type and merchant category.

    Merchant category has high cardinality, so only its vector size and active index are returned.
    """
    payments = read_table(spark, data_dir, "payments").select(
        "payment_id", *_CATEGORICAL_COLUMNS
    )
    fitted_levels = categories.fit_levels(payments, _CATEGORICAL_COLUMNS)
    return categories.one_hot_encode(payments, fitted_levels).selectExpr(
        "payment_id",
        "one_hot_channel",
        "one_hot_card_type",
        f"{fitted_levels[-1].dummies} AS category_size",
        "slot_category_code AS category_slot",
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize four payment measures to zero mean and unit variance.

    Saves the fitted means and standard deviations.
    """
    columns = ["amount", "balance", "distance_km", "session_seconds"]
    payments = read_table(spark, data_dir, "payments").select("payment_id", *columns)
    scaling = Scaling.fit(payments, columns, "standard")
    save_outputs(spark, output_dir, scaling=scaling.to_frame(spark))
    return scaling.transform(payments).drop(*columns)


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescale every activity measure to the range 0 to 1.

    Saves each measure's fitted minimum and maximum.
    """
    activity = read_table(spark, data_dir, "party_activity")
    scaling = Scaling.fit(activity, ACTIVITY_MEASURES, "minmax")
    save_outputs(spark, output_dir, scaling=scaling.to_frame(spark))
    return activity.select("prty_id", "month_start", scaling.as_array().alias("scaled"))


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictors: Predictors = _MERCHANT_PREDICTORS,
    scaling: str = "minmax",
) -> DataFrame:
    """Assemble scaled, binary and high-cardinality predictors into a sparse vector per payment.

    Payments with missing predictors are dropped. Saves the fitted encoding.
    """
    payments = read_table(spark, data_dir, "payments").filter(predictors.complete)
    fitted_encoding = FeatureEncoder(predictors, scaling).fit(payments)
    save_outputs(spark, output_dir, encoding=fitted_encoding)
    return fitted_encoding.with_sparse(payments).select(
        "payment_id", "n_slots", "slots", "weights"
    )


def named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode feature vectors into named features for parties with no missing predictors."""
    parties = read_table(spark, data_dir, "parties").filter(PARTY_PREDICTORS.complete)
    fitted_encoding = FeatureEncoder(PARTY_PREDICTORS).fit(parties)
    return slots.named_features(
        fitted_encoding.transform(parties), fitted_encoding.slots(spark), keep=PARTY_KEY
    )


def split_and_featurize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split complete payments 80/20 and encode both sets, fitting on the training set only.

    Saves the training set, the test set and the fitted encoding.
    """
    payments = read_table(spark, data_dir, "payments")
    split = encoding.split_and_featurize(
        payments, FeatureEncoder(PAYMENT_PREDICTORS), PAYMENT_KEY
    )
    save_outputs(spark, output_dir, encoding=split.encoding, **split.sides()._asdict())
    return split.encoding.with_array(split.rows).select(
        "payment_id", "split", "label", "features"
    )


def split_with_custom_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pipeline: Estimator | None = None,
    predictors: Predictors = _PROFILE_PREDICTORS,
) -> DataFrame:
    """Split parties 80/20, fit a pipeline on the training set, and return named features for both.

    ``pipeline`` is any unfitted pipeline that builds ``features`` from the predictors. The default
    mean-imputes and min-max scales the numeric columns, and prepends the one-hot encoded columns.
    Saves the training set, the test set and the fitted pipeline.
    """
    parties = read_table(spark, data_dir, "parties")
    pipeline = pipeline or _build_preprocessing_pipeline(predictors)
    split = encoding.split_and_featurize(parties, pipeline, PARTY_KEY)
    features_df = split.encoding.transform(split.rows)
    save_outputs(
        spark,
        output_dir,
        steps=split.encoding,
        **separate_train_test(features_df)._asdict(),
    )
    feature_names = slots.recover_slots(features_df, predictors)
    return slots.named_features(features_df, feature_names, keep=[*PARTY_KEY, "split"])


def _build_preprocessing_pipeline(predictors: Predictors) -> Pipeline:
    imputed_cols = {name: f"filled_{name}" for name in predictors.numerical}
    one_hot_cols = {name: f"one_hot_{name}" for name in predictors.categorical}
    feature_cols = [*one_hot_cols.values(), "scaled", *predictors.binary]
    return Pipeline(
        stages=[
            MeanImputer(imputed_cols),
            VectorAssembler(inputCols=list(imputed_cols.values()), outputCol="numbers"),
            MinMaxScaler(inputCol="numbers", outputCol="scaled"),
            *(DummyEncoder(*columns) for columns in one_hot_cols.items()),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
        ]
    )


def featurize_new_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode new payments, flagging rows with missing predictors or unseen categories.

    The encoding is fitted on historical payments, then saved and reloaded before it is applied.
    """
    output_dir = output_dir or get_default_output_dir(
        spark, "featurize_new_payments", data_dir
    )
    payments = read_table(spark, data_dir, "payments")
    fitted_encoding = FeatureEncoder(PAYMENT_PREDICTORS).fit(
        payments.filter(BEFORE_CUTOFF)
    )
    loaded_encoding = FeatureEncoding.load(
        save_artifact(spark, output_dir, "encoding", fitted_encoding)
    )
    features_df = loaded_encoding.with_array(payments.filter(SINCE_CUTOFF_OR_UNDATED))
    return features_df.select("payment_id", "status", "features")
