"""Test scaling, categorical levels, feature vectors and feature names."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors

from tabsmith.operators import categories, encoding, estimators, slots, vectors
from tabsmith.operators.encoding import FeatureEncoder, FeatureEncoding, Predictors
from tabsmith.operators.statistics import describe_columns
from tabsmith.sources.storage import create_small_dataframe

SCHEMA = "c string, x double, z double, f boolean"
ROWS = [("b", 1, 7, False), ("b", 2, 7, True), ("c", 3, 7, False), ("a", 4, 7, True)]
PREDICTORS = Predictors(numerical=["x", "z"], binary=["f"], categorical=["c"])


def matrix(df):
    return np.array([row.features.toArray() for row in df.collect()])


def get_feature_names(slots_df):
    rows = sorted(slots_df.collect())
    assert [row.slot for row in rows] == list(range(len(rows)))
    return [row.feature for row in rows]


def test_vectors_match_builtin_spark_ml_stages(spark):
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    reference_pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="c", outputCol="index"),
            OneHotEncoder(inputCol="index", outputCol="dummy"),
            VectorAssembler(inputCols=["x", "z"], outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
            VectorAssembler(inputCols=["scaled", "f", "dummy"], outputCol="features"),
        ]
    )
    expected_df = reference_pipeline.fit(df).transform(df)
    featurized_df = FeatureEncoder(PREDICTORS).fit(df).transform(df)
    assert matrix(featurized_df) == pytest.approx(matrix(expected_df))
    for result in (featurized_df, expected_df):
        assert get_feature_names(slots.recover_slots(result, PREDICTORS)) == [
            "x",
            "z",
            "f",
            "c=b",
            "c=a",
        ]


def test_pipeline_is_fitted_on_training_split_only(spark):
    assembler = VectorAssembler(inputCols=["id"], outputCol="numbers")
    scaler = StandardScaler(inputCol="numbers", outputCol="features", withMean=True)
    pipeline = Pipeline(stages=[assembler, scaler])
    split = encoding.split_and_featurize(spark.range(50), pipeline, ["id"])
    train, test = map(matrix, split.sides())
    assert (train.mean(), train.std(ddof=1)) == pytest.approx((0, 1))
    assert len(train) + len(test) == 50 and abs(test.mean()) > 1e-3


def test_recover_slots_raises_without_feature_names(spark):
    df = spark.createDataFrame([(Vectors.dense(1, 2, 3),)], ["features"])
    with pytest.raises(ValueError, match="no names"):
        slots.recover_slots(df, PREDICTORS)


def test_output_name_collision_does_not_overwrite_predictor(spark):
    df = create_small_dataframe(spark, ROWS, SCHEMA).withColumnRenamed("c", "status")
    fitted = FeatureEncoder(Predictors(categorical=["status"])).fit(df)
    with pytest.raises(ValueError, match="status"):
        fitted.with_array(df)
    row = fitted.with_array(df, prefix="encoded_").first()
    assert (row.status, row.encoded_status, row.encoded_features) == ("b", "ok", [1, 0])


def test_per_fold_encodings_match_separate_fits(spark):
    df = spark.range(90).selectExpr(
        "int(id % 3) AS fold",
        "string(id * id % 7 + fold) AS c",
        "id * id AS x",
        "7 z",
        "true f",
    )
    for fold, fold_encoding in enumerate(
        FeatureEncoder(PREDICTORS).fit_per_fold(df, 3)
    ):
        train_df = df.where(f"fold != {fold}")
        assert (
            fold_encoding.n_rows == 60
            and fold_encoding.levels == categories.fit_levels(train_df, ["c"])
        )
        for actual, expected in zip(
            fold_encoding.scaling.stats, describe_columns(train_df, ["x", "z"])
        ):
            assert astuple(actual)[:-1] == pytest.approx(astuple(expected)[:-1])


@pytest.mark.parametrize("counts_as_wide", [False, True])
def test_feature_representations_are_consistent(spark, monkeypatch, counts_as_wide):
    if counts_as_wide:
        monkeypatch.setattr(encoding, "MAX_DENSE", 0)
        monkeypatch.setattr(categories, "MAX_SEARCHED", 0)
    fitted = FeatureEncoder(PREDICTORS, "minmax").fit(
        create_small_dataframe(spark, ROWS, SCHEMA)
    )
    rows = [("a", 1.0, 0.0, True), ("c", 7.0, 7.0, False), ("new", 4.0, 7.0, False)]
    test_df = create_small_dataframe(
        spark, [*rows, (None, 1.0, 1.0, True), ("a", np.nan, 1.0, True)], SCHEMA
    )
    expected = [[0, 0.5, 1, 0, 1], [2, 0.5, 0, 0, 0], [1, 0.5, 0, 0, 0], None, None]

    array_rows = fitted.with_array(test_df).collect()
    assert [row.features for row in array_rows] == expected
    assert [row.status for row in array_rows] == [
        "ok",
        "ok",
        "unseen",
        "incomplete",
        "incomplete",
    ]
    encoded = [row.features for row in fitted.transform(test_df).collect()]
    assert [
        None if vector is None else list(vector.toArray()) for vector in encoded
    ] == expected
    sparse_rows = (
        fitted.with_sparse(test_df).select("n_slots", "slots", "weights").collect()
    )
    assert (sparse_rows[0], sparse_rows[-1]) == (
        (5, [1, 2, 4], [0.5, 1, 1]),
        (5, None, None),
    )
    dot_products = fitted.with_dot_product(
        test_df, [1, 10, 100, 1000, 10000], "dot"
    ).collect()
    assert [row.dot for row in dot_products] == [10105, 7, 6, None, None]


@pytest.mark.parametrize(
    ("predictors", "names"),
    [
        (Predictors(numerical=["x"]), ["x"]),
        (Predictors(binary=["f"]), ["f"]),
        (Predictors(categorical=["z", "f"]), ["f=false"]),
    ],
)
def test_each_predictor_type_is_optional(spark, predictors, names):
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    fitted = FeatureEncoder(predictors).fit(df)
    assert get_feature_names(fitted.slots(spark)) == names
    assert matrix(fitted.transform(df)).shape == (4, 1)
    assert {row.n_slots for row in fitted.with_sparse(df).collect()} == {1}


@pytest.mark.parametrize("max_searched", [0, 32])
def test_strict_indexing_raises_on_unseen_category(spark, monkeypatch, max_searched):
    monkeypatch.setattr(categories, "MAX_SEARCHED", max_searched)
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    levels = categories.fit_levels(df.where("x < 4"), ["c"])
    assert [row[-1] for row in categories.index_categories(df, levels).collect()] == [
        0,
        0,
        1,
        2,
    ]
    assert (
        len(categories.one_hot_encode(df.where("x < 4"), levels, strict=True).collect())
        == 3
    )
    with pytest.raises(SparkRuntimeException, match="not one of its levels"):
        categories.index_categories(df, levels, strict=True).collect()


def test_rejects_predictor_with_multiple_types():
    with pytest.raises(ValueError):
        Predictors(numerical=["x"], binary=["x"])


def test_high_cardinality_levels_are_stored_in_table(spark, tmp_path, no_broadcast):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 20011)) AS wide", "string(id % 2) AS narrow"
    )
    FeatureEncoder(Predictors(categorical=["wide", "narrow"])).fit(df).save(
        str(tmp_path)
    )
    loaded_encoding = FeatureEncoding.load(str(tmp_path))
    wide_levels, narrow_levels = loaded_encoding.levels
    assert narrow_levels.values == ["0", "1"] and not isinstance(
        wide_levels.values, list
    )

    indexed_pdf = categories.index_categories(df, [wide_levels]).toPandas()
    counts = indexed_pdf.wide.value_counts().to_dict()
    order = sorted(counts, key=lambda level: (-counts[level], level))
    assert len(indexed_pdf) == 90_000 and wide_levels.to_list() == order
    assert [order[index] for index in indexed_pdf.indexed_wide] == list(
        indexed_pdf.wide
    )

    row = loaded_encoding.transform(df.where("wide = '5' AND narrow = '0'")).first()
    assert row.features == Vectors.sparse(
        len(order), {order.index("5"): 1, len(order) - 1: 1}
    )


def test_encoder_works_in_saved_and_loaded_pipeline(spark, tmp_path):
    df = create_small_dataframe(spark, ROWS, SCHEMA).selectExpr(
        "*", "double(x > 2) AS label"
    )
    stages = [FeatureEncoder(PREDICTORS), estimators.decision_tree()]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert [row.prediction for row in scored_df.collect()] == [0, 0, 1, 1]


def test_spark_ml_vectors_are_unpacked_and_averaged(spark):
    input_vectors = [
        Vectors.sparse(3, {1: 2.5}),
        Vectors.dense(1, 2, 3),
        Vectors.sparse(3, {}),
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in input_vectors], ["v"])
    dense = [row.dense for row in vectors.unpack_vector(df, "v", "dense").collect()]
    assert dense == [[0, 2.5, 0], [1, 2, 3], [0, 0, 0], None]
    means = sorted(vectors.compute_vector_means(df, "v").collect())
    assert means == [(0, 3, 1, 1 / 3), (1, 3, 2, 1.5), (2, 3, 1, 1)]


def test_high_dimensional_sparse_features_stay_sparse(spark):
    input_vectors = [
        Vectors.sparse(10**7, {5: 0.1 + 0.2, 10**7 - 1: -1e-300}),
        Vectors.sparse(3, {1: 2}),
    ]
    df = spark.createDataFrame([(vector,) for vector in input_vectors], ["v"])
    high_dim, low_dim = (
        row.features for row in vectors.with_ml_features(df, "v").collect()
    )
    assert high_dim == input_vectors[0] and len(high_dim.values) == 2
    assert list(low_dim.values) == [0, 2, 0]


@pytest.mark.parametrize("indices", [[2, 1], [1, 1], [-1, 1], [1, 3], [1]])
def test_vector_with_invalid_indices_unpacks_to_null(spark, indices):
    schema = (
        "v struct<kind: int, dim: int, indices: array<int>, weights: array<double>>"
    )
    df = create_small_dataframe(spark, [((0, 3, indices, [1.0, 2.0]),)], schema)
    assert vectors.unpack_vector(df, "v", "dense").first().dense is None
