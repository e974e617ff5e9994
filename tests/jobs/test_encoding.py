"""Test high-cardinality feature names, custom pipeline stages and the encoding jobs' outputs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tabsmith.operators.encoding import FeatureEncoding, Predictors
from tabsmith.plans import encoding
from tabsmith.sources.tables import read_table
from tabsmith.sources.versions import Table, VersionedFolder
from tests import brute_force, made_up_tables
from tests.compare import assert_same_rows, filter_finite, read_pandas


def test_preserves_feature_names_with_over_ten_thousand_segments(spark, tmp_path):
    party = {
        "tenure_months": 1,
        "credit_score": 1.0,
        "has_loan": 0,
        "is_paperless": False,
    }
    rows = [
        party | {"prty_id": n, "income": n, "segment": f"s{n:05d}"}
        for n in range(10_010)
    ]
    features_df = encoding.named_features(
        spark, made_up_tables.write(tmp_path, {"parties": rows})
    )
    actual = sorted(features_df.where("prty_id = 10003").collect())
    assert [row.feature for row in actual if row.value] == ["income", "segment=s10003"]
    assert len({row.feature for row in actual}) == len(actual) == 5 + 10_009


@pytest.mark.parametrize("tables", ["bank", "odd_bank", "constant_bank"])
def test_split_with_custom_steps(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result = encoding.split_with_custom_steps(spark, data_dir, str(tmp_path)).toPandas()
    parties = read_pandas(data_dir, "parties").set_index("prty_id").sort_index()
    train_df = parties[result.groupby("prty_id").split.first() == "train"]

    expected = brute_force.encode(
        parties, train_df, Predictors(categorical=["segment"])
    )
    expected = expected.reindex(parties.index)
    for name in ("income", "tenure_months", "credit_score"):
        train_values = (
            filter_finite(train_df[name])
            if len(filter_finite(train_df[name]))
            else np.zeros(1)
        )
        imputed = parties[name].where(np.isfinite(parties[name]), train_values.mean())
        expected[name] = (
            (imputed - train_values.min()) / np.ptp(train_values)
            if np.ptp(train_values)
            else 0.5
        )
    actual = result.pivot(index="prty_id", columns=["slot", "feature"], values="value")
    assert sorted(actual.columns) == list(enumerate(expected.columns))
    np.testing.assert_allclose(actual.sort_index(axis=1), expected, atol=1e-12)

    splits = [Table(spark, tmp_path / split).read() for split in ("train", "test")]
    pipeline_model = PipelineModel.load(
        VersionedFolder(spark, tmp_path / "steps").latest()
    )
    transformed_df = pipeline_model.transform(
        read_table(spark, data_dir, "parties")
    ).select("prty_id", "features")
    assert sorted(row.prty_id for row in splits[0].collect()) == list(train_df.index)
    assert dict(
        splits[0].union(splits[1]).select(*transformed_df.columns).collect()
    ) == dict(transformed_df.collect())


def test_saved_levels_are_ordered_by_frequency(spark, small_bank, tmp_path):
    encoding.index_categories(spark, small_bank, str(tmp_path))
    for column in ("channel", "card_type", "category_code"):
        counts = read_pandas(small_bank, "payments")[column].value_counts()
        expected_order = sorted(counts.index, key=lambda level: (-counts[level], level))
        levels = Table(spark, tmp_path / f"{column}_levels").read()
        assert dict(levels.collect()) == {
            level: index for index, level in enumerate(expected_order)
        }


@pytest.mark.parametrize(
    ("job", "table"),
    [(encoding.standard_scale, "payments"), (encoding.minmax_scale, "party_activity")],
)
def test_saved_scaling_stats_match_finite_values(
    spark, small_bank, tmp_path, job, table
):
    job(spark, small_bank, str(tmp_path))
    rows = Table(spark, tmp_path / "scaling").read().collect()
    assert len(rows) >= 4
    for column, *stats in rows:
        x = filter_finite(read_pandas(small_bank, table)[column])
        assert stats == pytest.approx(
            [len(x), x.mean(), x.std(ddof=1), x.min(), x.max()]
        )


def test_saved_encoding_reproduces_feature_vectors(spark, small_bank, tmp_path):
    result = encoding.assemble_features(spark, small_bank, str(tmp_path))
    saved_encoding = FeatureEncoding.load(
        VersionedFolder(spark, tmp_path / "encoding").latest()
    )
    encoded_df = saved_encoding.with_sparse(
        read_table(spark, small_bank, "payments")
    ).where("slots IS NOT NULL")
    assert_same_rows(encoded_df.select(*result.columns).collect(), result.collect())
