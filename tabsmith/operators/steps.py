"""Preprocessing stages for a custom ``Pipeline`` that handle dirty data Spark's stages would reject.

Both can be saved with the fitted pipeline.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsmith.functions import sql
from tabsmith.operators.categories import Levels, fit_levels
from tabsmith.operators.statistics import describe_columns


class MeanImputer(Estimator):
    """Imputes null and non-finite values with the mean of the finite values, or 0 if there are none.

    ``columns`` maps each input column to its output column.
    """

    def __init__(self, columns: Mapping[str, str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        imputed_exprs = (
            f"coalesce({sql.finite_or_null(stats.name)}, {sql.number(stats.mean or 0)})"
            f" AS {sql.name(self.columns[stats.name])}"
            for stats in describe_columns(dataset, list(self.columns))
        )
        return SQLTransformer(
            statement=f"SELECT {', '.join(['*', *imputed_exprs])} FROM __THIS__"
        )


class DummyEncoder(Estimator):
    """Dummy-encodes a column as a vector with named slots, dropping the least frequent level.

    Null and unseen values are encoded as all zeros. Any string is a valid level, and columns with
    one or no levels are supported. The fitted transformer stores all levels, so use a
    ``FeatureEncoder`` for high-cardinality columns.
    """

    def __init__(self, column: str, output: str):
        super().__init__()
        self.column = column
        self.output = output

    def _fit(self, dataset: DataFrame) -> "DummyCoding":
        [levels] = fit_levels(dataset, [self.column])
        return DummyCoding(
            inputCol=self.column, outputCol=self.output, levels=levels.to_list()
        )


class DummyCoding(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Transformer produced by fitting a ``DummyEncoder``."""

    levels = Param(
        Params._dummy(), "levels", "the column's levels, most frequent first"
    )

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column = self.getInputCol()
        values = self.getOrDefault(self.levels)
        levels = Levels(column, len(values), values)
        slots = [
            {"idx": i, "name": f"{column}={level}"}
            for i, level in enumerate(values[:-1])
        ]
        attrs_by_type = {"binary": slots} if slots else {}
        metadata = {"ml_attr": {"num_attrs": len(slots), "attrs": attrs_by_type}}
        dummies = array_to_vector(expr(levels.dummy_array("_index")))
        return levels.with_index(dataset, "_index").select(
            *sql.names(dataset.columns),
            dummies.alias(self.getOutputCol(), metadata=metadata),
        )
