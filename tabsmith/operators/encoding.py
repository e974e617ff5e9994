"""A Spark ML estimator and model that encode raw predictors as one feature vector per row.

Vector slots are ordered as follows: scaled numerical predictors, unchanged binary predictors, then
each categorical predictor's dummy variables. A category unseen during fitting encodes as all zeros.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tabsmith.functions import sql
from tabsmith.operators.categories import MAX_COLLECTED_LEVELS, Levels, fit_levels
from tabsmith.operators.scaling import Scaling
from tabsmith.operators.splitting import (
    DEFAULT_SEED,
    TrainTest,
    assign_split,
    separate_train_test,
)
from tabsmith.operators.statistics import ColumnStats, describe_columns
from tabsmith.operators.tallies import Tallies
from tabsmith.sources.storage import read_json, create_small_dataframe, write_json

# Maximum size of a dense feature vector. Larger vectors are sparse.
MAX_DENSE = 64
SLOTS_SCHEMA = "slot int, feature string"


@dataclass(frozen=True)
class Predictors:
    """A model's input columns, grouped by role. Any role may be empty."""

    numerical: Sequence[str] = ()
    binary: Sequence[str] = ()
    categorical: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(
            isinstance(role, str)
            for role in (self.numerical, self.binary, self.categorical)
        ):
            raise TypeError("each role takes a list of column names")
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError(
                "expected at least one predictor, and each in one role only"
            )

    @property
    def names(self) -> list[str]:
        """All predictor names, in slot order."""
        return [*self.numerical, *self.binary, *self.categorical]

    @property
    def complete(self) -> str:
        """A SQL predicate matching rows in which no predictor is null, NaN or infinite."""
        not_null_checks = [
            f"{column} IS NOT NULL" for column in sql.names(self.categorical)
        ]
        return " AND ".join(
            [sql.all_finite([*self.numerical, *self.binary]), *not_null_checks]
        )

    def without(self, name: str) -> "Predictors":
        """Return a copy that excludes the named predictor."""
        roles = (self.numerical, self.binary, self.categorical)
        return Predictors(
            *([column for column in role if column != name] for role in roles)
        )


class FeatureEncoder(Estimator):
    """Fits a ``FeatureEncoding`` on complete rows. ``scaling`` is 'standard' or 'minmax'."""

    def __init__(self, predictors: Predictors, scaling: str = "standard"):
        super().__init__()
        self.predictors = predictors
        self.scaling = scaling

    def fit_per_fold(self, dataset: DataFrame, folds: int) -> list["FeatureEncoding"]:
        """Fit one encoding per ``fold`` with that fold held out, using a single shared scan."""
        return self._fit_without(dataset, "fold", range(folds))

    def _fit(self, dataset: DataFrame) -> "FeatureEncoding":
        return self._fit_without(dataset, "0", [-1])[0]

    def _fit_without(
        self, dataset: DataFrame, fold_expr: str, held_out_folds: Iterable[int]
    ) -> list["FeatureEncoding"]:
        """Fit one encoding per held-out fold, on rows where SQL ``fold_expr`` differs from it."""
        predictors = self.predictors
        complete_df = dataset.filter(predictors.complete)
        tallies = Tallies.collect(
            complete_df, predictors.numerical, predictors.categorical, fold_expr
        )

        def fit_fold(fold: int) -> FeatureEncoding:
            if tallies is None:
                train_df = complete_df.filter(f"{fold_expr} != {fold}")
                n_rows = None
                stats = describe_columns(train_df, predictors.numerical)
                levels = fit_levels(train_df, predictors.categorical)
            else:
                n_rows, stats, levels = tallies.without(fold)
            return FeatureEncoding(
                predictors, Scaling(self.scaling, stats), levels, n_rows
            )

        return [fit_fold(fold) for fold in held_out_folds]


class FeatureEncoding(Model, MLWritable):
    """A fitted encoding. ``transform`` adds a ``features`` vector, null for incomplete rows.

    ``n_rows`` is the training row count, or None if it was not computed during fitting.
    """

    def __init__(
        self,
        predictors: Predictors,
        scaling: Scaling,
        levels: Sequence[Levels],
        n_rows: int | None = None,
    ):
        super().__init__()
        self.n_rows = n_rows
        self.predictors = predictors
        self.scaling = scaling
        self.levels = levels
        self._indexed = {
            f"_index_{i}": column_levels for i, column_levels in enumerate(levels)
        }
        self._numbers = [
            *scaling.expressions.values(),
            *map(sql.as_double, predictors.binary),
        ]

    @property
    def size(self) -> int:
        """The number of slots in the feature vector."""
        return len(self._numbers) + sum(levels.dummies for levels in self.levels)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return ``slot, feature``: each slot's predictor name, or ``column=level`` for a dummy."""
        numeric_cols = [*self.predictors.numerical, *self.predictors.binary]
        slots_df = create_small_dataframe(spark, enumerate(numeric_cols), SLOTS_SCHEMA)
        for start, levels in zip(self._starts(), self.levels):
            dummies_df = levels.to_frame(spark).filter(f"index < {levels.dummies}")
            feature_name = concat(lit(f"{levels.column}="), "level")
            slots_df = slots_df.union(
                dummies_df.select(col("index") + start, feature_name)
            )
        return slots_df

    def slot_predictors(self) -> list[str]:
        """Return the source predictor name for each slot."""
        dummy_sources = [
            levels.column for levels in self.levels for _ in range(levels.dummies)
        ]
        return [*self.predictors.numerical, *self.predictors.binary, *dummy_sources]

    def restricted(self, predictors: Predictors) -> "FeatureEncoding":
        """Return the encoding for a subset of the predictors, without refitting."""
        stats = [
            stats for stats in self.scaling.stats if stats.name in predictors.numerical
        ]
        levels = [
            levels for levels in self.levels if levels.column in predictors.categorical
        ]
        return FeatureEncoding(predictors, Scaling(self.scaling.method, stats), levels)

    def with_array(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``features`` as a plain array, and a ``status`` of 'ok', 'unseen' or 'incomplete'.

        ``prefix`` is prepended to both names to avoid conflicts with existing columns.
        """
        is_complete = self.predictors.complete
        has_unseen = " OR ".join(
            f"{index} = {levels.count}" for index, levels in self._indexed.items()
        )
        expressions = {
            "status": f"IF({is_complete}, IF({has_unseen or 'false'}, 'unseen', 'ok'), 'incomplete')",
            "features": f"IF({is_complete}, {self._dense()}, NULL)",
        }
        return self._add(
            df, {prefix + name: value for name, value in expressions.items()}
        )

    def with_sparse(self, df: DataFrame) -> DataFrame:
        """Add ``n_slots`` and the non-zero ``slots`` with their ``weights`` (null if incomplete)."""
        entries = [(str(slot), value) for slot, value in enumerate(self._numbers)] + [
            (f"{start} + {index}", f"double({index} < {levels.dummies})")
            for start, (index, levels) in zip(self._starts(), self._indexed.items())
        ]

        def build_sparse_array(exprs: Iterable[str]) -> str:
            arrays = (
                f"IF({v} != 0, array({expr}), array())"
                for expr, (_, v) in zip(exprs, entries)
            )
            return f"IF({self.predictors.complete}, concat({', '.join(arrays)}), NULL)"

        slots, weights = map(build_sparse_array, zip(*entries))
        return self._add(
            df, {"n_slots": str(self.size), "slots": slots, "weights": weights}
        )

    def with_dot_product(
        self, df: DataFrame, weights: Sequence[float], output: str
    ) -> DataFrame:
        """Add the dot product of the features and ``weights``, without building the vector."""
        terms = [
            f"{sql.number(weight)} * {value}"
            for weight, value in zip(weights, self._numbers)
        ]
        for start, (index, levels) in zip(self._starts(), self._indexed.items()):
            dummy_weights = sql.double_array_literal(
                weights[start : start + levels.dummies]
            )
            terms.append(f"coalesce(get({dummy_weights}, {index}), 0D)")
        return self._add(
            df, {output: f"IF({self.predictors.complete}, {' + '.join(terms)}, NULL)"}
        )

    def with_slots(self, df: DataFrame, outputs: Sequence[str]) -> DataFrame:
        """Add one column per slot, filling missing numeric values with zero."""
        return self._add(df, dict(zip(outputs, self._slot_values(), strict=True)))

    def with_vector(self, df: DataFrame, output: str) -> DataFrame:
        """Add the same feature vector as ``transform``, in the ``output`` column."""
        encoded_df = self._with_indices(df)
        if self.size <= MAX_DENSE:
            encoded_df = encoded_df.withColumn(
                "_vector", array_to_vector(F.expr(self._dense()))
            )
        else:
            encoded_df = self._with_sparse_vector(encoded_df)
        features = when(F.expr(self.predictors.complete), col("_vector"))
        passthrough_cols = sql.names(
            column for column in df.columns if column != output
        )
        return encoded_df.select(
            *passthrough_cols, features.alias(output, metadata=self._metadata())
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_vector(dataset, "features")

    def _with_sparse_vector(self, indexed_df: DataFrame) -> DataFrame:
        one_hot_levels = {
            index: levels for index, levels in self._indexed.items() if levels.dummies
        }
        numeric_exprs = {
            f"_number_{slot}": value for slot, value in enumerate(self._numbers)
        }
        # Map unseen categories to the last level, which one-hot encoding drops.
        clamped_indices = [
            F.expr(f"least({index}, {levels.dummies})").alias(
                f"{index}_known", metadata=nominal_metadata(levels.count)
            )
            for index, levels in one_hot_levels.items()
        ]
        input_df = indexed_df.select(
            "*", *sql.aliased_columns(**numeric_exprs), *clamped_indices
        )
        dummy_cols = [f"{index}_dummies" for index in one_hot_levels]
        if one_hot_levels:
            index_cols = [f"{index}_known" for index in one_hot_levels]
            encoder = OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols)
            input_df = encoder.fit(input_df).transform(input_df)
        return VectorAssembler(
            inputCols=[*numeric_exprs, *dummy_cols],
            outputCol="_vector",
            handleInvalid="keep",
        ).transform(input_df)

    def _filled_numbers(self) -> list[str]:
        return [f"coalesce({value}, 0D)" for value in self._numbers]

    def _slot_values(self) -> Iterable[str]:
        dummies = (
            levels.dummy_values(index) for index, levels in self._indexed.items()
        )
        return chain(self._filled_numbers(), *dummies)

    def _dense(self) -> str:
        """Build a SQL array expression of all slots, filling missing numeric values with zero."""
        if self.size <= MAX_DENSE:
            return sql.double_array(self._slot_values())
        dummies = (levels.dummy_array(index) for index, levels in self._indexed.items())
        return (
            f"concat({', '.join([sql.double_array(self._filled_numbers()), *dummies])})"
        )

    def _metadata(self) -> dict:
        """Build Spark ML attribute metadata. Large vectors omit names; use ``slots`` for those."""
        ml_attr: dict = {"num_attrs": self.size}
        if self.size < MAX_COLLECTED_LEVELS:
            dummies = [
                f"{levels.column}={level}"
                for levels in self.levels
                for level in levels.values[:-1]
            ]
            names = [*self.predictors.numerical, *self.predictors.binary, *dummies]
            slots = [{"idx": slot, "name": name} for slot, name in enumerate(names)]
            attrs_by_type = {
                "numeric": slots[: len(self._numbers)],
                "binary": slots[len(self._numbers) :],
            }
            ml_attr["attrs"] = {
                attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
            }
        return {"ml_attr": ml_attr}

    def _starts(self) -> Iterable[int]:
        """Return the slot index of each categorical predictor's first dummy variable."""
        return accumulate(
            (levels.dummies for levels in self.levels), initial=len(self._numbers)
        )

    def _with_indices(self, df: DataFrame) -> DataFrame:
        for index, levels in self._indexed.items():
            df = levels.with_index(df, index)
        return df

    def _add(self, df: DataFrame, expressions: dict[str, str]) -> DataFrame:
        sql.require_no_column_conflicts(df.columns, expressions)
        new_cols = {
            name: F.expr(expression) for name, expression in expressions.items()
        }
        return self._with_indices(df).withColumns(new_cols).drop(*self._indexed)

    def write(self) -> MLWriter:
        """Return the writer used by ``save`` and by ``PipelineModel`` to persist this stage."""
        return _EncodingWriter(self)

    @classmethod
    def load(cls, path: str) -> "FeatureEncoding":
        """Load an encoding written by ``save``."""
        spark = SparkSession.active()
        metadata = read_json(spark, f"{path}/metadata")
        levels = []
        for i, (column, count, inline_values) in enumerate(metadata["levels"]):
            values = (
                spark.read.parquet(f"{path}/levels_{i}")
                if inline_values is None
                else inline_values
            )
            levels.append(Levels(column, count, values))
        scaling = Scaling(
            metadata["scaling"], [ColumnStats(**stats) for stats in metadata["stats"]]
        )
        return cls(Predictors(**metadata["predictors"]), scaling, levels)


class _EncodingWriter(MLWriter):
    def __init__(self, encoding: FeatureEncoding):
        super().__init__()
        self.encoding = encoding

    def saveImpl(self, path: str) -> None:
        """Write JSON metadata, plus a Parquet table of levels for each high-cardinality column."""
        levels = []
        for i, column_levels in enumerate(self.encoding.levels):
            is_dataframe = isinstance(column_levels.values, DataFrame)
            if is_dataframe:
                column_levels.values.write.parquet(f"{path}/levels_{i}")
            levels.append(
                (
                    column_levels.column,
                    column_levels.count,
                    None if is_dataframe else column_levels.values,
                )
            )
        metadata = {
            "class": f"{FeatureEncoding.__module__}.{FeatureEncoding.__name__}",
            "predictors": asdict(self.encoding.predictors),
            "scaling": self.encoding.scaling.method,
            "stats": [asdict(stats) for stats in self.encoding.scaling.stats],
            "levels": levels,
        }
        write_json(self.sparkSession, f"{path}/metadata", metadata)


@dataclass(frozen=True)
class FeaturizedSplit:
    """The ``rows`` with their ``split`` assignment, and the encoding fitted on the training set."""

    rows: DataFrame
    encoding: Model

    def sides(self) -> TrainTest:
        """Return the training and test sets, each with a ``features`` column."""
        return separate_train_test(self.encoding.transform(self.rows))


def split_and_featurize(
    df: DataFrame,
    encoder: Estimator,
    key: Sequence[str],
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = DEFAULT_SEED,
) -> FeaturizedSplit:
    """Split rows by key and fit any estimator or ``Pipeline`` on the training set only.

    Incomplete rows are dropped when using a ``FeatureEncoder``, which cannot encode them.
    """
    valid_df = (
        df.filter(encoder.predictors.complete)
        if isinstance(encoder, FeatureEncoder)
        else df
    )
    split_df = assign_split(valid_df, key, weights, seed)
    return FeaturizedSplit(split_df, encoder.fit(separate_train_test(split_df).train))


def nominal_metadata(count: int) -> dict:
    """Build metadata declaring nominal values 0 to ``count - 1``, so Spark ML can skip a scan."""
    return {"ml_attr": {"type": "nominal", "num_vals": count}}
