"""Train any Spark ML classifier with its feature encoding, and use both to score raw rows."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    OneVsRestModel,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, lit, when, xxhash64

from tabsmith.functions import sql
from tabsmith.functions.scores import apply_threshold
from tabsmith.operators import tree_formulas
from tabsmith.operators.categories import MAX_COLLECTED_LEVELS
from tabsmith.operators.encoding import (
    MAX_DENSE,
    FeatureEncoder,
    FeatureEncoding,
    Predictors,
    nominal_metadata,
)
from tabsmith.operators.skew import with_copy_index
from tabsmith.sources.storage import cached, read_json, write_json

# A model's feature source: predictors to fit a standardizing encoding for, an already fitted
# encoding, or None if the input already has a `features` vector column.
Features = Predictors | FeatureEncoding | None

BINARY_CLASSES = (0, 1)
# Row limit for training in one partition. Above it, partition count and size grow at the same rate.
FIRST_TASK_ROWS = 6_250
# Larger partitions would be hard to cache.
MAX_ROWS_PER_TASK = 2_000_000
# Maximum number of predictors for inlining a logistic model as a SQL expression.
_MAX_TERMS = 100


@dataclass(frozen=True)
class Classifier:
    """A trained ``model``, its feature ``encoding``, and the label value of each class.

    Without an encoding, the input must have a ``features`` column. ``n_train`` is the number of
    training rows.
    """

    encoding: FeatureEncoding | None
    model: Model
    classes: Sequence[int] = BINARY_CLASSES
    n_train: int | None = None

    @property
    def gives_probability(self) -> bool:
        """Whether the model outputs probabilities in addition to margins."""
        return self.model.hasParam("probabilityCol")

    def positive_class(self, label_value: int | None = None) -> int:
        """Return the positive class for scores and metrics, defaulting to the second class."""
        if label_value is None:
            return self.classes[min(1, len(self.classes) - 1)]
        if label_value not in self.classes:
            raise ValueError(
                f"{label_value} is not one of the model's classes {list(self.classes)}"
            )
        return label_value

    def score(
        self,
        df: DataFrame,
        threshold: float | None = None,
        positive: int | None = None,
        prefix: str = "",
        inline_trees: bool = False,
    ) -> DataFrame:
        """Add ``margin``, ``probability``, ``prediction`` and ``predicted`` to every row.

        The first two are the raw score and probability of the ``positive`` class (the second class
        by default); the probability is null if the model has none. ``prediction`` is the model's
        predicted label. ``predicted`` is the same unless ``threshold`` is set, in which case it is
        the positive class when the probability is at least the threshold, and the negative class
        otherwise. All four are null for rows with incomplete predictors. ``prefix`` is prepended to
        the output names to avoid conflicts with existing columns.

        ``inline_trees`` compiles a small tree or forest to SQL. The scores are identical; query
        planning is slower, but per-row evaluation is much faster.
        """
        if threshold is not None and not (
            self.gives_probability and len(self.classes) == 2
        ):
            raise ValueError("a threshold needs a binary model with probabilities")
        class_index = list(self.classes).index(self.positive_class(positive))
        if isinstance(self.model, OneVsRestModel):
            scored_df = self._score_each_class(df, class_index)
        elif inline_trees and _can_inline_trees(self.model, self.encoding):
            scored_df = self._score_trees(df, class_index)
        else:
            scored_df = self._score_with(self.model, df, class_index)

        classes = lit(list(self.classes))
        predicted_index = col("_class")
        if threshold is not None:
            predicted_index = (
                apply_threshold("_probability", threshold) == class_index
            ).cast("int")
        outputs = {
            f"{prefix}margin": col("_margin"),
            f"{prefix}probability": col("_probability"),
            f"{prefix}prediction": get(classes, "_class"),
            f"{prefix}predicted": get(classes, predicted_index),
        }
        sql.require_no_column_conflicts(df.columns, outputs)
        output_columns = (output.alias(name) for name, output in outputs.items())
        return scored_df.select(*sql.names(df.columns), *output_columns)

    def _score_each_class(self, df: DataFrame, class_index: int) -> DataFrame:
        """Score one-vs-rest by highest margin. Spark's built-in scoring would use Python UDFs."""
        margin_columns = [f"_margin_{index}" for index in range(len(self.model.models))]
        for margin_column, model in zip(margin_columns, self.model.models):
            scored_df = self._score_with(model, df, 1)
            df = scored_df.selectExpr(
                *sql.names(df.columns), f"_margin AS {margin_column}"
            )
        margin_array = sql.double_array(margin_columns)
        return df.selectExpr(
            "*",
            f"get({margin_array}, {class_index}) AS _margin",
            "double(NULL) AS _probability",
            f"int(array_position({margin_array}, array_max({margin_array}))) - 1 AS _class",
        )

    def _score_with(self, model: Model, df: DataFrame, class_index: int) -> DataFrame:
        """Add ``_margin`` and ``_probability`` for one class, and the predicted ``_class``."""
        if self.encoding and _can_inline_logistic(model, self.encoding):
            return self._score_logistic(model, df, class_index)
        if self.encoding:
            # Models reject null vectors, so score incomplete rows as zeros and null their outputs.
            zero_vector = array_to_vector(
                expr(f"array_repeat(0D, {self.encoding.size})")
            )
            input_df = self.encoding.with_vector(df, "_input")
            input_df = input_df.withColumn("_input", coalesce("_input", zero_vector))
            is_complete = expr(self.encoding.predictors.complete)
        else:
            input_df = df.withColumn("_input", col("features"))
            is_complete = lit(True)

        param_map = _build_param_map(
            model,
            featuresCol="_input",
            rawPredictionCol="_raw",
            probabilityCol="_probabilities",
            predictionCol="_decision",
        )
        probability = lit(None).cast("double")
        if model.hasParam("probabilityCol"):
            probability = get(vector_to_array(col("_probabilities")), class_index)
        scored_df = _drop_training_summary(model.copy(param_map)).transform(input_df)
        return scored_df.select(
            *sql.names(df.columns),
            when(is_complete, get(vector_to_array(col("_raw")), class_index)).alias(
                "_margin"
            ),
            when(is_complete, probability).alias("_probability"),
            when(is_complete, col("_decision").cast("int")).alias("_class"),
        )

    def _score_logistic(
        self, model: LogisticRegressionModel, df: DataFrame, class_index: int
    ) -> DataFrame:
        """Score a logistic model in SQL, several times faster than building a vector per row."""
        dot_product_df = self.encoding.with_dot_product(
            df, model.coefficients.toArray(), "_dot"
        )
        margin = f"(_dot + {sql.number(model.intercept)})"
        class_margin = margin if class_index else f"(-{margin})"
        return dot_product_df.selectExpr(
            "*",
            f"{class_margin} AS _margin",
            f"1 / (1 + exp(-{class_margin})) AS _probability",
            f"int(1 / (1 + exp(-{margin})) > {sql.number(model.getThreshold())}) AS _class",
        )

    def _score_trees(self, df: DataFrame, class_index: int) -> DataFrame:
        """Score a tree model with SQL comparisons, summing the votes in the same order as MLlib."""
        slot_columns = [f"_slot_{slot}" for slot in range(self.encoding.size)]
        is_complete = self.encoding.predictors.complete
        votes = tree_formulas.raw_prediction_sql(self.model, slot_columns)
        votes_df = self.encoding.with_slots(df, slot_columns).selectExpr(
            "*", f"{votes} AS _votes"
        )
        total_votes = " + ".join(
            f"_votes[{index}]" for index in range(self.model.numClasses)
        )
        return votes_df.selectExpr(
            *sql.names(df.columns),
            f"IF({is_complete}, get(_votes, {class_index}), NULL) AS _margin",
            f"IF({is_complete}, get(_votes, {class_index}) / ({total_votes}), NULL) AS _probability",
            f"IF({is_complete}, int(array_position(_votes, array_max(_votes))) - 1, NULL) AS _class",
        )

    def save(self, path: str) -> None:
        """Save the model and its encoding to a new directory."""
        self.model.save(f"{path}/model")
        if self.encoding:
            self.encoding.save(f"{path}/encoding")
        metadata = {
            "model": type(self.model).__name__,
            "encoded": self.encoding is not None,
            "classes": list(self.classes),
            "n_train": self.n_train,
        }
        write_json(SparkSession.active(), f"{path}/classifier.json", metadata)

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        metadata = read_json(SparkSession.active(), f"{path}/classifier.json")
        return cls(
            FeatureEncoding.load(f"{path}/encoding") if metadata["encoded"] else None,
            getattr(classification, metadata["model"]).load(f"{path}/model"),
            metadata["classes"],
            metadata["n_train"],
        )


def get_distinct_classes(
    df: DataFrame, label: str, limit: int | None = None
) -> list[int]:
    """Return the distinct non-null values of an integer label, in ascending order.

    ``limit`` guards against high-cardinality columns that are not class labels, such as IDs.
    """
    distinct_df = df.select(sql.name(label)).dropna().distinct()
    rows = distinct_df.collect() if limit is None else distinct_df.head(limit + 1)
    if limit is not None and len(rows) > limit:
        raise ValueError(
            f"{label!r} has over {limit} values, too many for a class label"
        )
    return sorted(int(value) for (value,) in rows)


def filter_labelled_rows(
    df: DataFrame, label: str = "label", classes: Sequence[int] | None = BINARY_CLASSES
) -> DataFrame:
    """Return rows whose label is in ``classes``, or all labelled rows if ``classes`` is None."""
    if classes is None:
        return df.filter(f"NOT {sql.is_missing(df.schema[label])}")
    column = sql.name(label)
    label_expr = (
        f"int({column})"
        if df.schema[label].dataType.typeName() == "boolean"
        else column
    )
    return df.filter(f"{label_expr} IN ({', '.join(map(str, classes)) or 'NULL'})")


@dataclass(frozen=True)
class TrainingSet:
    """Encoded ``examples`` with ``features`` and ``label`` columns, reusable across estimators."""

    examples: DataFrame
    encoding: FeatureEncoding | None
    classes: Sequence[int]
    n_rows: int

    def fit(self, estimator: Estimator) -> Classifier:
        """Train one classifier."""
        examples_df = self.examples
        is_logistic = isinstance(estimator, LogisticRegression)
        if (
            is_logistic
            and len(self.classes) <= 2
            and estimator.getFamily() != "multinomial"
        ):
            # Strip the label metadata: if it declares two classes, an all-0 label is fitted as 1.
            examples_df = examples_df.selectExpr("features", "label + 0 AS label")
        param_map = _build_param_map(
            estimator, featuresCol="features", labelCol="label"
        )
        model = estimator.fit(examples_df, param_map)
        return Classifier(self.encoding, model, self.classes, self.n_rows)

    def restricted(self, predictors: Predictors) -> "TrainingSet":
        """Return the training set with its features sliced to ``predictors``, reusing the cache."""
        selected_names = set(predictors.names)
        slots = [
            i
            for i, name in enumerate(self.encoding.slot_predictors())
            if name in selected_names
        ]
        slicer = VectorSlicer(inputCol="features", outputCol="_kept", indices=slots)
        examples_df = slicer.transform(self.examples).selectExpr(
            "_kept AS features", "label"
        )
        return replace(
            self, examples=examples_df, encoding=self.encoding.restricted(predictors)
        )


@contextmanager
def training_set(
    train: DataFrame,
    features: Features,
    label: str = "label",
    classes: Sequence[int] | None = BINARY_CLASSES,
    n_rows: int | None = None,
) -> Iterator[TrainingSet]:
    """Encode the complete rows with a label in ``classes``, and cache them within the context.

    MLlib recomputes its input several times, including shuffles, before it caches anything itself.
    Pass ``n_rows`` if the number of these rows is known, to skip the count job.
    """
    train_df = filter_labelled_rows(train, label, classes)
    encoding = features
    if isinstance(features, Predictors):
        encoding = FeatureEncoder(features).fit(train_df)
        n_rows = encoding.n_rows
    if encoding:
        train_df = train_df.filter(encoding.predictors.complete)
        encoding = FeatureEncoding(
            encoding.predictors, encoding.scaling.rounded(), encoding.levels
        )
    n_rows = train_df.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("there are no complete, labelled rows to train on")
    classes = get_distinct_classes(train_df, label) if classes is None else classes

    input_columns = encoding.predictors.names if encoding else ["features"]
    train_df = _repartition_deterministically(
        train_df.select(*sql.names([*input_columns, label])), n_rows
    )
    class_index = expr(
        f"double(array_position({sql.double_array_literal(classes)}, {sql.as_double(label)}) - 1)"
    )
    examples_df = (encoding.transform(train_df) if encoding else train_df).select(
        "features",
        class_index.alias("label", metadata=nominal_metadata(max(len(classes), 2))),
    )
    with cached(examples_df):
        yield TrainingSet(examples_df, encoding, classes, n_rows)


def fit_classifier(
    train: DataFrame,
    features: Features,
    estimator: Estimator,
    label: str = "label",
    classes: Sequence[int] | None = BINARY_CLASSES,
    n_rows: int | None = None,
) -> Classifier:
    """Train on the complete rows with a label in ``classes``, or with any label if it is None."""
    with training_set(train, features, label, classes, n_rows) as dataset:
        return dataset.fit(estimator)


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by row hash, so that partitioning and order depend only on the data.

    Bagging and split-point sampling depend on row position, so this makes a seeded model
    reproducible across file layouts, core counts and retries. Duplicate rows hash independently.
    """
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / FIRST_TASK_ROWS), n_rows / MAX_ROWS_PER_TASK)
    )
    row_hash = xxhash64(*sql.names(df.columns), "_copy")
    return (
        with_copy_index(df, "_copy")
        .repartition(n_partitions, row_hash)
        .sortWithinPartitions(row_hash)
    )


def _build_param_map(stage: Estimator | Model, **params: str) -> dict:
    """Build a param map from the ``params`` that the stage supports, without mutating the stage."""
    return {
        stage.getParam(name): value
        for name, value in params.items()
        if stage.hasParam(name)
    }


def _drop_training_summary(model: Model) -> Model:
    """Drop the training summary. It references the session, which is not always serializable."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def _can_inline_trees(model: Model, encoding: FeatureEncoding | None) -> bool:
    within_dense_limit = encoding is not None and encoding.size <= MAX_DENSE
    return within_dense_limit and tree_formulas.can_inline_model(model)


def _can_inline_logistic(model: Model, encoding: FeatureEncoding) -> bool:
    return (
        isinstance(model, LogisticRegressionModel)
        and len(encoding.predictors.names) <= _MAX_TERMS
        and encoding.size <= MAX_COLLECTED_LEVELS
        and model.coefficientMatrix.numRows == 1
    )
