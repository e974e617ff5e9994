"""Evaluating classifiers on rows that they never saw: by holdout and by cross-validation.

A label may have any number of classes. Naming ``classes`` leaves out the rows with another label,
and saves the job that finds them. Precision, recall, F1 and both curve areas are those of the class
``positive``, by default the second, against all others. Accuracy is over all classes.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import TypeVar

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabsmith.functions import sql
from tabsmith.operators.classifier import (
    Classifier,
    Features,
    TrainingSet,
    fit_classifier,
    filter_labelled_rows,
    get_distinct_classes,
    training_set,
)
from tabsmith.operators.concurrency import side_by_side
from tabsmith.operators.curves import best_f1_threshold, evaluation_report
from tabsmith.operators.encoding import FeatureEncoder, FeatureEncoding, Predictors
from tabsmith.operators.splitting import (
    DEFAULT_SEED,
    TrainTest,
    assign_folds,
    cross_validation_splits,
)
from tabsmith.sources.storage import materialize, create_small_dataframe

T = TypeVar("T")


@dataclass(frozen=True)
class Evaluation:
    """A named ``classifier`` and its ``predictions`` for the usable test rows."""

    name: str
    classifier: Classifier
    predictions: DataFrame
    label: str = "label"
    positive: int | None = None

    def metrics(self, score: str | None = None) -> DataFrame:
        """One row: ``model_name`` and the columns of ``curves.scorecard``.

        The areas rank rows by ``score``: 'probability' if the model has one, else 'margin'.
        """
        return _compute_metrics(self.outcomes(score)).select(
            lit(self.name).alias("model_name"), "*"
        )

    def outcomes(self, score: str | None = None) -> DataFrame:
        """The ``score``, whether ``label`` and ``predicted`` are positive, and ``correct``."""
        score = score or (
            "probability" if self.classifier.gives_probability else "margin"
        )
        positive = self.classifier.positive_class(self.positive)
        label = sql.as_double(self.label)
        return self.predictions.selectExpr(
            f"{sql.name(score)} AS score",
            f"{label} = {positive} AS label",
            f"predicted = {positive} AS predicted",
            f"{label} = predicted AS correct",
        )


def evaluate(
    classifier: Classifier,
    test: DataFrame,
    name: str,
    threshold: float | None = None,
    label: str = "label",
    classes: Sequence[int] | None = None,
    positive: int | None = None,
) -> Evaluation:
    """Score a test set. Without a ``threshold``, the model's own decision counts."""
    rows = filter_labelled_rows(test, label, classes)
    if classifier.encoding:
        rows = rows.filter(classifier.encoding.predictors.complete)
    predictions = classifier.score(rows, threshold, positive)
    return Evaluation(name, classifier, predictions, label, positive)


def train_and_evaluate(
    data: TrainTest,
    features: Features,
    estimator: Estimator,
    name: str,
    threshold: float | None = None,
    label: str = "label",
    classes: Sequence[int] | None = None,
    positive: int | None = None,
) -> Evaluation:
    """Fit a classifier on the training set, and ``evaluate`` it on the test set."""
    classifier = fit_classifier(data.train, features, estimator, label, classes)
    return evaluate(classifier, data.test, name, threshold, label, classes, positive)


def train_candidates(
    data: TrainTest,
    features: Features,
    estimators: Mapping[str, Estimator],
    threshold: float | None = None,
    label: str = "label",
    classes: Sequence[int] | None = None,
    positive: int | None = None,
) -> list[Evaluation]:
    """``train_and_evaluate`` several named classifiers side by side, on rows encoded once."""
    with training_set(data.train, features, label, classes) as examples:
        fits = [partial(examples.fit, estimator) for estimator in estimators.values()]
        classifiers = side_by_side(data.train.sparkSession, fits)
    return [
        evaluate(classifier, data.test, name, threshold, label, classes, positive)
        for name, classifier in zip(estimators, classifiers)
    ]


def build_leaderboard(evaluations: Sequence[Evaluation]) -> DataFrame:
    """Every model's metrics from a single plan, with a ``rank`` by ROC area and then by name."""
    cards = _compute_evaluation_metrics(
        {evaluation.name: evaluation for evaluation in evaluations}, "model_name"
    )
    best_first = sorted(
        cards.collect(), key=lambda card: (-(card.roc_auc or 0), card.model_name)
    )
    return create_small_dataframe(
        cards.sparkSession,
        [(*card, rank) for rank, card in enumerate(best_first, 1)],
        f"{cards.schema.toDDL()}, rank int",
    )


@dataclass(frozen=True)
class Folds:
    """The stored ``rows`` with their ``fold``, and for each fold the encoding of all the others."""

    rows: DataFrame
    encodings: Sequence[FeatureEncoding]
    label: str
    classes: Sequence[int]

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        predictors: Predictors,
        key: Sequence[str],
        folds: int = 3,
        seed: int = DEFAULT_SEED,
        label: str = "label",
        classes: Sequence[int] | None = None,
    ) -> "Folds":
        """Deal the labelled, complete rows into folds by key, reading ``df`` only once.

        Their key, predictors and label are stored by fold, so that each side reads only its files.
        """
        usable = filter_labelled_rows(df, label, classes).filter(predictors.complete)
        narrow = usable.select(
            *sql.names(dict.fromkeys([*key, *predictors.names, label]))
        )
        rows = materialize(
            assign_folds(narrow, key, folds, seed), partition_by=["fold"]
        )
        classes = get_distinct_classes(rows, label) if classes is None else classes
        return cls(
            rows, FeatureEncoder(predictors).fit_per_fold(rows, folds), label, classes
        )

    @cached_property
    def pairs(self) -> list[TrainTest]:
        """Each fold's training and test rows."""
        return cross_validation_splits(self.rows, len(self.encodings))

    def n_test(self, fold: int) -> int | None:
        """The number of a fold's own rows, if the encodings' counts tell it."""
        n_train = [encoding.n_rows for encoding in self.encodings]
        return (
            None
            if None in n_train
            else sum(n_train) // (len(n_train) - 1) - n_train[fold]
        )

    def training_set(self, fold: int) -> AbstractContextManager[TrainingSet]:
        """The encoded rows of all other folds."""
        train = self.pairs[fold].train
        encoding = self.encodings[fold]
        return training_set(train, encoding, self.label, self.classes, encoding.n_rows)

    def each(self, step: Callable[[int], T]) -> list[T]:
        """Run a step for the number of every fold, side by side."""
        steps = [partial(step, fold) for fold in range(len(self.pairs))]
        return side_by_side(self.rows.sparkSession, steps)


@dataclass(frozen=True)
class CrossValidation:
    """The ``folds``, and for each the classifier that never saw it."""

    folds: Folds
    classifiers: Sequence[Classifier]

    def scores(
        self, threshold: float | None = None, positive: int | None = None
    ) -> DataFrame:
        """Every row's key, predictors, label and ``fold``, scored by that fold's classifier."""
        evaluations = self._evaluations(threshold, positive)
        return reduce(
            DataFrame.union, (evaluation.predictions for evaluation in evaluations)
        )

    def fold_metrics(
        self, threshold: float | None = None, positive: int | None = None
    ) -> DataFrame:
        """``curves.scorecard`` per ``fold``."""
        return _compute_evaluation_metrics(
            dict(enumerate(self._evaluations(threshold, positive))), "fold"
        )

    def best_threshold(self, positive: int | None = None) -> float:
        """The probability threshold with the highest F1 over all out-of-fold scores."""
        outcomes = (
            fold.outcomes("probability") for fold in self._evaluations(None, positive)
        )
        scored = materialize(reduce(DataFrame.union, outcomes).select("label", "score"))
        return best_f1_threshold(scored).first().threshold

    def _evaluations(
        self, threshold: float | None, positive: int | None
    ) -> list[Evaluation]:
        return [
            evaluate(
                classifier,
                pair.test,
                "fold",
                threshold,
                self.folds.label,
                positive=positive,
            )
            for pair, classifier in zip(self.folds.pairs, self.classifiers)
        ]


def aggregate_fold_metrics(fold_metrics: DataFrame) -> DataFrame:
    """From a scorecard per ``fold``: ``metric, per_fold, mean, stddev`` of F1 and both areas.

    The deviation is the population form.
    """
    metrics = (
        "stack(3, 'f1', f1, 'roc_auc', roc_auc, 'pr_auc', pr_auc) AS (metric, value)"
    )
    per_fold = "map_from_entries(sort_array(collect_list(struct(fold, value))))"
    return (
        fold_metrics.selectExpr("fold", metrics)
        .groupBy("metric")
        .agg(
            *sql.aliased_columns(
                per_fold=per_fold, mean="avg(value)", stddev="stddev_pop(value)"
            )
        )
    )


def cross_validate(
    df: DataFrame,
    predictors: Predictors,
    estimator: Estimator,
    key: Sequence[str],
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    label: str = "label",
    classes: Sequence[int] | None = None,
) -> CrossValidation:
    """``Folds.deal`` the rows, and fit an encoding and a model for each fold on the others."""
    dealt = Folds.deal(df, predictors, key, folds, seed, label, classes)

    def fit(fold: int) -> Classifier:
        with dealt.training_set(fold) as examples:
            return examples.fit(estimator)

    return CrossValidation(dealt, dealt.each(fit))


def _compute_evaluation_metrics(
    evaluations: Mapping[str | int, Evaluation], by: str
) -> DataFrame:
    outcomes = (
        of.outcomes().withColumn(by, lit(name)) for name, of in evaluations.items()
    )
    return _compute_metrics(reduce(DataFrame.union, outcomes), [by])


def _compute_metrics(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The scorecard reads its input twice, so the few columns it needs are scored only once."""
    return evaluation_report(
        materialize(outcomes), "label", "score", "predicted", by, correct="correct"
    )
