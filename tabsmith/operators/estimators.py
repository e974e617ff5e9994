"""Spark ML classifiers with this library's default settings. Any other classifier also works."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from tabsmith.operators.blocks import count_slots, repays_blocks
from tabsmith.operators.boosting import BoostedTrees
from tabsmith.operators.concurrency import MAX_CONCURRENT
from tabsmith.operators.perceptron import fit_perceptron
from tabsmith.operators.splitting import DEFAULT_SEED


def logistic(
    l2: float = 0.005, l1: float = 0.0, multinomial: bool = False
) -> LogisticRegression:
    """Create a logistic regression classifier with elastic net regularization.

    It minimizes mean log loss + ``l2`` * sum(w^2) + ``l1`` * sum(abs(w)) over coefficients w.
    The intercept is not regularized, and the penalty applies without standardizing the features.
    """
    penalty = 2 * l2 + l1
    return LogisticRegression(
        regParam=penalty,
        elasticNetParam=l1 / penalty if penalty else 0.0,
        standardization=False,
        family="multinomial" if multinomial else "binomial",
        maxIter=500,
        tol=1e-5,
    )


def decision_tree(depth: int = 5, seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    """Create a decision tree classifier that splits on Gini impurity."""
    return DecisionTreeClassifier(maxDepth=depth, seed=seed)


def random_forest(
    trees: int = 20, depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Create a random forest that splits on Gini impurity and averages per-tree probabilities."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)


def boosted_trees(
    trees: int = 20,
    depth: int = 5,
    learning_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier that minimizes log loss."""
    return BoostedTrees(
        maxIter=trees, maxDepth=depth, stepSize=learning_rate, seed=seed
    )


def one_vs_rest(estimator: Estimator) -> OneVsRest:
    """Create an estimator that fits one copy of a binary classifier per class, in parallel."""
    return OneVsRest(classifier=estimator, parallelism=MAX_CONCURRENT)


class Perceptron(Estimator):
    """A multilayer perceptron that infers input and output layer sizes from the training set."""

    def __init__(
        self,
        hidden: Sequence[int] = (8,),
        iterations: int = 100,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__()
        self.hidden = hidden
        self.iterations = iterations
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> Model:
        n_classes = (
            dataset.schema["label"].metadata.get("ml_attr", {}).get("num_vals", 2)
        )
        layers = [count_slots(dataset), *self.hidden, n_classes]
        if repays_blocks(dataset):
            return fit_perceptron(dataset, layers, self.iterations, self.seed)
        return MultilayerPerceptronClassifier(
            layers=layers, maxIter=self.iterations, seed=self.seed
        ).fit(dataset)
