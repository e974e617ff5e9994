"""NumPy reference implementations for validating jobs that cannot be expressed in SQL."""

import math

import numpy as np
import pandas as pd


def filter_complete_rows(df, predictors) -> pd.DataFrame:
    numeric_df = df[[*predictors.numerical, *predictors.binary]].astype(float)
    has_category = df[list(predictors.categorical)].notna()
    return df[np.isfinite(numeric_df).all(axis=1) & has_category.all(axis=1)]


def filter_usable_rows(df, predictors) -> pd.DataFrame:
    return filter_complete_rows(df[df.label.isin([0, 1])], predictors)


def split_by_date(payments) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        payments[payments.datestamp < "2024-08-01"],
        payments[payments.datestamp >= "2024-08-01"],
    )


def encode(df, train_df, predictors) -> pd.DataFrame:
    """Encode ``df`` as one column per feature, using the statistics and levels of ``train_df``."""
    features = {}
    for name in predictors.numerical:
        stddev = train_df[name].std() if train_df[name].nunique() > 1 else math.inf
        features[name] = (df[name] - train_df[name].mean()) / stddev
    features |= {name: df[name] for name in predictors.binary}
    for name in predictors.categorical:
        counts = train_df[name].value_counts()
        for level in sorted(counts.index, key=lambda level: (-counts[level], level))[
            :-1
        ]:
            features[f"{name}={level}"] = df[name] == level
    return pd.DataFrame(features).astype(float)


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def fit_logistic(features, labels, l2=0.005) -> np.ndarray:
    """Fit logistic regression by Newton's method and return the coefficients, intercept last."""
    x = add_intercept(features)
    y = np.asarray(labels, dtype=float)
    ridge = np.diag([2 * l2] * (x.shape[1] - 1) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ weights)
        hessian = (x.T * p * (1 - p)) @ x / len(x) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + ridge @ weights)
    return weights


def fit_logistic_scorer(train_df, predictors, labels=None):
    """Fit logistic regression and return a function that predicts probabilities for raw rows."""
    labels = train_df.label if labels is None else labels
    weights = fit_logistic(encode(train_df, train_df, predictors), labels)
    return lambda df: sigmoid(add_intercept(encode(df, train_df, predictors)) @ weights)


def fit_multinomial(features, labels, l2=0.005) -> np.ndarray:
    """Fit softmax regression by gradient descent and return one row of coefficients per class."""
    x = add_intercept(features)
    y = pd.get_dummies(labels).to_numpy(float)
    penalty_mask = np.array([1] * (x.shape[1] - 1) + [0])[:, None]
    weights = np.zeros((x.shape[1], y.shape[1]))
    for _ in range(5000):
        exp_margins = np.exp(x @ weights)
        errors = exp_margins / exp_margins.sum(axis=1, keepdims=True) - y
        weights -= x.T @ errors / len(x) + 2 * l2 * penalty_mask * weights
    return weights[:-1].T


def fit_lasso(features, labels, l1) -> np.ndarray:
    """Fit L1-regularized logistic regression coefficients by proximal gradient descent."""
    x = add_intercept(features)
    y = np.asarray(labels, dtype=float)
    step_size = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    shrinkage = np.array([l1] * (x.shape[1] - 1) + [0]) * step_size
    weights = np.zeros(x.shape[1])
    for _ in range(20_000):
        updated_weights = weights - step_size * x.T @ (sigmoid(x @ weights) - y) / len(
            x
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - shrinkage, 0
        )
    return weights[:-1]


def lasso_objective(coefficients, features, labels, l1) -> float:
    """Return the L1-regularized log loss of the coefficients, using their optimal intercept."""
    margins = np.asarray(features) @ coefficients
    y = np.asarray(labels, dtype=float)
    for _ in range(50):
        p = sigmoid(margins)
        margins = margins - (p - y).sum() / (p * (1 - p)).sum()
    return (
        np.mean(np.logaddexp(0, margins) - y * margins)
        + l1 * np.abs(coefficients).sum()
    )


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.asarray(features, dtype=float), np.ones(len(features))])


def compute_auc_metrics(labels, scores) -> dict[str, float]:
    class_indicators = pd.DataFrame(
        {"pos": np.asarray(labels), "neg": 1 - np.asarray(labels)}
    )
    cumulative_counts = class_indicators.groupby(-np.asarray(scores)).sum().cumsum()
    tp = cumulative_counts.pos.to_numpy()
    fp = cumulative_counts.neg.to_numpy()
    recall = np.r_[0, tp / tp[-1]]
    precision = tp / (tp + fp)
    return {
        "roc_auc": np.trapezoid(recall, np.r_[0, fp / fp[-1]]),
        "pr_auc": np.trapezoid(np.r_[precision[0], precision], recall),
    }


def compute_classification_metrics(labels, predictions) -> dict[str, float]:
    labels = np.asarray(labels) == 1
    predictions = np.asarray(predictions) == 1
    true_positives = (labels & predictions).sum()
    return {
        "precision": true_positives / max(predictions.sum(), 1),
        "recall": true_positives / max(labels.sum(), 1),
        "f1": 2 * true_positives / max(labels.sum() + predictions.sum(), 1),
        "accuracy": (labels == predictions).mean(),
    }


def kernel_density(values, points, bandwidth) -> np.ndarray:
    distances = (np.asarray(points)[:, None] - values) / bandwidth
    return np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )


def trim_until_stable(values, k=1.5) -> tuple[list[tuple], np.ndarray]:
    values, history = np.sort(values), []
    while n := len(values):
        q1 = values[math.ceil(n / 4) - 1]
        q3 = values[math.ceil(3 * n / 4) - 1]
        low, high = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        n_low = int((values < low).sum())
        n_high = int((values > high).sum())
        history.append(
            (len(history) + 1, n, *map(float, (q1, q3, low, high)), n_low, n_high)
        )
        if n_low + n_high == 0:
            break
        values = values[n_low : n - n_high]
    return history, values
