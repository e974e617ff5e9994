"""Feature-feature and feature-label correlations, and correlation-based feature screening."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabsmith.functions import sql
from tabsmith.operators.ordering import centred_ranks
from tabsmith.operators.reshape import stack_finite_values
from tabsmith.operators.statistics import describe_columns
from tabsmith.sources.storage import create_small_dataframe

# Up to this many columns, one SQL sum per pair is faster than transferring the rows to NumPy.
MAX_SQL_COLUMNS = 10
# Round correlations to this many decimals so that floating-point noise does not affect ordering.
_DECIMALS = 9


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], method: str = "spearman"
) -> DataFrame:
    """Return ``feature_a, feature_b, corr`` for every ordered pair, using 'pearson' or 'spearman'.

    All pairs use the same rows: those in which every column is finite. The diagonal is always 1.
    Elsewhere ``corr`` is null if a column is constant or fewer than two rows remain.
    """
    matrix = correlation_array(df, columns, method)
    return create_small_dataframe(
        df.sparkSession,
        [
            (columns[a], columns[b], None if np.isnan(corr) else corr)
            for (a, b), corr in np.ndenumerate(matrix)
        ],
        "feature_a string, feature_b string, corr double",
    )


def correlation_array(df: DataFrame, columns: Sequence[str], method: str) -> np.ndarray:
    """Return ``correlation_matrix`` as a square array, e.g. for a heatmap, with NaN for null."""
    values_df = df.selectExpr(
        *(f"{sql.as_double(c)} AS _x{index}" for index, c in enumerate(columns))
    )
    complete_df = values_df.filter(sql.all_finite(values_df.columns))
    origins = [0.0] * len(columns)
    if method == "spearman":
        values_df = centred_ranks(complete_df, values_df.columns)
    elif method == "pearson":
        origins = _compute_column_means(complete_df)
    else:
        raise ValueError(f"method must be 'pearson' or 'spearman', not {method!r}")

    compute_gram = (
        _gram_matrix_sql if len(columns) <= MAX_SQL_COLUMNS else _gram_matrix_numpy
    )
    gram = compute_gram(values_df, origins)
    n, sums = gram[0, 0], gram[0, 1:]
    scatter = gram[1:, 1:] - np.outer(sums, sums) / max(n, 1)
    norms = np.sqrt(np.where(np.diag(scatter) > 0, np.diag(scatter), np.nan))
    matrix = np.clip(scatter / np.outer(norms, norms), -1, 1)
    np.fill_diagonal(matrix, 1)
    return matrix


def _compute_column_means(rows: DataFrame) -> list[float]:
    """Return each column's mean, clamped to its minimum and maximum.

    Centring on this value avoids precision loss from a large offset or outliers, regardless of row
    order, and makes a constant column exactly 0.
    """
    mean_exprs = (
        f"coalesce(greatest(min({x}), least(max({x}), avg({x}))), 0D)"
        for x in rows.columns
    )
    return rows.selectExpr(sql.array(mean_exprs)).collect()[0][0]


def _gram_matrix_sql(rows: DataFrame, origins: Sequence[float]) -> np.ndarray:
    """Compute the Gram matrix by summing outer products of (1, row - origins) for complete rows."""
    terms = [
        "1D",
        *(f"({x} - {sql.number(origin)})" for x, origin in zip(rows.columns, origins)),
    ]
    sum_exprs = (
        f"coalesce(sum({a} * {b}), 0D)"
        for a, b in combinations_with_replacement(terms, 2)
    )
    [(upper,)] = (
        rows.filter(sql.all_finite(rows.columns))
        .selectExpr(sql.array(sum_exprs))
        .collect()
    )
    return _symmetric_from_upper(upper, len(terms))


def _gram_matrix_numpy(rows: DataFrame, origins: Sequence[float]) -> np.ndarray:
    """Compute ``_gram_matrix_sql`` for wide tables by summing per-partition NumPy products."""
    size = len(origins) + 1

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = (
                np.asarray(x) - origin for x, origin in zip(batch.columns, origins)
            )
            terms = np.stack([np.ones(batch.num_rows), *centred])
            terms = terms[:, np.isfinite(terms).all(axis=0)]
            gram += terms @ terms.T
        upper = gram[np.triu_indices(size)]
        yield pa.record_batch({"cell": np.arange(len(upper)), "product": upper})

    cells_df = (
        rows.mapInArrow(compute_partition_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    return _symmetric_from_upper(
        [product for _, product in sorted(cells_df.collect())] or 0.0, size
    )


def _symmetric_from_upper(upper: Sequence[float] | float, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def correlated_features(
    matrix: DataFrame, upper: float = 0.75, lower: float = -0.75
) -> DataFrame:
    """Filter a ``correlation_matrix`` to the off-diagonal pairs at or beyond either threshold.

    Returns ``feature, other, corr, rank``, ranked per feature by absolute correlation, then name.
    """
    is_correlated = f"corr >= {sql.number(upper)} OR corr <= {sql.number(lower)}"
    order_by = f"ORDER BY round(abs(corr), {_DECIMALS}) DESC, feature_b"
    return matrix.filter(f"feature_a != feature_b AND ({is_correlated})").selectExpr(
        "feature_a AS feature",
        "feature_b AS other",
        "corr",
        f"row_number() OVER (PARTITION BY feature_a {order_by}) AS rank",
    )


def label_correlations(
    df: DataFrame, columns: Sequence[str], label: str = "label"
) -> DataFrame:
    """Return Pearson correlations with the label as ``feature, n, corr, rank``, strongest first.

    Each column uses the rows where it is finite. ``corr`` is null if the column or the label is
    constant over those rows.
    """
    labelled_df = df.filter(sql.is_finite(label)).selectExpr(
        "*", f"{sql.as_double(label)} AS _label"
    )
    has_variance = "min(_value) < max(_value) AND min(_label) < max(_label)"
    pearson = (
        "try_divide(covar_pop(_value, _label), stddev_pop(_value) * stddev_pop(_label))"
    )
    corr_expr = f"IF({has_variance}, greatest(-1D, least(1D, {pearson})), NULL)"
    stats_df = (
        stack_finite_values(labelled_df, columns, keep=["_label"])
        .groupBy("_position")
        .agg(*sql.aliased_columns(n="count(*)", corr=corr_expr))
    )
    stats = {position: (n, corr) for position, n, corr in stats_df.collect()}
    rows = [
        (column, *stats.get(position, (0, None)))
        for position, column in enumerate(columns)
    ]
    rows.sort(
        key=lambda row: (row[2] is None, -_abs_correlation(row[2] or 0.0), row[0])
    )
    return create_small_dataframe(
        df.sparkSession,
        [(*row, rank) for rank, row in enumerate(rows, 1)],
        "feature string, n bigint, corr double, rank int",
    )


def screen_features(
    df: DataFrame,
    columns: Sequence[str],
    max_missing: float = 0.5,
    max_corr: float = 0.75,
) -> DataFrame:
    """Screen columns for use as features, returning ``feature, status, partner, corr``.

    The status is 'mostly_missing', 'constant', 'redundant' or 'kept'. A column is redundant if its
    absolute Pearson correlation with an earlier kept column is at least ``max_corr``. Its
    ``partner`` is the earlier kept column it is most strongly correlated with.
    """
    results = {}
    for stats in describe_columns(df, columns):
        if stats.n_missing > max_missing * stats.n_rows:
            results[stats.name] = ("mostly_missing", None, None)
        elif not stats.varies:
            results[stats.name] = ("constant", None, None)

    candidates = [column for column in columns if column not in results]
    matrix = correlation_array(df, candidates, "pearson") if candidates else []
    selected_indices: list[int] = []
    for position, row in enumerate(matrix):
        correlated_indices = [
            index for index in selected_indices if abs(row[index]) >= max_corr
        ]
        if correlated_indices:
            strongest_index = max(
                correlated_indices, key=lambda index: _abs_correlation(row[index])
            )
            results[candidates[position]] = (
                "redundant",
                candidates[strongest_index],
                row[strongest_index],
            )
        else:
            results[candidates[position]] = ("kept", None, None)
            selected_indices.append(position)
    return create_small_dataframe(
        df.sparkSession,
        [(column, *results[column]) for column in columns],
        "feature string, status string, partner string, corr double",
    )


def _abs_correlation(corr: float) -> float:
    return round(abs(corr), _DECIMALS)
