"""Histograms and Gaussian kernel density estimates (KDE) for distribution plots."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from tabsmith.functions import sql
from tabsmith.operators.profile import summary_frame
from tabsmith.operators.resampling import Subsamples, mean_confidence_interval
from tabsmith.operators.reshape import (
    literal_by_position,
    stack_finite_values,
    column_name_at,
)
from tabsmith.operators.statistics import QUARTILES, ColumnStats, describe_columns


@dataclass(frozen=True)
class DistributionProfile:
    """A column's one-row ``summary``, and the ``layers`` of its distribution plot."""

    summary: DataFrame
    layers: DataFrame


@dataclass(frozen=True)
class _Series:
    """Kernel series expansion parameters. ``cell`` width and cutoff ``reach`` are in bandwidths."""

    cell: float
    reach: float
    terms: int

    @classmethod
    def within(cls, tolerance: float) -> "_Series":
        """Return a series with per-value error at most ``tolerance`` times the kernel's peak."""
        if tolerance == 0:
            # The kernel underflows before 39 bandwidths. In that range, the first omitted term is
            # below 0.61^15 / 15! = 5e-16 of the sum, which is the rounding error of a double.
            return cls(cell=1 / 32, reach=39, terms=15)
        radius = 1 / 4

        def truncation_error(n_terms: int) -> float:
            worst_distance = (radius + math.sqrt(radius**2 + 4 * n_terms)) / 2
            kernel = math.exp(-((worst_distance - radius) ** 2) / 2)
            return (
                kernel * (worst_distance * radius) ** n_terms / math.factorial(n_terms)
            )

        n_terms = next(n for n in count(1) if truncation_error(n) <= tolerance)
        return cls(2 * radius, math.sqrt(-2 * math.log(tolerance)) + radius, n_terms)


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms normalized to unit area.

    Returns ``column_name, by, bin, lower, upper, n, density``. A column's bins span its finite
    minimum to maximum, or 0.5 on each side of a constant value, and are shared by all groups.
    Empty bins are included, and the last bin includes its upper edge.
    """
    return _histogram(df, describe_columns(df, columns), bins, by)


def _histogram(
    df: DataFrame, stats: Sequence[ColumnStats], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    if bins < 1:
        raise ValueError("bins must be positive")
    stats = [s for s in stats if s.n]
    bounds = {
        s.name: (s.min, s.max) if s.varies else (s.min - 0.5, s.max + 0.5)
        for s in stats
    }
    low = literal_by_position(low for low, _ in bounds.values())
    span = literal_by_position(high - low for low, high in bounds.values())
    bin_width = f"({span} / {bins})"
    bin_index = (
        f"int(least({bins - 1}, floor(try_divide({bins} * (_value - {low}), {span}))))"
    )
    group_keys = ["_position", *sql.names(by)]
    return (
        stack_finite_values(df, list(bounds), keep=by)
        .groupBy(*group_keys, *sql.aliased_columns(bin=bin_index))
        .agg(*sql.aliased_columns(n="count(*)"))
        .groupBy(*group_keys)
        .agg(
            *sql.aliased_columns(
                _total="sum(n)",
                _counts="map_from_entries(collect_list(struct(bin, n)))",
            )
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .select(
            column_name_at(list(bounds)).alias("column_name"),
            *sql.names(by),
            "bin",
            *sql.aliased_columns(
                lower=f"{low} + bin * {bin_width}",
                upper=f"{low} + (bin + 1) * {bin_width}",
                n="coalesce(_counts[bin], 0)",
                density=f"try_divide(coalesce(_counts[bin], 0), _total * {bin_width})",
            ),
        )
    )


def kernel_density(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = 200,
    bandwidth: float | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Compute Gaussian KDEs of all finite values as ``column_name, point, bandwidth, x, density``.

    The bandwidth h defaults to Scott's rule, in which case constant columns are skipped. The grid
    points are evenly spaced from min - 3h to max + 3h. Densities are exact to double precision by
    default; a positive ``tolerance`` is cheaper and accurate to within ``tolerance / h``.

    This avoids a cross join of values and grid points. Following Greengard and Strain's fast Gauss
    transform, each narrow cell of values is aggregated to a few moments before the shuffle, and the
    cell's kernel sum at any point is a short series in those moments.
    """
    return _kernel_density(
        df, describe_columns(df, columns), n_points, bandwidth, tolerance
    )


def _kernel_density(
    df: DataFrame,
    stats: Sequence[ColumnStats],
    n_points: int,
    bandwidth: float | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    if (
        n_points < 2
        or not 0 <= tolerance < 1
        or (bandwidth is not None and bandwidth <= 0)
    ):
        raise ValueError("expected points >= 2, 0 <= tolerance < 1 and bandwidth > 0")
    stats = [s for s in stats if s.varies or (bandwidth and s.n)]
    bandwidths = [bandwidth or s.stddev * s.n**-0.2 for s in stats]
    grid_bounds = [(s.min - 3 * h, s.max + 3 * h) for s, h in zip(stats, bandwidths)]
    h = literal_by_position(bandwidths)
    start = literal_by_position(start for start, _ in grid_bounds)
    step = literal_by_position(
        (end - start) / (n_points - 1) for start, end in grid_bounds
    )
    x = f"({start} + point * {step})"

    series = _Series.within(tolerance)
    cell_width = sql.number(series.cell)
    cutoff = sql.number(series.reach)
    # With a value d and a point z bandwidths from a cell's centre, the kernel is
    # exp(-z^2 / 2) * exp(-d^2 / 2) * exp(z * d), and the last factor is expanded in powers of d.
    moments = {
        f"m{power}": f"sum(weight{' * d' * power})" for power in range(series.terms)
    }
    polynomial = reduce(
        lambda acc, power: f"m{power} + z / {power + 1} * ({acc})",
        reversed(range(series.terms - 1)),
        f"m{series.terms - 1}",
    )
    kernel_sums_df = (
        stack_finite_values(df, [s.name for s in stats])
        .selectExpr("_position", f"(_value - {start}) / {h} AS scaled")
        .selectExpr(
            "*", f"(floor(scaled / {cell_width}) + 0.5D) * {cell_width} AS centre"
        )
        .selectExpr("*", "scaled - centre AS d", "exp(-0.5D * d * d) AS weight")
        .groupBy("_position", "centre")
        .agg(*sql.aliased_columns(**moments))
        .selectExpr(
            "*",
            f"explode(sequence(int(greatest(0, floor((centre - {cutoff}) * {h} / {step}))),"
            f" int(least({n_points - 1}, ceil((centre + {cutoff}) * {h} / {step}))))) AS point",
        )
        .selectExpr("*", f"({x} - {start}) / {h} - centre AS z")
        .selectExpr(
            "_position", "point", f"exp(-0.5D * z * z) * ({polynomial}) AS kernels"
        )
    )
    grid_df = df.sparkSession.range(0, len(stats) * n_points, 1, 1).selectExpr(
        f"int(id div {n_points}) AS _position",
        f"int(id % {n_points}) AS point",
        "0D AS kernels",
    )
    normalizer = literal_by_position(
        s.n * h * math.sqrt(2 * math.pi) for s, h in zip(stats, bandwidths)
    )
    return (
        kernel_sums_df.unionByName(grid_df)
        .groupBy("_position", "point")
        .agg(*sql.aliased_columns(kernels="greatest(sum(kernels), 0D)"))
        .select(
            column_name_at([s.name for s in stats]).alias("column_name"),
            "point",
            *sql.aliased_columns(bandwidth=h, x=x, density=f"kernels / {normalizer}"),
        )
    )


def distribution_profile(
    df: DataFrame,
    column: str,
    bins: int = 10,
    n_points: int = 200,
    x_min: float = -math.inf,
    x_max: float = math.inf,
    subsamples: Subsamples | None = None,
    confidence: float = 0.95,
    rel_error: float = 0.01,
) -> DistributionProfile:
    """Compute a column's summary statistics and the layers of its distribution plot.

    The layers are ``layer, position, x, y`` for 'histogram' and 'kde'. If ``subsamples`` is given,
    they include the 'ci_lower', 'ci_mean' and 'ci_upper' markers from
    ``resampling.mean_confidence_interval``. Layers are filtered to the observed range and to
    ``x_min`` and ``x_max``, which does not affect the computed values.
    """
    [stats] = describe_columns(df, [column], QUARTILES, rel_error)
    layers = [
        _histogram(df, [stats], bins).selectExpr(
            "'histogram' AS layer",
            "bin AS position",
            "(lower + upper) / 2 AS x",
            "density AS y",
        ),
        _kernel_density(df, [stats], n_points).selectExpr(
            "'kde'", "point", "x", "density"
        ),
    ]
    if subsamples:
        markers = "stack(3, 'ci_lower', lower, 'ci_mean', mean, 'ci_upper', upper) AS (layer, x)"
        interval_df = mean_confidence_interval(
            df, column, subsamples, confidence
        ).selectExpr(markers)
        layers.append(interval_df.selectExpr("layer", "0", "x", "double(NULL)"))
    low, high = (
        (max(x_min, stats.min), min(x_max, stats.max)) if stats.varies else (None, None)
    )
    in_range = f"x >= {sql.number(low)} AND x <= {sql.number(high)}"
    return DistributionProfile(
        summary_frame(df.sparkSession, [stats]),
        reduce(DataFrame.union, layers).filter(in_range),
    )
