"""Estimate the sampling variability of a mean from seeded subsamples drawn in a single scan.

Subsample membership is determined by hashing the row's key and the replicate index. Results are
therefore reproducible regardless of row order, and rows with the same key are sampled together.
Tasks shuffle only a count and a sum per group and subsample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tabsmith.functions import sql
from tabsmith.functions.draws import random_bits, to_unit_interval
from tabsmith.operators.splitting import DEFAULT_SEED

# Sentinel index for an extra replicate that includes every row.
_FULL_SAMPLE_REPLICATE = -1


@dataclass(frozen=True)
class Subsamples:
    """Settings for ``replicates`` samples without replacement, each of about ``fraction`` of the keys."""

    key: Sequence[str]
    fraction: float = 0.1
    replicates: int = 50
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.replicates < 1:
            raise ValueError(
                "fraction must lie in (0, 1] and replicates must be positive"
            )


def resample_means(
    df: DataFrame, column: str, subsamples: Subsamples, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, replicate, n, mean`` for each group and subsample with a finite value."""
    return _subsample_means(df, column, subsamples, by, first=0)


def mean_confidence_interval(
    df: DataFrame,
    column: str,
    subsamples: Subsamples,
    confidence: float = 0.95,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a percentile interval of the subsample means for each group with a finite value.

    Returns ``by``, the exact ``n`` and ``group_mean``, the number of non-empty ``replicates``, and
    the ``lower`` bound, ``mean`` and ``upper`` bound of their means. The interval describes a mean
    of ``fraction * n`` values. It is not rescaled, so at a fraction of 0.1 it is about three times
    as wide as a confidence interval for the full-sample mean.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie strictly between 0 and 1")
    tail_probability = (1 - confidence) / 2
    full_sample_filter = f"FILTER (WHERE replicate = {_FULL_SAMPLE_REPLICATE})"
    subsample_filter = f"FILTER (WHERE replicate != {_FULL_SAMPLE_REPLICATE})"
    return (
        _subsample_means(df, column, subsamples, by, first=_FULL_SAMPLE_REPLICATE)
        .groupBy(*sql.names(by))
        .agg(
            *sql.aliased_columns(
                n=f"coalesce(max(n) {full_sample_filter}, 0)",
                group_mean=f"max(mean) {full_sample_filter}",
                replicates=f"int(count(*) {subsample_filter})",
                lower=f"percentile(mean, {sql.number(tail_probability)}) {subsample_filter}",
                mean=f"avg(mean) {subsample_filter}",
                upper=f"percentile(mean, {sql.number(1 - tail_probability)}) {subsample_filter}",
            )
        )
    )


def _subsample_means(
    df: DataFrame, column: str, subsamples: Subsamples, by: Sequence[str], first: int
) -> DataFrame:
    key_hash = random_bits(subsamples.seed, "subsample", *sql.names(subsamples.key))
    is_sampled = to_unit_interval(xxhash64("_bits", "replicate")) < subsamples.fraction
    return (
        df.filter(sql.is_finite(column))
        .select(
            *sql.names(by),
            *sql.aliased_columns(_value=sql.as_double(column)),
            key_hash.alias("_bits"),
        )
        .selectExpr(
            "*", f"explode(sequence({first}, {subsamples.replicates - 1})) AS replicate"
        )
        .filter(is_sampled | expr(f"replicate = {_FULL_SAMPLE_REPLICATE}"))
        .groupBy(*sql.names(by), "replicate")
        .agg(*sql.aliased_columns(n="count(*)", mean="avg(_value)"))
    )
