"""Standardization and min-max scaling of numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabsmith.functions import sql
from tabsmith.operators.statistics import ColumnStats, describe_columns
from tabsmith.sources.storage import create_small_dataframe

# Supported scaling methods, mapped to their output for a constant column.
_CONSTANT_COLUMN_OUTPUT = {"standard": 0.0, "minmax": 0.5}


@dataclass(frozen=True)
class Scaling:
    """A scaler fitted independently on each column's finite values. Other values become null.

    'standard' subtracts the mean and divides by the sample standard deviation. 'minmax' maps the
    fitted range to [0, 1]. A constant column becomes 0 and 0.5 respectively.
    """

    method: str
    stats: Sequence[ColumnStats]

    def __post_init__(self) -> None:
        if self.method not in _CONSTANT_COLUMN_OUTPUT:
            raise ValueError(
                f"method must be 'standard' or 'minmax', not {self.method!r}"
            )

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> "Scaling":
        """Fit the scaler on all given columns in a single scan."""
        return cls(method, describe_columns(df, columns))

    def rounded(self) -> "Scaling":
        """Return a copy with each mean and stddev rounded at the stddev's ninth significant digit.

        This removes floating-point differences caused by summation order.
        """

        def round_stats(stats: ColumnStats) -> ColumnStats:
            if not 0 < (stats.stddev or 0) < math.inf:
                return stats
            digits = 8 - math.floor(math.log10(stats.stddev))
            mean = round(stats.mean, digits)
            stddev = round(stats.stddev, digits)
            return replace(stats, mean=mean, stddev=stddev)

        return Scaling(self.method, [round_stats(stats) for stats in self.stats])

    @property
    def expressions(self) -> dict[str, str]:
        """SQL scaling expressions, keyed by column name."""
        return {stats.name: self._scaled(stats) for stats in self.stats}

    def transform(self, df: DataFrame, prefix: str = "scaled_") -> DataFrame:
        """Add the scaled columns, or overwrite the originals if ``prefix`` is empty."""
        return df.withColumns(
            {prefix + name: expr(e) for name, e in self.expressions.items()}
        )

    def as_array(self) -> Column:
        """Return the scaled values as an array, in fitted column order."""
        # The lambda makes Spark's codegen split this projection into small methods. A single method
        # would be too large for the JVM to JIT-compile and would run several times slower.
        return expr(f"transform({sql.double_array(self.expressions.values())}, x -> x)")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as ``column_name, n, mean, stddev, min, max``."""
        return create_small_dataframe(
            spark,
            [(s.name, s.n, s.mean, s.stddev, s.min, s.max) for s in self.stats],
            "column_name string, n bigint, mean double, stddev double, min double, max double",
        )

    def _scaled(self, stats: ColumnStats) -> str:
        if not stats.varies:
            scaled = sql.number(_CONSTANT_COLUMN_OUTPUT[self.method])
        else:
            is_standard = self.method == "standard"
            offset = sql.number(stats.mean if is_standard else stats.min)
            scale = sql.number(stats.stddev if is_standard else stats.max - stats.min)
            scaled = f"({sql.as_double(stats.name)} - {offset}) / {scale}"
        return f"IF({sql.is_finite(stats.name)}, {scaled}, NULL)"
