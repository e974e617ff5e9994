"""Date features measuring the time until the next birthday or other anniversary."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    datediff,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    year,
)

from tabsmith.functions import sql


def days_to_anniversary(date: Column | str, origin: Column | str) -> Column:
    """Return the days from ``date`` to the next anniversary of ``origin``, or 0 on the day itself.

    The year of ``origin`` is ignored, and 29 February maps to the 28th in non-leap years.
    """
    months = (year(date) - year(origin)) * 12
    days_this_year = datediff(add_months(origin, months), date)
    days_next_year = datediff(add_months(origin, months + 12), date)
    return when(days_this_year >= 0, days_this_year).otherwise(days_next_year)


def weeks_to_anniversary(date: Column | str, origin: Column | str) -> Column:
    """Return the number of whole weeks from ``date`` to the next anniversary of ``origin``."""
    return (days_to_anniversary(date, origin) / 7).cast("int")


def anniversary_week_flags(
    date: Column | str, origin: Column | str, max_week: int = 4
) -> Column:
    """One-hot encode the whole weeks until the anniversary, for weeks 0 to ``max_week``.

    A later anniversary or a null ``origin`` gives all zeros. Otherwise a null ``date`` gives null.
    """
    overflow_week = lit(max_week + 1)
    week = when(isnull(origin), overflow_week).when(
        isnotnull(date), least(weeks_to_anniversary(date, origin), overflow_week)
    )
    # Use a constant lookup table so the date arithmetic is evaluated once, not per flag.
    lookup = [
        [int(flag == row) for flag in range(max_week + 1)]
        for row in range(max_week + 2)
    ]
    return get(sql.array_literal(lookup, "array<array<int>>"), week)
