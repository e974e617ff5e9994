"""Deterministic random values derived from a seed and a row key.

``rand()`` and ``randomSplit`` depend on partitioning and row order, so a task retry or a rewritten
file changes their results. Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_bits(seed: int, salt: str, *key: Column | str) -> Column:
    """Return 64 random bits per key. Different salts give independent values for the same seed."""
    if not key:
        raise ValueError("a draw needs at least one key column")
    return xxhash64(lit(f"{seed}:{salt}"), *key)


def to_unit_interval(bits: Column) -> Column:
    """Map 64 random bits to a double in [0, 1)."""
    return shiftrightunsigned(bits, 11) * 2.0**-53


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniform random value in [0, 1) for each key."""
    return to_unit_interval(random_bits(seed, salt, *key))
