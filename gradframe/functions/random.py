"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand()``, these values don't depend on a row's position in its partition, so they are
stable across task retries, repartitioning and the addition of other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import ColumnOrName


def random_bits(seed: int, salt: str, *key: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def uniform(seed: int, salt: str, *key: ColumnOrName) -> Column:
    """Return a uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *key), 11) / float(1 << 53)
