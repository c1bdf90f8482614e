"""Deterministic sampling and bucketing based on a hash of the row key.

Unlike ``rand()`` and ``sample()``, the results are reproducible regardless of partitioning or
task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def random_order(salt: str, seed: int, *keys: str) -> Column:
    """Return a pseudo-random sort key. Different salts give independent orderings."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform_draw(salt: str, seed: int, *keys: str) -> Column:
    """Return a uniform pseudo-random value in [0, 1). Different salts give independent draws."""
    bits = F.shiftrightunsigned(random_order(salt, seed, *keys), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def hash_bucket(key: str, num_buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
