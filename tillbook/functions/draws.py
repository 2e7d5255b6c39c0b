"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike `rand(seed)`, they do not depend on row order or partitioning, so task retries and reruns
produce the same values.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform sample in [0, 1). Different salts give independent samples."""
    key_hash = F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)


def to_integer(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample to an integer from `low` to `high`, inclusive."""
    return F.floor(sample * (high - low + 1)) + low


def choice(sample: Column, options: Sequence[Column | str]) -> Column:
    """Map a uniform sample to one of `options`, which are columns or string literals."""
    return F.array(*map(F.lit, options))[to_integer(sample, 0, len(options) - 1)]


def weighted_choice(sample: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform sample to a key of `weights`, with probability proportional to its weight."""
    scaled_sample = sample * sum(weights.values())
    upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
    return F.coalesce(
        *(F.when(scaled_sample <= bound, option) for option, bound in upper_bounds)
    )
