"""Deterministic pseudo-random values derived by hashing a row's key.

``rand`` and ``randn`` depend on the partitioning, so a task retried after an executor failure may
produce different values. These functions are reproducible across partitionings and retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def uniform(keys: Sequence[Column | str], salt: str, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 'a') from ('a', null).
    hash_inputs = [expr for key in keys for expr in (F.isnull(key), key)]
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *hash_inputs), 32)
    return (bits + 0.5) / 2.0**32


def normal(keys: Sequence[Column | str], seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(keys, "radius", seed)))
    return radius * F.cos(math.tau * uniform(keys, "angle", seed))


def jitter(
    keys: Sequence[Column | str], sigma: float = 0.01, seed: int = SEED
) -> Column:
    """Return a Gaussian noise multiplier with mean 1 and standard deviation ``sigma``.

    The multiplier is exactly 1 when ``sigma`` is 0.
    """
    return 1.0 + sigma * normal(keys, seed) if sigma else F.lit(1.0)


def shuffle_key(row_id: str, seed: int = SEED) -> Column:
    """Return a sort key that orders rows pseudo-randomly.

    xxhash64 is a bijection on 64-bit integers, so distinct ids never collide.
    """
    return F.xxhash64(F.lit(seed), F.col(row_id).cast("bigint"))
