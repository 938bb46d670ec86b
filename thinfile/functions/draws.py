"""Deterministic pseudo-random values derived by hashing a row's key.

``rand(seed)`` depends on partitioning, so a task retry or a larger cluster would relabel borrowers. These values
depend only on the seed, the key and a salt, which keeps draws for different purposes independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from thinfile.functions.numeric import column

SEED = 42


def random_bits(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit hash of the key, salt and seed."""
    return xxhash64(key, lit(f"{seed}:{salt}"))


def uniform(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Sample from the uniform distribution on [0, 1)."""
    return shiftrightunsigned(random_bits(key, salt, seed), 11) / float(2**53)


def normal(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(1.0 - uniform(key, f"{salt}:radius", seed)))
    return radius * cos(math.tau * uniform(key, f"{salt}:angle", seed))


def bernoulli(
    probability: Column | str, key: Column | str, salt: str, seed: int = SEED
) -> Column:
    """Return 1 with the given probability, else 0; null if it is null. Increasing it never flips a 1 to a 0."""
    return (uniform(key, salt, seed) < column(probability)).cast("int")
