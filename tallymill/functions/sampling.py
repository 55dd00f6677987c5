"""Deterministic hash-based sampling.

Each row's random value is a hash of its key, so it is independent of row order, partitioning and
task retries. `rand` and `randomSplit` provide none of these guarantees.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64


def uniform(key: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def in_sample(key: Column | str, fraction: float, seed: int) -> Column:
    """Return true for a uniformly sampled `fraction` of all keys."""
    return uniform(key, seed) < fraction


def assign_split(key: Column | str, train_fraction: float, seed: int) -> Column:
    """Return 'train' for keys selected by `in_sample` and 'test' for all others."""
    return when(in_sample(key, train_fraction, seed), "train").otherwise("test")


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Hash keys evenly into buckets numbered 0 to `num_buckets` - 1."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
