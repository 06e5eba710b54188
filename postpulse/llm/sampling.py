"""Seeded sampling based on hashes of row values, deterministic across reruns and task retries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_bits(n_bits: int, seed: int, *key: str | Column) -> Column:
    """Hash ``key`` to a pseudorandom integer in ``[0, 2 ** n_bits)``."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 64 - n_bits)


def uniform(seed: int, *key: str | Column) -> Column:
    """Hash ``key`` to a uniform pseudorandom value in ``[0, 1)``."""
    return random_bits(53, seed, *key) / 2.0**53


def bounded_sample(df: DataFrame, size: int, seed: int, *key: str) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hashes, or all rows if there are fewer.

    A prefilter keeps slightly more than ``size`` rows in total, so the input to the final top-k
    merge doesn't grow with the number of partitions.
    """
    random_value = uniform(seed, *key)
    fraction = (size + 5 * math.sqrt(size) + 10) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(size)
