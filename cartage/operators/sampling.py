"""Deterministically sample a dataset for a trial run before the full transfer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from cartage.functions.columns import named

_HASH_BITS = 53


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample rows by ``key``, keeping each key value with probability ``fraction``.

    Sampling uses a hash of the key and seed. Unlike ``DataFrame.sample``, the result does not
    depend on row order or partitioning, and a larger fraction returns a superset.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), named(key)), 64 - _HASH_BITS
    )
    return df.filter(key_hash < int(fraction * 2**_HASH_BITS))
