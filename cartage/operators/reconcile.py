"""Reconcile a copied dataset against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from cartage.formats import MICROSECOND_TIMESTAMP_OPTIONS
from cartage.functions.columns import named


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row of ``n_rows`` and ``checksum``, identical for equal multisets of rows.

    The checksum is a sum of row hashes, so it is independent of row order and file layout, and
    each task shuffles one row. Compare fingerprints first, and call :func:`differences` only on
    a mismatch.
    """
    row_hash = xxhash64(to_json(struct("*"), MICROSECOND_TIMESTAMP_OPTIONS))
    hash_sum = coalesce(F.sum(col("hash").cast("decimal(38, 0)")), lit(0))
    return df.select(row_hash.alias("hash")).agg(
        count("*").alias("n_rows"), hash_sum.cast("string").alias("checksum")
    )


def differences(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two DataFrames.

    The inputs are compared as multisets, so no key is needed and nulls compare equal. The counts
    are in ``n_source`` and ``n_copy``; an exact copy gives an empty result. This takes one
    shuffle, with duplicate rows pre-aggregated within each task.
    """
    columns = [named(name) for name in source_df.columns]
    in_source = col("_in_source")
    return (
        source_df.withColumn("_in_source", lit(True))
        .unionByName(copy_df.withColumn("_in_source", lit(False)))
        .groupBy(*columns)
        .agg(
            count_if(in_source).alias("n_source"), count_if(~in_source).alias("n_copy")
        )
        .filter(col("n_source") != col("n_copy"))
    )
