"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Lookup tables usually come from an aggregation, so this module salts hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartage.session import estimated_bytes, get_size_setting

# Number of most frequent keys to salt. Any other key accounts for under 1% of the rows.
HOT_KEYS = 100

_SALT = "_salt"


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run ``left.join(right, on, how)`` with hot keys salted, for inner, left, semi or anti joins.

    Rows with a hot key are distributed across all shuffle partitions, and matching rows from the
    other side are replicated for each salt. An inner join distributes the side with more rows for
    that key; other joins always distribute ``left``. If ``right`` is small enough to broadcast,
    there is no shuffle and salting is skipped.
    """
    spark, on = left.sparkSession, list(on)
    if estimated_bytes(right) <= get_size_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return left.join(right, on, how)

    key_hash = xxhash64(*on)
    keys_df = left.select(key_hash.alias("_hot_key"), lit(True).alias("_in_left"))
    if how == "inner":
        keys_df = keys_df.union(right.select(key_hash, lit(False)))
    hot_keys_df = (
        keys_df.groupBy("_hot_key")
        .agg(count("*").alias("rows"), count_if("_in_left").alias("left_rows"))
        .filter(col("rows") > 1)
        .orderBy(desc("rows"), "_hot_key")
        .limit(HOT_KEYS)
        .select("_hot_key", (2 * col("left_rows") >= col("rows")).alias("_deal_left"))
    )
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, should_distribute: Column) -> DataFrame:
        # The partition ID separates identical rows. Unlike a random salt, it is stable on retry.
        row_salt = pmod(xxhash64(spark_partition_id(), *df.columns), lit(n_salts)).cast(
            "int"
        )
        salts = (
            when(should_distribute, array("_dealt"))
            .when(~should_distribute, sequence(lit(0), lit(n_salts - 1)))
            .otherwise(array(lit(0)))
        )
        return (
            df.withColumn("_dealt", row_salt)
            .join(broadcast(hot_keys_df), key_hash == col("_hot_key"), "left")
            .select(*df.columns, explode(salts).alias(_SALT))
        )

    distribute_left = col("_deal_left")
    return (
        add_salt(left, distribute_left)
        .join(add_salt(right, ~distribute_left), [*on, _SALT], how)
        .drop(_SALT)
    )
