"""Upsert changes into a table by key instead of doing a full refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from cartage.errors import Refused
from cartage.functions.columns import temp_column_name, named
from cartage.session import materialize
from cartage.sinks.writer import WriteReport, write
from cartage.skew import salted_join
from cartage.sources.reader import read


def latest_per_key(
    changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key by ``order_by``, where nulls sort as oldest.

    Uses an aggregate rather than a window, so a hot key shuffles only one row per task.
    """
    row = struct(*map(named, changes_df.columns))
    return (
        changes_df.filter(named(key).isNotNull())
        .groupBy(named(key).alias("_key"))
        .agg(max_by(row, struct(*map(named, order_by))).alias("_latest"))
        .select("_latest.*")
    )


def upsert(
    target_df: DataFrame,
    latest_df: DataFrame,
    key: str,
    action_column: str | None = None,
) -> DataFrame:
    """Upsert ``latest_df``, which has one row per key, replacing all matching target rows.

    Rows with a null key are kept. If given, ``action_column`` is added to label each row ``kept``,
    ``updated`` or ``inserted``. ``latest_df`` is evaluated twice, so it should be cheap to read.
    """
    unchanged_df = salted_join(target_df, latest_df.select(key), [key], "left_anti")
    if action_column is None:
        return latest_df.select(*map(named, target_df.columns)).unionByName(
            unchanged_df
        )
    if action_column.lower() in map(str.lower, target_df.columns):
        raise Refused("column_clash", f"the table has a column named {action_column}")
    matched_column = temp_column_name("is_known")
    target_keys = target_df.select(key).distinct().withColumn(matched_column, lit(True))
    action = (
        when(col(matched_column), "updated").otherwise("inserted").alias(action_column)
    )
    upserted_df = latest_df.join(target_keys, key, "left").select(
        *map(named, target_df.columns), action
    )
    return upserted_df.unionByName(unchanged_df.withColumn(action_column, lit("kept")))


def merge_into(
    path: str,
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    file_format: str = "parquet",
    action_column: str | None = None,
) -> WriteReport:
    """Upsert the latest change per key into the table at ``path`` and overwrite it.

    See :func:`upsert` for ``action_column``. If that column is in the table but not in
    ``changes_df``, it is treated as left over from an earlier merge and recomputed. The write is
    always staged because it overwrites its own input.
    """
    target_df = read(changes_df.sparkSession, file_format, path)
    if action_column is not None and action_column not in changes_df.columns:
        target_df = target_df.drop(action_column)
    latest_df = latest_per_key(changes_df, key, order_by).select(
        *map(named, target_df.columns)
    )
    merged_df = upsert(target_df, materialize(latest_df, "changes"), key, action_column)
    return write(merged_df, file_format, path, staged=True)


def upsert_latest(
    target_df: DataFrame, changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into a table with unique keys, keeping the latest row per key.

    Only target rows whose key appears in the changes are compared. If the changes are small
    enough to broadcast, the rest of ``target_df`` passes through without a shuffle.
    """
    changed_keys = changes_df.select(key).distinct()
    candidates_df = target_df.join(changed_keys, key, "left_semi").unionByName(
        changes_df
    )
    unchanged_df = target_df.join(changed_keys, key, "left_anti")
    return (
        latest_per_key(candidates_df, key, order_by)
        .unionByName(unchanged_df)
        .select(*target_df.columns)
    )
