"""Streaming jobs on a raw JSON Lines feed; see :mod:`cartage.operators.feeds` for its columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartage.functions import json
from cartage.functions.text import is_blank
from cartage.operators.feeds import BLANK, LOADED, validate_lines, deduplicate_feed
from cartage.operators.merging import upsert_latest, latest_per_key
from cartage.session import estimated_bytes
from cartage.sinks.versions import DoubleBufferedTable
from cartage.sources.storage import Location
from cartage.streaming.batches import read_batches, start, write_batch

# The latest record per key is chosen by send time, with ties broken by ingestion order.
RECENCY_COLUMNS = ("sent_at", "line_id")

# A table is compacted when its pending changes reach this fraction of its size, and at least
# once every _BATCHES_PER_COMPACTION batches.
COMPACTION_RATIO = 0.2
_BATCHES_PER_COMPACTION = 100
_CHANGES_DIR = "changes"

_INGEST_COUNTS_SCHEMA = "sender string, hour_start timestamp_ntz, n_lines bigint, n_bytes bigint, n_unparsable bigint"


def upload_records(
    feed: DataFrame,
    schema: StructType,
    destination: str,
    quarantine_path: str,
    checkpoint: str,
    keys: Mapping[str, str] | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each valid record to ``destination`` as JSON Lines, exactly once.

    A record has ``line_id``, ``sent_at`` and the columns of ``schema``. Blank lines are skipped
    and other invalid lines go to ``quarantine_path``. There is no watermark: every ``line_id``
    stays in state, so duplicates are dropped however late they arrive.
    """
    is_loaded = col("status") == LOADED
    deduplicated_df = deduplicate_feed(feed.select("line_id", "sent_at", "line"))
    validated_df = (
        validate_lines(deduplicated_df, schema, keys)
        .filter(col("status") != BLANK)
        .withColumn("line", when(~is_loaded, col("line")))
    )

    def upload_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid_df = batch.filter(is_loaded).drop("line", "status")
            write_batch(valid_df, "json", destination, batch_id)
            invalid_df = batch.filter(~is_loaded).select(
                "line_id", "sent_at", "status", "line"
            )
            write_batch(invalid_df, "parquet", quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return start(validated_df, checkpoint, upload_batch, trigger_interval)


def maintain_latest(
    feed: DataFrame,
    schema: StructType,
    key: str,
    table_path: str,
    checkpoint: str,
    keys: Mapping[str, str] | None = None,
    trigger_interval: str | None = None,
    rewrite_share: float = COMPACTION_RATIO,
) -> StreamingQuery:
    """Upsert the latest valid record per ``key`` into a table; read it with :func:`read_latest`.

    Each row stores its ``line_id`` and ``sent_at``, so late, duplicate or replayed data never
    overwrites a newer row, and the job needs no streaming state. Parquet cannot be updated in
    place, so small batches are written as change files next to the base table, and compacted
    into it once they reach ``rewrite_share`` of its size.
    """
    updates = (
        validate_lines(feed, schema, keys)
        .filter(col("status") == LOADED)
        .select(*schema.names, "line_id", "sent_at")
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table = DoubleBufferedTable(batch.sparkSession, table_path)
        latest_df = latest_per_key(batch, key, RECENCY_COLUMNS)
        base_df = table.read(batch.schema)
        if base_df is None:
            table.replace(latest_df)
            return
        write_batch(latest_df, "parquet", table.attachment(_CHANGES_DIR), batch_id)
        changes = _read_changes(table, base_df)
        compaction_due = batch_id % _BATCHES_PER_COMPACTION == 0
        if compaction_due or estimated_bytes(
            changes
        ) >= rewrite_share * estimated_bytes(base_df):
            table.replace(upsert_latest(base_df, changes, key, RECENCY_COLUMNS))

    return start(updates, checkpoint, upsert_batch, trigger_interval)


def _read_changes(table: DoubleBufferedTable, base_df: DataFrame) -> DataFrame:
    folder = table.attachment(_CHANGES_DIR)
    return read_batches(base_df.sparkSession, "parquet", folder, base_df.schema)


def read_latest(spark: SparkSession, table_path: str, key: str) -> DataFrame | None:
    """Return the :func:`maintain_latest` table as of its last batch, or ``None`` before any."""
    table = DoubleBufferedTable(spark, table_path)
    base_df = table.read()
    if base_df is None or not Location(spark, table.attachment(_CHANGES_DIR)).exists():
        return base_df
    return upsert_latest(base_df, _read_changes(table, base_df), key, RECENCY_COLUMNS)


def write_ingest_counts(
    feed: DataFrame,
    counts_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count lines, bytes and unparsable lines per sender and hour of ``sent_at``.

    There is no watermark, so late lines still count towards their event-time window. State is one
    row per sender and hour, and each batch writes only the rows it updated; read them with
    :func:`read_ingest_counts`.
    """
    line = col("line")
    is_unparsable = ~is_blank(line) & ~json.is_single_object(line)
    hourly_counts = (
        feed.groupBy("sender", window("sent_at", "1 hour"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length(line)).alias("n_bytes"),
            count_if(is_unparsable).alias("n_unparsable"),
        )
        .withColumn("hour_start", col("window.start"))
        .drop("window")
    )

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, "parquet", counts_path, batch_id)

    return start(
        hourly_counts, checkpoint, write_counts, trigger_interval, output_mode="update"
    )


def read_ingest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the current counts written by :func:`write_ingest_counts`.

    Counts never decrease, so the maximum is the latest value.
    """
    updates = read_batches(spark, "parquet", counts_path, _INGEST_COUNTS_SCHEMA)
    count_columns = ("n_lines", "n_bytes", "n_unparsable")
    return updates.groupBy("sender", "hour_start").agg(
        *(F.max(c).alias(c) for c in count_columns)
    )
