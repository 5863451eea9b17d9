"""Decode a stream of pipe-delimited lines into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartage.formats import CORRUPT_RECORD
from cartage.sources.records import BAD_VALUE, PARSE_ERROR, WRONG_WIDTH, decode_lines
from cartage.streaming.batches import read_batches, start, write_batch

_COUNT_COLUMNS = ("n_loaded", "n_wrong_width", "n_bad_value")
_LOAD_STATS_SCHEMA = ", ".join(
    ["file_name string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)


def decode_into_table(
    lines: DataFrame,
    schema: StructType,
    table_path: str,
    quarantine_path: str,
    stats_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the lines that match ``schema`` to a Parquet table and quarantine the rest.

    ``lines`` has the columns ``file_name`` and ``line``. Each batch also writes its counts per
    source file to ``stats_path``, for :func:`read_load_stats` to aggregate. The job is stateless,
    so it can run indefinitely.
    """
    parse_error = col(PARSE_ERROR)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid_df = batch.filter(parse_error.isNull()).drop(
                PARSE_ERROR, CORRUPT_RECORD
            )
            invalid_df = batch.filter(parse_error.isNotNull()).drop(*schema.names)
            counts = batch.groupBy("file_name").agg(
                count_if(parse_error.isNull()),
                count_if(parse_error == WRONG_WIDTH),
                count_if(parse_error == BAD_VALUE),
            )
            rejected = invalid_df.withColumnsRenamed(
                {CORRUPT_RECORD: "line", PARSE_ERROR: "fault"}
            )
            write_batch(valid_df, "parquet", table_path, batch_id)
            write_batch(rejected, "parquet", quarantine_path, batch_id)
            write_batch(
                counts.toDF("file_name", *_COUNT_COLUMNS),
                "parquet",
                stats_path,
                batch_id,
            )
        finally:
            batch.unpersist()

    return start(
        decode_lines(lines, "line", schema), checkpoint, load_batch, trigger_interval
    )


def read_load_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """Return per-file counts of lines that loaded, had the wrong field count, or a bad value."""
    per_batch = read_batches(spark, "parquet", stats_path, _LOAD_STATS_SCHEMA)
    return per_batch.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
