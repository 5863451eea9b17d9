"""Shared helpers for streaming jobs: file sources and idempotent micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cartage.formats import find_format
from cartage.functions.columns import as_struct
from cartage.session import get_total_cores, settings, filter_unset_settings
from cartage.sinks.writer import write
from cartage.sources.reader import read
from cartage.sources.storage import Location, escape_glob

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, accepts files over a week old."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def read_deliveries(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving anywhere under ``folder``, using the given schema."""
    return (
        file_stream(spark, files_per_batch).schema(schema).parquet(escape_glob(folder))
    )


def start(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` per micro-batch. A restart may replay the last batch.

    Unless the session overrides these settings, state uses one partition per core and is stored
    in RocksDB, because these jobs accept arbitrarily late data and so never evict state.
    """
    spark = stream.sparkSession
    state_conf = {
        "spark.sql.shuffle.partitions": str(get_total_cores(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with settings(spark, filter_unset_settings(spark, state_conf)):
        return writer.trigger(**trigger).foreachBatch(on_batch).start()


def write_batch(
    df: DataFrame, file_format: str, folder: str, batch_id: int | str
) -> None:
    """Write a batch to its own partition folder, so that a replay overwrites the first attempt."""
    write(df, file_format, f"{folder.rstrip('/')}/batch={batch_id}")


def read_batches(
    spark: SparkSession, file_format: str, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all :func:`write_batch` output under ``folder``; empty if nothing was written yet."""
    if not Location(spark, folder).exists():
        return spark.createDataFrame([], schema)
    name_filter = f"*{find_format(file_format).extension}"
    df = read(
        spark, file_format, folder, schema=schema, name_filter=name_filter, trusted=True
    )
    return df.select(as_struct(schema).names)
