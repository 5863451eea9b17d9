"""Spark session settings and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from cartage.sources.storage import escape_glob

# Spark column names are case-insensitive by default, but JSON keys such as id and ID are distinct.
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}

FAST_PARSING_CONF = {
    # Skip whole-stage codegen for methods too large to JIT-compile, as with wide parsers.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Pack 128 small files into each task instead of 32, which also means fewer small output files.
    "spark.sql.files.openCostInBytes": "1MB",
}

# One core can process an input of this size in about the time it takes to repartition it.
_ONE_TASK_BYTES = 256 << 10

# Assumed when the cluster lets an executor use all the cores on its machine.
_DEFAULT_EXECUTOR_CORES = 16


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``values`` that are not already set on the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


def prepare_for_json(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value instead of failing to parse the object.

    The setting is left on the session because Spark only reads it at query execution time.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for text parsing, without overriding user settings."""
    return settings(spark, filter_unset_settings(spark, FAST_PARSING_CONF))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_task_memory(spark: SparkSession) -> int:
    """Return the heap memory available to each running task, in bytes."""
    if _is_local(spark):
        return getattr(
            spark._jvm, "java.lang.Runtime"
        ).getRuntime().maxMemory() // get_total_cores(spark)
    heap_bytes = spark.sparkContext._jsc.sc().executorMemory() << 20
    return heap_bytes // int(
        spark.conf.get("spark.executor.cores", None) or _DEFAULT_EXECUTOR_CORES
    )


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors must share.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartage-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    The table survives executor loss, truncates the lineage of an iterative job, and gives the
    optimizer accurate size statistics, so it is broadcast only when it really is small.
    """
    folder = new_scratch_path(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def materialize_with_counts(df: DataFrame, label: str, *conditions: Column) -> tuple:
    """Return the :func:`materialize` result and a row count per condition, observed on write."""
    observation = Observation()
    counts = (
        count_if(condition).alias(str(i)) for i, condition in enumerate(conditions)
    )
    table = materialize(df.observe(observation, *counts), label)
    return table, *(observation.get[str(i)] for i in range(len(conditions)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_files(df: DataFrame) -> Sequence[str]:
    """Return the sorted input file URIs of ``df``. Each stays in the JVM until accessed."""
    java = df.sparkSession._jvm.java
    files = df._jdf.inputFiles()
    # Py4J resolves Arrays.sort for an Object[] but not for a String[].
    uris = df.sparkSession.sparkContext._gateway.new_array(java.lang.Object, len(files))
    java.lang.System.arraycopy(files, 0, uris, 0, len(files))
    java.util.Arrays.sort(uris)
    return uris


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``128MB`` in bytes, or -1 if it is disabled."""
    value = spark.conf.get(key).strip()
    utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return -1 if value.startswith("-") else utils.byteStringAsBytes(value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to produce one split per core.

    Use before expensive per-row work. Large and very small inputs are returned without a shuffle.
    """
    spark = df.sparkSession
    split_bytes = get_size_setting(spark, "spark.sql.files.maxPartitionBytes")
    should_repartition = (
        _ONE_TASK_BYTES < estimated_bytes(df) < get_total_cores(spark) * split_bytes
    )
    return df.repartition(get_total_cores(spark)) if should_repartition else df
