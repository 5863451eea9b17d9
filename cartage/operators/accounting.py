"""Record counts for a read path, used to reconcile data before and after a transfer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    length,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cartage.formats import CORRUPT_RECORD, JSON
from cartage.functions import json, paths
from cartage.functions.columns import named, quoted, with_cached_column
from cartage.roles import DETAIL
from cartage.sources.json_files import read_json
from cartage.sources.json_records import NOT_AN_OBJECT
from cartage.sources.json_units import LAYOUT, read_json_units
from cartage.sources.listing import list_files
from cartage.sources.ranges import FILE_PATH
from cartage.sources.reader import read
from cartage.sources.selection import select_files


def audit_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ``layout``, record count and corrupt unit count of each JSON file in a folder.

    ``layout`` is ``lines``, ``document``, or ``empty`` for a blank file. Blank files produce no
    rows in a scan, so they are taken from the folder listing.
    """
    units = read_json_units(select_files(spark, JSON, folder), multiline=None)
    parsed = json.with_parsed_json(units.texts, "parsed", col("value"))
    sizes = with_cached_column(parsed, "size", array_size(json.records(col("parsed"))))
    sizes = sizes.select(
        col(FILE_PATH).alias("path"), col(LAYOUT).alias("layout"), "size"
    )
    if units.index is not None:
        size = when(col("fault").isNull(), 1)
        parts = units.index.long_parts()
        sizes = sizes.union(parts.select(col("file")[FILE_PATH], "layout", size))
    file_counts = sizes.groupBy("path", "layout").agg(
        F.sum("size").alias("n_records"),
        count_if(col("size").isNull()).alias("n_corrupt"),
    )
    path = col("path")
    is_selected = path.endswith(JSON.extension) & ~paths.has_hidden_name(path)
    return (
        list_files(spark, folder, levels=1)
        .filter(is_selected)
        .select("path")
        .join(file_counts, "path", "left")
        .fillna({"layout": "empty", "n_records": 0, "n_corrupt": 0})
    )


def audit_json_partitions(
    spark: SparkSession, folder: str, name_filter: str, partition_key: str, id_key: str
) -> DataFrame:
    """Count non-blank lines, objects and distinct ids per JSON Lines partition.

    Partitions are ``partition_key=value`` subfolders. ``name_filter`` selects the files, which
    may be compressed. Only string ids are counted.
    """
    files = select_files(spark, JSON, folder, name_filter)
    if not files.has_subfolders(partition_key):
        counts_ddl = "n_lines long, n_objects long, n_ids long"
        return spark.createDataFrame(
            [], f"{quoted(partition_key)} string, {counts_ddl}"
        )
    id_field = StructField(id_key, StringType())
    rows = read_json(
        files, False, StructType([id_field]), False, lossless=False, infer=False
    )
    is_object = col(CORRUPT_RECORD).isNull() | ~col(DETAIL)["reason"].eqNullSafe(
        NOT_AN_OBJECT
    )
    return (
        rows.select(
            partition_key, is_object.alias("is_object"), named(id_key).alias("id")
        )
        .groupBy(partition_key)
        .agg(
            count("*").alias("n_lines"),
            count_if("is_object").alias("n_objects"),
            count_distinct("id").alias("n_ids"),
        )
    )


def audit_text_files(spark: SparkSession, file_format: str, path: str) -> DataFrame:
    """Count lines and characters per non-empty file in a ``text`` or ``custom`` read path."""
    lines = read(spark, file_format, path, path_column="path")
    return lines.groupBy("path").agg(
        count("*").alias("n_lines"), F.sum(length(lines.columns[0])).alias("n_chars")
    )
