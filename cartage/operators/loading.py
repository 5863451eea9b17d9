"""Load raw records into typed tables and quarantine invalid records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import StructType

from cartage.formats import CORRUPT_RECORD
from cartage.functions.columns import named, union_all
from cartage.functions.csv import Dialect
from cartage.operators.feeds import LOADED, validate_lines, deduplicate_feed
from cartage.operators.transfer import transfer
from cartage.session import materialize, parsing_settings
from cartage.sinks.writer import WriteReport, write
from cartage.sources.reader import read


def load_json_feed(
    feed: DataFrame,
    schema: StructType,
    table_path: str,
    quarantine_path: str,
    keys: Mapping[str, str] | None = None,
) -> None:
    """Deduplicate a feed by ``line_id``, validate it and overwrite two Parquet folders.

    Valid lines go to ``table_path`` as ``line_id`` plus the columns of ``schema``. Invalid lines
    go to ``quarantine_path`` as ``line_id``, ``status`` and the raw ``line``; see
    :func:`~cartage.operators.feeds.validate_lines`.
    """
    validated_df = validate_lines(
        deduplicate_feed(feed.select("line_id", "line")), schema, keys
    )
    is_loaded = col("status") == LOADED
    # Materialize so the feed is shuffled and parsed once. Only invalid lines keep their raw text.
    with parsing_settings(feed.sparkSession):
        validated_df = materialize(
            validated_df.withColumn("line", when(~is_loaded, col("line"))), "feed"
        )
    write(
        validated_df.filter(~is_loaded).select("line_id", "status", "line"),
        "parquet",
        quarantine_path,
    )
    write(
        validated_df.filter(is_loaded).select("line_id", *schema.names),
        "parquet",
        table_path,
    )


def load_csv_exports(
    spark: SparkSession,
    sources: Mapping[str, Dialect],
    schema: StructType,
    table_path: str,
    quarantine_path: str,
    table_format: str = "orc",
) -> WriteReport:
    """Overwrite ``table_path`` with the union of several CSV sources, each in its own dialect.

    Header lines are dropped. Records with the wrong field count or an unparseable value are
    quarantined. Both loaded and quarantined records carry their input file in ``source_file``.
    """
    source_dfs = (
        read(
            spark,
            "csv",
            path,
            schema=schema,
            dialect=dialect,
            header="names",
            path_column="source_file",
        )
        for path, dialect in sources.items()
    )
    return write(
        union_all(source_dfs), table_format, table_path, rejects_to=quarantine_path
    )


def convert_format_chain(
    spark: SparkSession,
    source: str,
    source_format: str,
    steps: Sequence[tuple[str, str]],
) -> None:
    """Convert a typed dataset through ``(format, folder)`` steps, each reading the last output.

    The original schema is passed to later reads because text formats do not store a schema.
    """
    schema = None
    for next_format, folder in steps:
        options = (
            {}
            if schema is None
            else {"schema": schema, "non_finite": True, "trusted": True}
        )
        report = transfer(
            spark,
            source_format,
            source,
            folder,
            write_format=next_format,
            read_options=options,
            preview_rows=0,
        )
        schema = StructType(
            [field for field in report.schema if field.name != CORRUPT_RECORD]
        )
        source, source_format = folder, next_format


def flatten_list(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of structs into one row per non-null element.

    Each row has the other columns, ``pos`` and the struct's fields. ``pos`` is zero-based and
    counts null elements, so the array can be rebuilt.
    """
    other_columns = [named(name) for name in df.columns if name != array_column]
    return (
        df.select(
            *other_columns, posexplode(named(array_column)).alias("pos", "_element")
        )
        .filter(col("_element").isNotNull())
        .select(*other_columns, "pos", "_element.*")
    )
