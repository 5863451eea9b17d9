"""Jobs that export a table to another format and return the data read back from the output.

Each job overwrites ``destination``, which defaults to a new folder in the session's scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartage.formats import CORRUPT_RECORD
from cartage.functions.columns import union_all
from cartage.jobs.tables import (
    BOOK_SCHEMA,
    BOOK_KEYS,
    load,
    table_path,
    flatten_swatches,
    with_cover_hex,
)
from cartage.operators import loading
from cartage.operators.feeds import LOADED
from cartage.operators.reconcile import fingerprint
from cartage.operators.sampling import sample_by_key
from cartage.session import repartition_if_small, new_scratch_path
from cartage.sinks.writer import write
from cartage.sources.reader import read


def _export(df: DataFrame, file_format: str, destination: str | None) -> str:
    destination = destination or new_scratch_path(df.sparkSession, file_format)
    write(repartition_if_small(df), file_format, destination)
    return destination


def _round_trip(df: DataFrame, file_format: str, destination: str | None) -> DataFrame:
    output_path = _export(df, file_format, destination)
    options = {"schema": df.schema, "non_finite": True, "trusted": True}
    exported_df = read(df.sparkSession, file_format, output_path, **options)
    return exported_df.drop(CORRUPT_RECORD)


def books_as_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export books as headerless CSV, preserving padding, quotes, line breaks and microseconds.

    CSV cannot distinguish an empty string from null or store the binary ``cover_hash``.
    """
    return _round_trip(
        load(spark, data_dir, "books").drop("cover_hash"), "csv", destination
    )


def books_as_orc(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export books as ORC, preserving all types and values."""
    return with_cover_hex(
        _round_trip(load(spark, data_dir, "books"), "orc", destination)
    )


def books_as_avro(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export books as Avro container files, preserving all types and values."""
    return with_cover_hex(
        _round_trip(load(spark, data_dir, "books"), "avro", destination)
    )


def export_books_delimited(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export books as pipe-delimited lines.

    Rows with a pipe or line break in a value are written to ``_rejected``.
    """
    return read(
        spark, "custom", _export(load(spark, data_dir, "books"), "custom", destination)
    )


def titles_as_text(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export book titles as text. Nulls become empty lines, and line breaks split a title."""
    titles_df = load(spark, data_dir, "books").select("name")
    return read(spark, "text", _export(titles_df, "text", destination))


def export_swatches_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export swatches as JSON Lines, omitting null fields, and return the raw lines."""
    output_path = _export(load(spark, data_dir, "swatches"), "json", destination)
    return read(spark, "text", f"{output_path}/*.json").toDF("line")


def swatches_as_parquet(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export swatches as Parquet with nested structs, and return them flattened."""
    swatches_df = _round_trip(load(spark, data_dir, "swatches"), "parquet", destination)
    return flatten_swatches(swatches_df)


def roster_users_as_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export one CSV record per roster user, for consumers that cannot read nested formats."""
    users_df = loading.flatten_list(load(spark, data_dir, "rosters"), "users")
    return _round_trip(users_df, "csv", destination)


def books_through_formats(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Convert books to Avro, ORC, JSON and Parquet in sequence, and return the final output.

    Each format is written to its own subfolder.
    """
    root = destination or new_scratch_path(spark, "formats")
    stages = [(name, f"{root}/{name}") for name in ("avro", "orc", "json", "parquet")]
    loading.convert_format_chain(
        spark, table_path(data_dir, "books"), "parquet", stages
    )
    return with_cover_hex(read(spark, *stages[-1]))


def checked_swatch_copies(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Copy swatches to each format that supports structs, and verify row counts and checksums."""
    root = destination or new_scratch_path(spark, "copies")
    swatches_df = load(spark, data_dir, "swatches")
    n_rows, checksum = fingerprint(swatches_df).first()
    fingerprints = (
        fingerprint(_round_trip(swatches_df, fmt, f"{root}/{fmt}")).withColumn(
            "format", lit(fmt)
        )
        for fmt in ("parquet", "orc", "avro", "json")
    )
    matches_source = (col("n_rows") == n_rows) & (col("checksum") == checksum)
    return union_all(fingerprints).select(
        "format", "n_rows", matches_source.alias("is_faithful")
    )


def book_feed_as_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the raw feed into ``table`` and ``quarantine`` subfolders; return each line's status."""
    root = destination or new_scratch_path(spark, "feed")
    table_dir = f"{root}/table"
    quarantine_dir = f"{root}/quarantine"
    loading.load_json_feed(
        load(spark, data_dir, "book_lines"),
        BOOK_SCHEMA,
        table_dir,
        quarantine_dir,
        BOOK_KEYS,
    )
    status = lit(LOADED).alias("status")
    loaded_df = read(spark, "parquet", table_dir).select(
        "line_id", status, *BOOK_SCHEMA.names
    )
    quarantined_df = read(
        spark, "parquet", quarantine_dir, columns=["line_id", "status"]
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def export_sample(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    fraction: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Export a reproducible random sample of the pipe-delimited lines for testing a transfer."""
    sample_df = sample_by_key(
        load(spark, data_dir, "custom_lines"), "line_id", fraction, seed
    )
    return _round_trip(sample_df, "parquet", destination)


def stored_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books Parquet dataset using the same path rules as any transfer source."""
    return with_cover_hex(read(spark, "parquet", table_path(data_dir, "books")))
