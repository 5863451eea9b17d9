"""Input tables for the jobs, each stored as ``NAME.parquet`` in a single folder.

=====================  ====================================================================
``file_listing``       one row per local or object store file; see :mod:`cartage.plans`
``transfer_requests``  submitted command lines; see :mod:`cartage.plans`
``store_buckets``      existing buckets
``book_lines``         a raw JSON Lines feed of books; see :mod:`cartage.operators.feeds`
``custom_lines``       books as pipe-delimited lines: ``line_id``, ``file_name``, ``line``
``*_files``            folders of JSON, CSV or text files: ``file_id``, ``path``, ``content``
``books``              a flat typed table
``swatches``           a table with struct columns
``rosters``            a table with an array of structs
=====================  ====================================================================
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

# Field order matches the column order of CSV and pipe-delimited book records.
BOOK_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("cat", StringType())
    .add("name", StringType())
    .add("author", StringType())
    .add("series_t", StringType())
    .add("sequence_i", LongType())
    .add("genre_s", StringType())
    .add("in_stock", BooleanType())
    .add("price", DoubleType())
    .add("pages_i", LongType())
)

# Maps book column names to JSON keys where the two differ.
BOOK_KEYS = {"in_stock": "inStock"}

# Subfolder of a CSV folder that contains spreadsheet exports.
SPREADSHEET_FOLDER = "sheets/"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_cover_hex(books_df: DataFrame) -> DataFrame:
    """Replace the binary ``cover_hash`` column with a hex-encoded ``cover_hex`` column."""
    return books_df.withColumn("cover_hex", F.hex("cover_hash")).drop("cover_hash")


def flatten_swatches(swatches_df: DataFrame) -> DataFrame:
    """Flatten the struct columns, with flags to distinguish a null struct from all-null fields."""
    return swatches_df.select(
        "swatch_id",
        "color",
        "category",
        "type",
        col("code").isNotNull().alias("has_code"),
        "code.hex",
        "code.rgba",
        col("other").isNotNull().alias("has_other"),
        col("other.type").alias("other_type"),
    )


def load_sql_statement(name: str) -> str:
    """Load a DuckDB statement from this package. It expects views named after the tables."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
