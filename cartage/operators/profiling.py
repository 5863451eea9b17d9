"""Profile a table for values that may not round-trip through text formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, when
from pyspark.sql.types import StringType

from cartage.functions import delimited
from cartage.functions.columns import named
from cartage.functions.text import has_line_break


def profile_strings(df: DataFrame) -> DataFrame:
    """Count values per string column that CSV, text or pipe-delimited output alters or quotes.

    Pre-aggregating by value gives an exact distinct count, avoids skew from frequent values and
    checks each distinct value only once.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        raise ValueError("the table has no string column")
    value = col("value")
    value_counts = (
        df.unpivot([], list(map(named, string_columns)), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so every column is reported even if the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_columns)), lit(None).cast("string"), lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.union(placeholder_df)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(value == "").alias("n_empty"),
            count_rows_where(value.rlike(r"\A[ \t]|[ \t]\z")).alias("n_padded"),
            count_rows_where(value.contains(delimited.DELIMITER)).alias("n_pipe"),
            count_rows_where(has_line_break(value)).alias("n_line_break"),
            count_rows_where(value.contains('"') | value.contains(",")).alias(
                "n_quote_or_comma"
            ),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_chars"),
        )
    )


def encode_rows(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each row as a pipe-delimited line in ``encoded``; ``is_safe`` if it round-trips."""
    lines = df.select(
        *map(named, passthrough_columns), delimited.encode(df.schema).alias("encoded")
    )
    return lines.withColumn(
        "is_safe", delimited.is_round_trip_safe(col("encoded"), len(df.columns))
    )
