"""Validation and profiling of a raw JSON Lines feed.

A *feed* has one row per delivered line: ``line_id``, ``sender``, ``sent_at`` and ``line``. The
collector provides at-least-once delivery, so rows with the same ``line_id`` are duplicates.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    stack,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from cartage.functions import json
from cartage.functions.columns import named, with_cached_column
from cartage.functions.text import is_blank
from cartage.session import materialize, repartition_if_small, prepare_for_json
from cartage.sources.json_records import parse_typed_records
from cartage.sources.records import PARSE_ERROR

LOADED = "loaded"
BLANK = "blank"

# 2^14 registers of 4 bits per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``. Each task drops its own duplicates before the shuffle."""
    return feed.dropDuplicates(["line_id"])


def with_json_members(feed: DataFrame) -> DataFrame:
    """Add ``members``, the line parsed as a map; null unless it is exactly one JSON object."""
    prepare_for_json(feed.sparkSession)
    return with_cached_column(
        feed, "members", json.object_to_map(json.parse(col("line")))
    )


def validate_lines(
    feed: DataFrame, schema: StructType, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate each line against ``schema``, adding ``status`` and, if ``loaded``, typed values.

    A line is ``loaded`` if it is one JSON object in which each column's key is absent, null or of
    the column's type; otherwise it is ``blank``, ``not_an_object`` or ``wrong_type``. ``keys``
    maps column names to JSON keys where they differ.
    """
    json_fields = [
        StructField((keys or {}).get(f.name, f.name), f.dataType) for f in schema
    ]
    parsed, values = parse_typed_records(feed, "line", json_fields)
    error = col(PARSE_ERROR)
    status = (
        when(error.isNull(), LOADED).when(is_blank(col("line")), BLANK).otherwise(error)
    )
    columns = (value.alias(name) for value, name in zip(values, schema.names))
    return parsed.select(*map(named, feed.columns), status.alias("status"), *columns)


def _explode_members(feed: DataFrame, *columns: str) -> DataFrame:
    return with_json_members(feed).select(
        *columns, explode("members").alias("field", "value")
    )


def detect_schema_drift(feed: DataFrame) -> DataFrame:
    """Report line counts and first and last ``sent_at`` per sender, top-level key and JSON type."""
    lines = deduplicate_feed(feed.select("line_id", "sender", "sent_at", "line"))
    return (
        _explode_members(lines, "sender", "sent_at")
        .groupBy("sender", "field", json.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_lines"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def estimate_field_cardinality(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute total and approximate distinct counts of string values in ``fields``, per sender.

    Rows with a null sender are totals across all senders. They merge the per-sender HyperLogLog
    sketches, so the feed is read once and only sketches are shuffled.
    """

    def get_string_value(field: str) -> Column:
        return json.cast_strict(col("members")[field], StringType())

    pairs = (
        column for field in fields for column in (lit(field), get_string_value(field))
    )
    values = with_json_members(
        repartition_if_small(feed.select("sender", "line"))
    ).select("sender", stack(lit(len(fields)), *pairs).alias("field", "value"))
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), SKETCH_BITS)
    return (
        values.filter(col("value").isNotNull())
        .groupBy("sender", "field")
        .agg(count("*").alias("n_values"), sketch.alias("sketch"))
        .withColumn("sender", explode(array("sender", lit(None))))
        .groupBy("sender", "field")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimate_fill_rates(
    feed: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of objects in which each top-level key has a non-null value.

    Only a uniform Bernoulli sample is parsed. The sampling fraction targets ten standard
    deviations above ``sample_rows`` to avoid undersampling.
    """
    target_rows = sample_rows + 10 * math.sqrt(sample_rows) + 100
    fraction = min(1.0, target_rows / max(feed.count(), 1))
    sample = repartition_if_small(
        feed.select("line").sample(fraction=fraction, seed=seed)
    )
    non_null_keys = map_keys(
        map_filter("members", lambda _, value: ~is_variant_null(value))
    )
    # Count each object once under a null key to get the total in the same pass.
    counts = (
        with_json_members(sample)
        .select(
            explode(array_append(non_null_keys, lit(None).cast("string"))).alias(
                "field"
            )
        )
        .groupBy("field")
        .count()
    )
    counts = materialize(counts, "keys")
    n_objects = counts.filter(col("field").isNull()).select("count").scalar()
    return counts.dropna().select(
        "field", (col("count") / n_objects).alias("filled_share")
    )
