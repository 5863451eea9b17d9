"""Validate a queue of requests using the same rules the CLI applies to a single command."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    lower,
    size,
    transform,
    when,
)

from cartage.command import CREATE_BUCKET_FLAG, MULTILINE_FLAGS
from cartage.functions import paths
from cartage.skew import salted_join


def parse_arguments(requests: DataFrame) -> DataFrame:
    """Add ``multiline``, ``create_bucket``, ``flags_ignored`` and ``argument_error``.

    Flags may include one ``true`` or ``false`` and, for an object store destination, one
    ``CreateBucket``. For any other combination, all flags are ignored.
    """
    flags = col("flags")
    writes_to_store = coalesce(
        paths.is_object_store_path(col("write_path")), lit(False)
    )
    max_bucket_flags = writes_to_store.cast("int")
    multiline_flags = F.filter(
        transform(flags, lower), lambda flag: flag.isin(*MULTILINE_FLAGS)
    )
    n_bucket_flags = size(F.filter(flags, lambda flag: flag == CREATE_BUCKET_FLAG))
    flags_valid = (
        (size(multiline_flags) <= 1)
        & (n_bucket_flags <= max_bucket_flags)
        & (size(multiline_flags) + n_bucket_flags == size(flags))
    )
    is_incomplete = (
        col("file_type").isNull()
        | col("read_path").isNull()
        | col("write_path").isNull()
    )
    error = (
        when(is_incomplete, "missing_argument")
        .when(paths.extension_of_format(col("file_type")).isNull(), "unknown_format")
        .when(size(flags) > 1 + max_bucket_flags, "too_many_arguments")
    )
    return requests.withColumns(
        {
            "multiline": ~(flags_valid & array_contains(multiline_flags, "false")),
            "create_bucket": flags_valid & (n_bucket_flags == 1),
            "flags_ignored": ~flags_valid,
            "argument_error": error,
        }
    )


def validate_requests(requests: DataFrame, buckets: DataFrame) -> DataFrame:
    """Validate each request's arguments and buckets, independently of other requests.

    ``buckets`` lists the existing buckets in its ``bucket`` column.
    """
    parsed = parse_arguments(requests).select(
        "request_id",
        "argument_error",
        "multiline",
        "create_bucket",
        "flags_ignored",
        paths.bucket(col("read_path")).alias("source"),
        paths.bucket(col("write_path")).alias("destination"),
    )
    for side in ("source", "destination"):
        existing = buckets.select(
            col("bucket").alias(side), lit(True).alias(f"has_{side}")
        )
        parsed = salted_join(parsed, existing, [side], "left")

    def is_bucket_missing(side: str) -> Column:
        return col(side).isNotNull() & col(f"has_{side}").isNull()

    verdict = (
        when(col("argument_error").isNotNull(), col("argument_error"))
        .when(is_bucket_missing("source"), "no_source_bucket")
        .when(
            is_bucket_missing("destination") & ~col("create_bucket"),
            "no_destination_bucket",
        )
        .otherwise("ok")
    )
    return parsed.select(
        "request_id",
        verdict.alias("verdict"),
        "multiline",
        "create_bucket",
        "flags_ignored",
    )
