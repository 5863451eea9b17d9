"""Inventory reports computed from a listing of the files to be transferred."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    regexp_replace,
    struct,
    substr,
    when,
)

from cartage.formats import find_format
from cartage.functions import paths

SMALL_FILE_BYTES = 1 << 20

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def classify_files(listing: DataFrame, requested_format: str) -> DataFrame:
    """Detect each file's format from its extension and compare it with the requested format.

    ``verdict`` is ``match``, ``other_format`` or ``unknown``. Readers also skip ``hidden`` files.
    """
    path = col("path")
    detected = col("detected_format")
    verdict = (
        when(detected.isNull(), "unknown")
        .when(detected == find_format(requested_format).name, "match")
        .otherwise("other_format")
    )
    return (
        listing.select("path", "size_bytes")
        .withColumn("detected_format", paths.format_by_extension(path))
        .withColumn("verdict", verdict)
        .withColumn("hidden", paths.has_hidden_name(paths.file_name(path)))
    )


def folder_usage(listing: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Roll up file counts, small-file counts, bytes and last modified time per folder and bucket.

    Files are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    folder_totals = listing.groupBy(paths.parent_folder(col("path")).alias("own")).agg(
        count("*").alias("n_files"),
        count_if(col("size_bytes") < small_bytes).alias("n_small"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    folder = col("folder")
    is_scheme_prefix = paths.is_object_store_path(
        concat("own", lit("/"))
    ) & folder.isin("s3a:", "s3a:/")
    return (
        folder_totals.filter(col("own").isNotNull())
        .withColumn("folder", explode(paths.path_prefixes(col("own"))))
        .filter((folder != "") & ~is_scheme_prefix)
        .groupBy("folder")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum(when(folder == col("own"), col("n_files")).otherwise(0)).alias(
                "n_direct"
            ),
            F.sum("n_small").alias("n_small"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def size_percentiles(listing: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 file size per bucket and for ``local`` files.

    Each task summarises its rows in a bounded sketch, so a huge bucket is never sorted.
    """
    bucket_uri = concat(lit(paths.STORE_PREFIX), paths.bucket(col("path")))
    percentiles = percentile_approx("size_bytes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return listing.groupBy(coalesce(bucket_uri, lit("local")).alias("place")).agg(
        count("*").alias("n_files"),
        percentiles[0].alias("p50_bytes"),
        percentiles[1].alias("p90_bytes"),
        percentiles[2].alias("p99_bytes"),
    )


def duplicate_files(listing: DataFrame) -> DataFrame:
    """Find groups of non-empty files with the same checksum and size, and their redundant bytes.

    The oldest file in each group is treated as the original, with ties broken by smallest path.
    """
    return (
        listing.filter(col("etag").isNotNull() & (col("size_bytes") > 0))
        .groupBy("etag", "size_bytes")
        .agg(
            count("*").alias("n_copies"),
            count_if(paths.is_object_store_path(col("path"))).alias("n_in_store"),
            F.min(struct("modified_at", "path"))["path"].alias("original_path"),
        )
        .filter(col("n_copies") > 1)
        .withColumn("spare_bytes", col("size_bytes") * (col("n_copies") - 1))
    )


def audit_output_folders(listing: DataFrame) -> DataFrame:
    """Classify each folder of part files as ``complete``, ``unfinished`` or ``leftovers``.

    A job writes ``_SUCCESS`` on completion and keeps uncommitted files under ``_temporary``.
    Files in ``key=value`` partition folders count toward the enclosing output folder.
    """
    name = paths.file_name(col("path"))
    parent = paths.parent_folder(col("path"))
    temporary_pattern = r"(?s)(\A|/)_temporary(/.*)?\z"
    output_folder = regexp_replace(parent, temporary_pattern, "")
    output_folder = regexp_replace(output_folder, r"((\A|/)[^/=]*+=[^/]*+)++\z", "")
    is_marker = name == "_SUCCESS"
    files = listing.filter(is_marker | name.startswith("part-")).select(
        when(is_marker, parent).otherwise(output_folder).alias("folder"),
        is_marker.alias("is_marker"),
        (~is_marker & parent.rlike(temporary_pattern)).alias("is_temporary"),
        "size_bytes",
    )
    is_committed = ~col("is_marker") & ~col("is_temporary")
    status = (
        when(~bool_or("is_marker"), "unfinished")
        .when(bool_or("is_temporary"), "leftovers")
        .otherwise("complete")
    )
    folders = files.groupBy("folder").agg(
        status.alias("status"),
        count_if(is_committed).alias("n_committed"),
        count_if("is_temporary").alias("n_temporary"),
        F.sum(when(is_committed, col("size_bytes")).otherwise(0)).alias(
            "committed_bytes"
        ),
    )
    return folders.filter(col("n_committed") + col("n_temporary") > 0)


def plan_mirror_actions(
    listing: DataFrame, local_root: str, store_root: str = paths.STORE_PREFIX
) -> DataFrame:
    """Return the action needed for each relative path to sync ``local_root`` to ``store_root``.

    ``action`` is ``upload``, ``replace``, ``keep`` or ``store_only``. A stored file is replaced if
    its size or checksum differs or, when either checksum is missing, if the local file is newer.
    Both roots must end in a slash.
    """

    def select_files_under(root: str, alias: str) -> DataFrame:
        return listing.filter(col("path").startswith(root)).select(
            substr("path", lit(len(root) + 1)).alias("object_path"),
            struct("size_bytes", "modified_at", "etag").alias(alias),
        )

    def differs(field: str) -> Column:
        return col(f"local.{field}") != col(f"stored.{field}")

    is_newer = col("local.modified_at") > col("stored.modified_at")
    action = (
        when(col("stored").isNull(), "upload")
        .when(col("local").isNull(), "store_only")
        .when(differs("size_bytes") | coalesce(differs("etag"), is_newer), "replace")
        .otherwise("keep")
    )
    upload_bytes = when(
        action.isin("upload", "replace"), col("local.size_bytes")
    ).otherwise(0)
    joined = select_files_under(local_root, "local").join(
        select_files_under(store_root, "stored"), "object_path", "full"
    )
    return joined.select(
        "object_path", action.alias("action"), upload_bytes.alias("upload_bytes")
    )
