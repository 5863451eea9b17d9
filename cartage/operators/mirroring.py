"""Incrementally sync a byte-for-byte copy of a folder, regardless of file format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from cartage.errors import Refused
from cartage.plans.inventory import plan_mirror_actions
from cartage.session import materialize
from cartage.sinks.checks import check_no_overlap, check_destination
from cartage.sinks.copying import compute_checksums, copy_files
from cartage.sources.listing import list_files
from cartage.sources.storage import Location


def mirror(
    spark: SparkSession, source: str, destination: str, by_checksum: bool = False
) -> DataFrame:
    """Copy files that are missing, outdated or a different size at ``destination``.

    Unlike a transfer, this preserves file names and bytes and never deletes. Rerunning after an
    interruption copies the remaining files. It can also restore a backup. Returns each ``path``
    with its ``action`` (see :func:`~cartage.plans.inventory.plan_mirror_actions`), plus
    ``size_bytes`` and ``md5`` for copied files.

    ``by_checksum`` reads both sides and compares checksums instead of modification times, which
    also detects changed files with the same size and an old timestamp.
    """
    source_root = Location(spark, source)
    target_root = Location(spark, destination)
    if source_root.bucket_is_missing() or not source_root.is_folder():
        raise Refused("missing_source", f"{source_root} is not a folder")
    check_destination(target_root)
    check_no_overlap(source_root, target_root, "mirror_overlaps")

    def build_listing(folder: Location, prefix: str) -> DataFrame:
        files = list_files(spark, folder.uri)
        if by_checksum:
            files = files.join(
                compute_checksums(files, folder).withColumnRenamed("md5", "etag"),
                "path",
            )
        else:
            files = files.withColumn("etag", lit(None).cast("string"))
        return files.withColumn("path", concat(lit(prefix), "path"))

    listing = build_listing(source_root, "from/").union(
        build_listing(target_root, "to/")
    )
    plan = plan_mirror_actions(listing, "from/", "to/").toDF(
        "path", "action", "size_bytes"
    )
    plan = materialize(plan, "mirror")
    manifest = copy_files(
        plan.filter(col("action").isin("upload", "replace")), source_root, target_root
    )
    return plan.drop("size_bytes").join(manifest, "path", "left")
