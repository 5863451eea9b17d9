"""Reports on the file listing, used for migration sizing and cleanup."""

from pyspark.sql import DataFrame, SparkSession

from cartage.jobs.tables import load
from cartage.plans import inventory


def input_file_formats(
    spark: SparkSession, data_dir: str, file_format: str = "json"
) -> DataFrame:
    """Classify files by extension and flag those that a ``file_format`` transfer would read."""
    return inventory.classify_files(load(spark, data_dir, "file_listing"), file_format)


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per folder and bucket to find heavy usage and small-file buildup."""
    return inventory.folder_usage(load(spark, data_dir, "file_listing"))


def file_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file size percentiles per bucket to help choose split and compaction sizes."""
    return inventory.size_percentiles(load(spark, data_dir, "file_listing"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate files and the bytes a migration could save by skipping them."""
    return inventory.duplicate_files(load(spark, data_dir, "file_listing"))


def output_folder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which output folders an interrupted job left incomplete, so it can be rerun."""
    return inventory.audit_output_folders(load(spark, data_dir, "file_listing"))


def mirror_plan(
    spark: SparkSession, data_dir: str, local_root: str = "/data/"
) -> DataFrame:
    """Plan the uploads that sync each bucket with the same-named folder under ``local_root``."""
    return inventory.plan_mirror_actions(
        load(spark, data_dir, "file_listing"), local_root
    )
