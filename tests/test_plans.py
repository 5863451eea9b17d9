"""Test queue jobs with large-input query plans, long dependency chains and skewed keys."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when
from cartage.jobs.tables import load, load_sql_statement
from cartage.plans import batch, overwrites
from cartage.session import settings
from cartage.skew import salted_join
from tests.support import awkward
from tests.support.queue import run_sequentially
from tests.support.tables import assert_matches_sql, assert_same_rows, read_rows

START = datetime(2025, 1, 1)
TABLES = ("transfer_requests", "file_listing", "store_buckets")


def write_queue(folder, commands, files=()):
    """Write the queue input tables for commands submitted in the given order."""
    requests = [
        (n, START + timedelta(seconds=n), name, source, destination, flags)
        for n, (name, source, destination, *flags) in enumerate(commands)
    ]
    listing = [(path, size, START, None) for path, size in dict(files).items()]
    return awkward.write_tables(
        folder, dict(zip(TABLES, (requests, listing, [("old", START)])))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    key = (
        when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 40).alias("key")
    )
    left = spark.range(600).select(key, (col("id") % 2).alias("a"))
    right = spark.range(30).union(
        spark.range(1).withColumn("id", explode(lit([5] * 99)))
    )
    right = right.select(col("id").alias("key"), lit("b").alias("b"))
    assert_same_rows(
        salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcasts):
    left = spark.range(8000).select(lit(0).alias("key"), "id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(left, spark.range(5).toDF("key"), ["key"], "left")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] <= 4000


def test_overwriters_are_found_across_slices(spark, awkward_dir):
    df = overwrites.find_first_overwriters(
        load(spark, awkward_dir, TABLES[0]), slice_bits=2
    )
    assert_matches_sql(df, awkward_dir, load_sql_statement("overwritten_transfers"))


def test_request_outcomes_reflect_earlier_requests(spark, tmp_path):
    scenario = [
        (("json", "/in", "s3a://new/a"), "no_destination_bucket"),
        (("json", "/in", "s3a://N/a", "CreateBucket"), "bad_bucket_name"),
        (("json", "/in", "s3a://new/a", "CreateBucket"), "ok"),
        (("json", "s3a://new/a", "s3a://new/b"), "ok"),
        (("json", "s3a://new/*/*", "/pool"), "ok"),
        (("json", "s3a://new/*/*", "s3a://new/b"), "destroys_source"),
        (("csv", "/pool", "/lost"), "no_input_files"),
        (("json", "/lost", "/lost-too"), "missing_source"),
        (("json", "/pool/part-00000", "/in"), "ok"),
        (("csv", "/in/sub/c", "/out"), "missing_source"),
        (("json", "/in", "/pool/part-00000.json"), "destination_is_file"),
        (("custom", "/in", "s3a://new"), "ok"),
        (("json", "s3a://new/a", "/out"), "missing_source"),
        (("text", "s3a://new", "/0"), "ok"),
        *((("text", f"/{n}", f"/{n + 1}"), "ok") for n in range(40)),
    ]
    files = {"/in/a.json": 3, "/in/b.json": 4, "/in/sub/c.csv": 50}
    folder = write_queue(tmp_path, [command for command, _ in scenario], files)
    tables = [load(spark, folder, name) for name in TABLES]
    results = batch.run_queue(*tables, slice_bits=1).orderBy("request_id").collect()
    assert [row.outcome for row in results] == [outcome for _, outcome in scenario]
    assert results[-1].total_bytes == 14
    assert_same_rows(
        results, run_sequentially(*(read_rows(folder, name) for name in TABLES))
    )


def test_many_readers_of_one_output_without_broadcasts(spark, tmp_path, no_broadcasts):
    readers = [("json", f"/hot/part-{'0' * n}*", f"/out/{n}") for n in range(6)]
    folder = write_queue(
        tmp_path, [("json", "/in", "/hot"), *readers], {"/in/a.json": 3}
    )
    results = batch.run_queue(*(load(spark, folder, name) for name in TABLES)).collect()
    assert {row.outcome for row in results} == {"ok"}
    assert_same_rows(
        results, run_sequentially(*(read_rows(folder, name) for name in TABLES))
    )


def make_ladder_graph(n_steps):
    """Return the edges of a DAG where each step reads the two previous locations (fan-in of 2)."""
    return [
        (f"/n{n + 2 - offset}", f"/n{n + 2}")
        for n in range(n_steps)
        for offset in (1, 2)
    ]
