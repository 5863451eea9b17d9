"""Report the data that would be lost because each transfer overwrites its entire destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from cartage.functions import paths
from cartage.plans.timeline import (
    SLICE_BITS,
    with_running_aggregates,
    with_sequence_number,
)
from cartage.skew import salted_join


def assess_overwrites(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Count the files and bytes each request would overwrite, evaluating requests independently.

    ``verdict`` is ``destination_is_file``, ``destroys_source``, ``replaces_data`` or ``new``.
    """
    destination = col("destination")
    request_paths = requests.dropna(subset=["read_path", "write_path"]).select(
        "request_id",
        paths.glob_base_path(col("read_path")).alias("source"),
        paths.strip_trailing_slashes(col("write_path")).alias("destination"),
    )
    path = col("path")
    folder_totals = (
        listing.groupBy(paths.parent_folder(path).alias("own"))
        .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
        .select(
            explode(paths.path_prefixes(col("own"))), "n_files", "n_bytes", lit(False)
        )
    )
    destination_totals = (
        folder_totals.union(listing.select(path, lit(1), "size_bytes", lit(True)))
        .toDF("destination", "n_files", "n_bytes", "is_file")
        .groupBy("destination")
        .agg(
            bool_or("is_file").alias("is_file"),
            F.sum("n_files").alias("files_at_risk"),
            F.sum("n_bytes").alias("bytes_at_risk"),
        )
    )
    verdict = (
        when(col("is_file"), "destination_is_file")
        .when(paths.is_within(col("source"), destination), "destroys_source")
        .when(col("files_at_risk") > 0, "replaces_data")
        .otherwise("new")
    )
    return (
        salted_join(request_paths, destination_totals, ["destination"], "left")
        .select(
            "request_id", verdict.alias("verdict"), "files_at_risk", "bytes_at_risk"
        )
        .fillna(0)
    )


def with_next_overwrite(
    writes: DataFrame, write_id: Column, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Add ``wiper``: the ``write_id`` of the next write to the ``destination`` or an ancestor.

    ``write_id`` must sort in the same order as ``turn``. Each write does one lookup per path
    prefix, which avoids comparing all pairs of writes.
    """
    destination = col("destination")
    events = writes.withColumn("folder", explode(paths.path_prefixes(destination)))
    events = events.withColumn("mark", when(col("folder") == destination, write_id))
    return (
        with_running_aggregates(
            events, "folder", {"mark": F.min}, later=True, slice_bits=slice_bits
        )
        .groupBy(writes.columns)
        .agg(F.min(coalesce("mark_near", "mark_far")).alias("wiper"))
    )


def find_first_overwriters(
    requests: DataFrame, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """For each request, find the next one that writes to its destination or an ancestor folder.

    ``wiped_by`` is the ID of that request and ``seconds_kept`` the time until it is submitted.
    Both are null if the output is never overwritten.
    """
    queue = with_sequence_number(
        requests.filter(col("write_path").isNotNull()).select(
            "request_id",
            "submitted_at",
            paths.strip_trailing_slashes(col("write_path")).alias("destination"),
        )
    )
    lifetime = col("wiper.submitted_at") - col("submitted_at")
    return with_next_overwrite(
        queue, struct("turn", "request_id", "submitted_at"), slice_bits
    ).select(
        "request_id",
        "destination",
        col("wiper.request_id").alias("wiped_by"),
        lifetime.cast("bigint").alias("seconds_kept"),
    )
