"""Simulate a request queue against a file listing, accounting for the effects of earlier requests.

A successful request deletes every file under its destination and writes one part file there,
assumed to be as large as its total input. This can change the outcome of later requests, but no
task scans the queue sequentially. Instead, a fixed-point iteration starts from an estimate of
which requests succeed, evaluates all of them in parallel, and uses the outcomes as the next
estimate. A request depends only on earlier ones, so the fixed point matches sequential execution.
Between iterations, failures and sizes are propagated along whole dependency chains, so even long
chains converge in a few iterations.

Every lookup a request needs is expressed as a *probe*, such as "the files under this folder" or
"the matches of this pattern". Files are matched to probes once. Each iteration only determines
when each file is created and deleted, and computes running totals per probe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    to_json,
    transform,
    when,
)

from cartage.formats import TEXT
from cartage.functions import paths
from cartage.functions.columns import all_of
from cartage.plans import read_paths
from cartage.plans.overwrites import with_next_overwrite
from cartage.plans.requests import parse_arguments
from cartage.plans.timeline import (
    SLICE_BITS,
    with_running_aggregates,
    with_sequence_number,
)
from cartage.session import materialize, materialize_with_counts
from cartage.skew import salted_join
from cartage.sources.store import BUCKET_NAME

OK = "ok"

# The lookups for each request: its buckets, the candidate resolutions of its read path, the matches
# inside its own destination, and any file at the destination path or one of its ancestors.
_PROBE_ROLES = (
    "from_bucket",
    "to_bucket",
    "folder",
    "completed",
    "file",
    "matches",
    "lost",
    "obstacle",
)

# The aggregate function and merge operator for each running total of a probe. A file contributes
# once on creation and once on deletion, so if one output remains, the XOR in ``writer`` is its
# sequence number.
_AGGREGATES = {
    "n_files": (F.sum, "+"),
    "total_bytes": (F.sum, "+"),
    "n_outputs": (F.sum, "+"),
    "output_bytes": (F.sum, "+"),
    "writer": (bit_xor, "^"),
}


def _probe_key(kind: str, *key_cols: Column | str) -> Column:
    return to_json(array(lit(kind), *key_cols)).alias("probe")


def _build_queue(requests: DataFrame) -> DataFrame:
    """Parse and sequence the requests, setting an error ``outcome`` for invalid arguments."""
    read_path = col("read_path")
    write_path = col("write_path")
    is_absolute = [
        path.startswith("/") | paths.is_object_store_path(path)
        for path in (read_path, write_path)
    ]
    unknown_scheme = when(~all_of(is_absolute), "unknown_scheme")
    stem = paths.strip_trailing_slashes(read_path)
    extension = paths.extension_of_format(col("file_type"))
    return with_sequence_number(
        parse_arguments(requests).select(
            "request_id",
            "submitted_at",
            "create_bucket",
            coalesce("argument_error", unknown_scheme, lit(OK)).alias("outcome"),
            stem.alias("stem"),
            extension.alias("extension"),
            read_paths.as_pattern(stem, extension).alias("pattern"),
            when(extension == "", "folders").otherwise("files").alias("reads"),
            paths.strip_trailing_slashes(write_path).alias("destination"),
            paths.bucket(read_path).alias("source_bucket"),
            paths.bucket(write_path).alias("destination_bucket"),
        )
    )


def _build_probes(queue: DataFrame) -> DataFrame:
    """Return one row per request and probe, with the request's ``turn`` and the probe's ``role``."""
    request_probes = queue.select(
        "turn",
        _probe_key("bucket", "source_bucket").alias("from_bucket"),
        _probe_key("bucket", "destination_bucket").alias("to_bucket"),
        _probe_key("folder", "stem").alias("folder"),
        _probe_key("file", concat("stem", "extension")).alias("completed"),
        _probe_key("file", "stem").alias("file"),
        _probe_key("matches", "pattern", "reads").alias("matches"),
        _probe_key("matches", "pattern", "reads", "destination").alias("lost"),
    )
    destination_prefix = explode(paths.path_prefixes(col("destination")))
    conflict_probes = queue.withColumn("path", destination_prefix).select(
        "turn", lit("obstacle"), _probe_key("file", "path")
    )
    return request_probes.unpivot("turn", None, "role", "probe").union(conflict_probes)


def _answers(queue: DataFrame, listing: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the files matching each ``probe``, aggregated by folder (``home``) and ``writer``.

    ``writer`` is the sequence number of the request that would write the file, or null for an
    existing file. A bucket is modeled as a file with a null ``home``, so it is never deleted.
    """
    path = col("path")
    extension = col("extension")
    suffix = when(extension == "", TEXT.extension).otherwise(extension)
    files = queue.select(
        concat("destination", lit("/part-00000"), suffix).alias("path"),
        lit(0).alias("size_bytes"),
        col("turn").alias("writer"),
    ).union(listing.select("path", "size_bytes", lit(None)))
    parent = paths.parent_folder(path).alias("home")
    prefixes = paths.path_prefixes(col("home"))

    patterns = queue.select("pattern", "reads").distinct()
    matches = (
        read_paths.match_patterns(
            read_paths.readable_entries(files, "writer"), patterns
        )
        .filter((col("reads") == "folders") | ~col("is_folder"))
        .withColumn("home", when(col("is_folder"), path).otherwise(parent))
        .groupBy("pattern", "reads", "home", "writer")
        .agg(
            F.sum("n_files").alias("n_files"), F.sum("total_bytes").alias("total_bytes")
        )
    )
    prefix_probes = transform(
        prefixes, lambda folder: _probe_key("matches", "pattern", "reads", folder)
    )
    probes = explode(
        array_append(prefix_probes, _probe_key("matches", "pattern", "reads"))
    )
    folders = (
        files.select(parent, "writer")
        .distinct()
        .withColumn("folder", explode(prefixes))
    )
    bucket_creators = queue.filter(
        col("create_bucket") & col("destination_bucket").rlike(BUCKET_NAME)
    )
    all_buckets = bucket_creators.select(
        col("destination_bucket").alias("bucket"), "turn"
    )
    all_buckets = all_buckets.union(buckets.select("bucket", lit(None)))
    one, zero = lit(1), lit(0)
    return (
        matches.select(
            probes.alias("probe"), "home", "writer", "n_files", "total_bytes"
        )
        .union(
            files.select(_probe_key("file", path), parent, "writer", one, "size_bytes")
        )
        .union(
            folders.select(_probe_key("folder", "folder"), "home", "writer", one, zero)
        )
        .union(
            all_buckets.select(
                _probe_key("bucket", "bucket"), lit(None), "turn", one, zero
            )
        )
    )


def _with_creation_order(probe_matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each match's creation sequence number (``born``) and also return the existing folders.

    Each existing folder gets a unique negative ``turn``, as if it was written before the queue.
    """
    existing = (
        probe_matches.filter(col("writer").isNull()).select("home").dropna().distinct()
    )
    folders = materialize(
        existing.withColumn("turn", -2 - monotonically_increasing_id()), "homes"
    )
    created_seq = coalesce("writer", "turn", lit(-1)).alias("born")
    sequenced = salted_join(probe_matches, folders, ["home"], "left").select(
        "probe",
        created_seq,
        col("home").isNotNull().alias("can_go"),
        "n_files",
        "total_bytes",
    )
    return materialize(sequenced, "answers"), folders.withColumnRenamed(
        "home", "destination"
    )


def _compute_deltas(
    estimate: DataFrame, probe_matches: DataFrame, folders: DataFrame, slice_bits: int
) -> DataFrame:
    """Return the changes to each probe's totals at each ``turn``, given the estimated outcomes."""
    seq = col("turn")
    writes = estimate.filter("goes").select("destination", "turn", "size")
    writes = writes.union(folders.withColumn("size", lit(0)))
    lifetimes = materialize(
        with_next_overwrite(writes, when(seq >= 0, seq), slice_bits), "lives"
    )
    return (
        salted_join(
            probe_matches, lifetimes.withColumnRenamed("turn", "born"), ["born"], "left"
        )
        .filter("born < 0 OR size IS NOT NULL")
        .selectExpr(
            "*", "stack(2, born, 1, if(can_go, wiper, NULL), -1) AS (turn, sign)"
        )
        .filter("turn IS NOT NULL")
        .selectExpr(
            "probe",
            "turn",
            "sign * n_files AS n_files",
            "sign * (total_bytes + size) AS total_bytes",
            "if(born < 0, 0, sign) AS n_outputs",
            "sign * size AS output_bytes",
            "greatest(born, 0) AS writer",
        )
    )


def _compute_prior_totals(
    request_probes: DataFrame, deltas: DataFrame, slice_bits: int
) -> DataFrame:
    """Return the totals just before each ``turn``, pivoted by role; null where no file matches."""
    agg_funcs = {name: agg_func for name, (agg_func, _) in _AGGREGATES.items()}
    events = (
        deltas.unionByName(request_probes, allowMissingColumns=True)
        .groupBy("probe", "turn", "role")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    totals = (
        f"nvl({n}_near, 0) {op} nvl({n}_far, 0) AS {n}"
        for n, (_, op) in _AGGREGATES.items()
    )
    return (
        with_running_aggregates(
            materialize(events, "events"), "probe", agg_funcs, slice_bits=slice_bits
        )
        .selectExpr("turn", "role", f"struct({', '.join(totals)}) AS totals")
        .filter("role IS NOT NULL AND totals.n_files > 0")
        .groupBy("turn")
        .pivot("role", list(_PROBE_ROLES))
        .agg(first("totals"))
    )


def _evaluate_requests(requests: DataFrame) -> DataFrame:
    """Set each request's ``outcome`` from its probe totals, in the order a transfer validates.

    Also set ``read`` to the input totals and ``size`` to the output size in bytes.
    """
    exists = {role: col(role).isNotNull() for role in _PROBE_ROLES}
    kind = col("kind")
    resolved = col("resolved")
    destination = col("destination")
    file_totals = when(kind == "completed", col("completed")).otherwise(col("file"))
    input_totals = when(kind.isin("pattern", "folder"), col("matches")).when(
        ~paths.has_hidden_name(resolved), file_totals
    )
    needs_bucket = col("destination_bucket").isNotNull() & ~exists["to_bucket"]
    overwrites_source = (
        paths.is_within(paths.glob_base_path(resolved), destination) | exists["lost"]
    )
    outcome = (
        when(
            col("source_bucket").isNotNull() & ~exists["from_bucket"],
            "no_source_bucket",
        )
        .when(kind == "missing", "missing_source")
        .when(kind == "wrong_extension", kind)
        .when(needs_bucket & ~col("create_bucket"), "no_destination_bucket")
        .when(
            needs_bucket & ~col("destination_bucket").rlike(BUCKET_NAME),
            "bad_bucket_name",
        )
        .when(exists["obstacle"], "destination_is_file")
        .when(overwrites_source, "destroys_source")
        .when(input_totals.isNull(), "no_input_files")
        .otherwise(OK)
    )
    return (
        read_paths.with_resolution(
            requests, exists["folder"], exists["completed"], exists["file"]
        )
        .withColumn("outcome", outcome)
        .withColumn("read", when(col("outcome") == OK, input_totals))
        .withColumn("size", coalesce("read.total_bytes", lit(0)))
        .drop(*_PROBE_ROLES, "kind")
    )


def _with_upstream_requests(
    queue: DataFrame, request_probes: DataFrame, probe_matches: DataFrame
) -> DataFrame:
    """Add ``supplier``: the earliest possible upstream ``turn``, if no existing file is an input."""
    earliest = probe_matches.groupBy("probe").agg(F.min("born").alias("first"))
    input_probes = request_probes.filter(
        col("role").isin("matches", "completed", "file")
    )
    upstream = (
        salted_join(input_probes, earliest, ["probe"], "inner")
        .groupBy("turn")
        .agg(F.min("first").alias("supplier"))
        .filter("0 <= supplier AND supplier < turn")
    )
    return queue.join(upstream, "turn", "left")


def _propagate_outcomes(evaluated: DataFrame) -> DataFrame:
    """Propagate outcomes and sizes along chains of requests that each read one earlier output.

    Sizes accumulate along a chain. A request with a ``supplier`` is assumed to succeed or fail
    with the upstream request it reads from, or would read from had that not been estimated to
    fail. Pointer jumping doubles the distance covered at each step. The result is only an
    estimate, which the next iteration verifies.
    """
    rejected = evaluated.filter("NOT was_ok").selectExpr(
        "turn AS supplier", "true AS is_waiting"
    )
    awaits_input = col("outcome").isin("missing_source", "no_input_files") & col(
        "is_waiting"
    )
    reads_one_output = col("read.n_outputs") == 1
    has_link = col("link").isNotNull()
    links = salted_join(evaluated, rejected, ["supplier"], "left").select(
        "turn",
        when(reads_one_output, col("read.writer"))
        .when(awaits_input, col("supplier"))
        .alias("link"),
        (
            col("size") - when(reads_one_output, col("read.output_bytes")).otherwise(0)
        ).alias("size"),
        ((col("outcome") == OK) | awaits_input.eqNullSafe(True)).alias("goes"),
        col("supplier").isNotNull().alias("depends"),
    )
    links, n_unresolved = materialize_with_counts(links, "links", has_link)
    while n_unresolved:
        upstream = links.toDF(
            "link", "next_link", "next_size", "next_goes", "next_depends"
        )
        jumped = salted_join(
            links.filter(has_link), upstream, ["link"], "inner"
        ).selectExpr(
            "turn",
            "next_link",
            "size + next_size",
            "goes AND (next_goes OR NOT depends)",
            "depends AND next_depends",
        )
        next_links = links.filter(~has_link).union(jumped)
        links, n_unresolved = materialize_with_counts(next_links, "links", has_link)
    return evaluated.drop("size", "goes").join(
        links.select("turn", "size", "goes"), "turn"
    )


def run_queue(
    requests: DataFrame,
    listing: DataFrame,
    buckets: DataFrame,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Simulate the queue in submission order and return each request's ``outcome``.

    The outcome is ``ok`` or the reason :func:`cartage.transfer` would reject the request. Successful
    requests include the ``resolved`` read path, the input ``n_files`` and ``total_bytes``, and
    ``n_outputs``, the number of input files written by earlier requests. Rejected requests have
    zero totals.
    """
    is_ok = col("outcome") == OK
    all_requests = _build_queue(requests)
    queue = all_requests.filter(is_ok)
    request_probes = _build_probes(queue)
    probe_keys = materialize(request_probes.select("probe").distinct(), "probes")
    relevant_matches = salted_join(
        _answers(queue, listing, buckets), probe_keys, ["probe"], "left_semi"
    )
    probe_matches, folders = _with_creation_order(
        materialize(relevant_matches, "answers")
    )
    matched_probes = salted_join(
        request_probes, probe_matches.select("probe").distinct(), ["probe"], "left_semi"
    )
    request_probes = materialize(matched_probes, "questions")

    estimate = _with_upstream_requests(queue, request_probes, probe_matches)
    estimate = materialize(
        estimate.selectExpr("*", "true AS goes", "0L AS size"), "guess"
    )
    while True:
        totals = _compute_prior_totals(
            request_probes,
            _compute_deltas(estimate, probe_matches, folders, slice_bits),
            slice_bits,
        )
        previous = estimate.withColumns(
            {"was_ok": col("goes"), "size_was": col("size")}
        )
        evaluated, n_changed = materialize_with_counts(
            _evaluate_requests(previous.join(totals, "turn", "left")),
            "outcomes",
            (is_ok != col("was_ok")) | (is_ok & (col("size") != col("size_was"))),
        )
        if not n_changed:
            break
        estimate = _propagate_outcomes(evaluated)

    results = evaluated.select(
        "request_id",
        "outcome",
        when(is_ok, col("resolved")).alias("resolved"),
        "read.n_files",
        col("size").alias("total_bytes"),
        "read.n_outputs",
    )
    malformed = all_requests.filter(~is_ok).select("request_id", "outcome")
    return results.unionByName(malformed, allowMissingColumns=True).fillna(0)
