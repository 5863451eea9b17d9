"""Data lineage and execution order for transfers that depend on one another.

Each request is an edge from the location it reads to the one it writes. Most locations have a
single source, so the graph is mostly long chains and trees. These are contracted first by pointer
jumping, in a number of iterations logarithmic in their length. That leaves the *junctions*, the
locations with multiple sources. Path doubling is applied to junctions too, except where a high
in-degree would multiply the number of edges. Each iteration writes only unresolved or newly
discovered rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when

from cartage.functions import paths
from cartage.functions.columns import union_all
from cartage.session import materialize, materialize_with_counts
from cartage.skew import salted_join

# Path doubling applies only to junctions with at most this many unresolved sources.
_MAX_NARROW_DEGREE = 8
# Longer than any acyclic path. Caps the path length when doubling around a cycle.
_INFINITY = 1 << 40


def _request_edges(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        paths.glob_base_path(col("read_path")).alias("source"),
        paths.glob_base_path(col("write_path")).alias("target"),
    ).filter(col("source") != col("target"))


def _find_chain_heads(edges: DataFrame) -> DataFrame:
    """Find the origin or junction at the ``head`` of each single-source location's chain.

    ``hops`` is the distance from the head. ``has_head`` is false if the chain only traces back
    to a cycle.
    """
    chains = (
        edges.groupBy(col("target").alias("location"))
        .agg(count("*").alias("sources"), F.min("source").alias("head"))
        .filter(col("sources") == 1)
        .select("location", "head", lit(1).cast("bigint").alias("hops"))
        .withColumn("has_head", lit(False))
    )
    is_unresolved = ~col("has_head")
    chains, n_unresolved = materialize_with_counts(chains, "chains", is_unresolved)
    while n_unresolved:
        upstream = chains.toDF("head", "next_head", "next_hops", "next_has_head")
        jumped = salted_join(
            chains.filter(is_unresolved), upstream, ["head"], "left"
        ).select(
            "location",
            coalesce("next_head", "head"),
            col("hops") + coalesce("next_hops", lit(0)),
            coalesce("next_has_head", lit(True)),
        )
        prev_unresolved = n_unresolved
        chains, n_unresolved = materialize_with_counts(
            chains.filter(~is_unresolved).union(jumped), "chains", is_unresolved
        )
        # Chains are contiguous, so if an iteration resolves nothing, only cycles remain.
        if n_unresolved == prev_unresolved:
            break
    return chains


def _resolve_to_heads(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Replace each edge's ``source`` with its chain ``head``; ``hops`` includes the edge itself."""
    return (
        salted_join(
            edges, chains.withColumnRenamed("location", "source"), ["source"], "left"
        )
        .withColumn("head", coalesce("head", "source"))
        .withColumn("hops", coalesce("hops", lit(0)) + 1)
        .withColumn("has_head", coalesce("has_head", lit(True)))
        .drop("source")
    )


def _contract_chains(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct edges, the chains, and the contracted edges from heads to junctions."""
    edges = materialize(
        _request_edges(requests).select("source", "target").distinct(), "links"
    )
    chains = _find_chain_heads(edges)
    single_source_targets = chains.select(col("location").alias("target"))
    junction_edges = salted_join(edges, single_source_targets, ["target"], "left_anti")
    return (
        edges,
        chains,
        materialize(_resolve_to_heads(junction_edges, chains), "junctions"),
    )


def compute_lineage(requests: DataFrame) -> DataFrame:
    """Return every ``location`` reachable from each ``origin``, with the minimum ``hops``.

    An origin is a location that is read and never written.
    """
    edges, chains, junction_edges = _contract_chains(requests)
    origins = edges.select("source").subtract(edges.select("target"))
    frontier = origins.select(
        col("source").alias("origin"),
        col("source").alias("head"),
        lit(0).cast("bigint").alias("distance"),
    )
    frontier, frontier_size = materialize_with_counts(frontier, "frontier", lit(True))
    visited = [frontier]
    jumps = [junction_edges.filter("has_head").select("head", "target", "hops")]
    can_double = True
    while frontier_size:
        candidates = salted_join(
            frontier, union_all(jumps), ["head"], "inner"
        ).selectExpr(
            "origin", "target AS head", "distance + hops AS distance", "true AS is_new"
        )
        known_distance = F.min(when(col("is_new").isNull(), col("distance")))
        improved = (
            candidates.unionByName(union_all(visited), allowMissingColumns=True)
            .groupBy("origin", "head")
            .agg(F.min("distance").alias("distance"), known_distance.alias("known"))
            .filter(~col("distance").eqNullSafe(col("known")))
        )
        frontier, frontier_size = materialize_with_counts(
            improved.drop("known"), "frontier", lit(True)
        )
        visited.append(frontier)
        if frontier_size and can_double:
            doubled, can_double = materialize_with_counts(
                _double_jumps(jumps[-1]), "jumps", lit(True)
            )
            jumps.append(doubled)

    reached = (
        union_all(visited)
        .groupBy("origin", "head")
        .agg(F.min("distance").alias("distance"))
    )
    junctions = reached.filter(col("distance") > 0).select("origin", "head", "distance")
    chain_locations = salted_join(
        reached, chains.filter("has_head"), ["head"], "inner"
    ).select("origin", "location", (col("distance") + col("hops")).alias("hops"))
    return chain_locations.union(junctions).withColumn("hops", col("hops").cast("int"))


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Return the shortest paths made of two ``jumps``, each into a junction with low in-degree."""
    high_degree = (
        jumps.groupBy("target").count().filter(col("count") > _MAX_NARROW_DEGREE)
    )
    low_degree_jumps = salted_join(
        jumps, high_degree.select("target"), ["target"], "left_anti"
    )
    upstream = low_degree_jumps.selectExpr(
        "head AS start", "target AS head", "hops AS before"
    )
    return (
        salted_join(low_degree_jumps, upstream, ["head"], "inner")
        .filter(col("start") != col("target"))
        .groupBy(col("start").alias("head"), "target")
        .agg(F.min(col("before") + col("hops")).alias("hops"))
        .filter(col("hops") < _INFINITY)
    )


def _compute_junction_waves(junction_edges: DataFrame) -> DataFrame:
    """Return each junction as ``head``, with the last wave that writes it, or null if blocked.

    An edge depends on its ``head``; a null head means it has no pending dependency. A junction is
    resolved once none of its incoming edges is pending. Unresolved junctions inherit their heads'
    edges, which halves every path.
    """
    head, hops = col("head"), col("hops")
    junctions = junction_edges.select(col("target").alias("head")).distinct()
    # An edge from a cycle depends on its own target, so it never resolves.
    dependency = when(~col("has_head"), col("target")).when(col("is_junction"), head)
    edges = salted_join(
        junction_edges, junctions.withColumn("is_junction", lit(True)), ["head"], "left"
    ).select("target", dependency.alias("head"), "hops")
    resolved, n_pending = [], col("waits")
    while True:
        targets = edges.groupBy("target").agg(
            count(head).alias("waits"), F.max(hops).alias("wave")
        )
        targets, n_resolved, n_unresolved = materialize_with_counts(
            targets, "frontier", n_pending == 0, n_pending > 0
        )
        resolved.append(
            targets.filter(n_pending == 0).selectExpr(
                "target AS head", "wave AS ready_after"
            )
        )
        if not n_resolved or not n_unresolved:
            return junctions.join(union_all(resolved), "head", "left")

        is_low_degree = (n_pending <= _MAX_NARROW_DEGREE).alias("is_narrow")
        unresolved = targets.filter(n_pending > 0).select("target", is_low_degree)
        edges = salted_join(edges, unresolved, ["target"], "inner")
        edges = salted_join(edges, resolved[-1], ["head"], "left").select(
            "target",
            when(col("ready_after").isNull(), head).alias("head"),
            (hops + coalesce("ready_after", lit(0))).alias("hops"),
            "is_narrow",
        )
        upstream = edges.selectExpr(
            "target AS head", "head AS start", "hops AS before", "is_narrow"
        )
        jumped = salted_join(
            edges, upstream.filter("is_narrow"), ["head", "is_narrow"], "left"
        )
        start = when(col("before").isNull(), head).otherwise(col("start"))
        max_hops = least(F.max(hops + coalesce("before", lit(0))), lit(_INFINITY))
        edges = jumped.groupBy("target", start.alias("head")).agg(
            max_hops.alias("hops")
        )
        edges = materialize(edges, "jumps")


def schedule_waves(requests: DataFrame) -> DataFrame:
    """Assign each request an execution ``wave`` after all requests that write its source.

    A request in a cycle, or downstream of one, is ``blocked`` and has a null wave.
    """
    _, chains, junction_edges = _contract_chains(requests)
    junctions = _compute_junction_waves(junction_edges).withColumn(
        "is_junction", lit(True)
    )
    request_heads = _resolve_to_heads(_request_edges(requests).drop("target"), chains)
    ready_after = when(col("is_junction"), col("ready_after")).otherwise(0)
    wave = when(col("has_head"), ready_after + col("hops")).cast("int")
    return salted_join(request_heads, junctions, ["head"], "left").select(
        "request_id", wave.alias("wave"), wave.isNull().alias("blocked")
    )
