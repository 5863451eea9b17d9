"""Distributed connected components for graphs too large for one machine.

Nodes are hash-partitioned. Each iteration merges the edges within a partition, grouped first by
their larger and then by their smaller endpoint, as in the small-star/large-star algorithm of
Kiveris et al. (2014), so the number of iterations is logarithmic in the path length. Following
Park et al. (2016), each node links to the smallest node of its component *in its own partition*,
and only that node links to the component's minimum. This keeps the root of a very large
component from becoming a hot key.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, pmod, xxhash64

from cartage.session import get_total_cores, materialize_with_counts

EDGES_PER_PARTITION = 500_000

_RELINKED_SCHEMA = "high long, low long, root long, is_own boolean, is_settled boolean"


def merge_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a`` and ``b`` pairwise and return the minimum of each element's set."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each edge endpoint as ``node``, with the smallest node of its component as ``root``.

    ``edges`` must have two long columns. Duplicate edges are allowed; self-loops and edges with a
    null endpoint are ignored. Each iteration is materialized to the shared scratch directory, so
    losing an executor costs at most one iteration.
    """
    ordered_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    is_edge = col("high") != col("low")
    state, n_edges = materialize_with_counts(
        ordered_edges.filter(is_edge), "edges", is_edge
    )
    # Convergence requires every node to stay in its partition, so the partition count is fixed.
    n_partitions = max(
        get_total_cores(edges.sparkSession), math.ceil(n_edges / edges_per_part)
    )
    while True:
        small_star = _relink(state.filter(is_edge), n_partitions, at_both_ends=False)
        large_star = _relink(
            small_star.filter(is_edge), n_partitions, at_both_ends=True
        )
        state, n_pending = materialize_with_counts(
            large_star, "components", ~col("is_settled")
        )
        if not n_pending:
            return state.filter("is_own").select(col("high").alias("node"), "root")


def _relink(edges: DataFrame, n_partitions: int, at_both_ends: bool) -> DataFrame:
    high_part, low_part = (
        pmod(xxhash64(name), n_partitions) for name in ("high", "low")
    )
    keyed = edges.select(
        "high", "low", high_part.alias("high_part"), low_part.alias("low_part")
    )
    target_partitions = (
        array("high_part", "low_part") if at_both_ends else array("high_part")
    )

    def relink_partition(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        current_partition = columns["part"][0]
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([columns["high"], columns["low"]]),
            return_index=True,
            return_inverse=True,
        )
        high, low = np.split(endpoint_indices, 2)
        partition_ids = np.concatenate([columns["high_part"], columns["low_part"]])[
            first_indices
        ]
        roots = merge_sets(np.arange(len(nodes)), high, low)

        # An edge sent to both endpoints' partitions is relinked by that of its smaller endpoint.
        is_relinked = (partition_ids == current_partition) | (not at_both_ends)
        is_relinked[high[partition_ids[low] == current_partition]] = True
        relinked = np.flatnonzero(is_relinked)
        _, min_indices, group_ids = np.unique(
            roots[relinked] * n_partitions + partition_ids[relinked],
            return_index=True,
            return_inverse=True,
        )
        local_roots = relinked[min_indices][group_ids]

        # If every cross-partition edge points to a root, all partitions agree on the roots.
        cross_targets = low[partition_ids[high] != partition_ids[low]]
        return pa.table(
            {
                "high": nodes[relinked],
                "low": nodes[
                    np.where(local_roots == relinked, roots[relinked], local_roots)
                ],
                "root": nodes[roots[relinked]],
                "is_own": partition_ids[relinked] == current_partition,
                "is_settled": np.full(
                    len(relinked), (roots[cross_targets] == cross_targets).all()
                ),
            }
        )

    replicated = keyed.withColumn("part", explode(array_distinct(target_partitions)))
    return replicated.groupBy("part").applyInArrow(relink_partition, _RELINKED_SCHEMA)
