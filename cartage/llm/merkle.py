"""Build a Merkle manifest of a dataset: one root hash, plus an inclusion proof for each row.

The sorted rows of each group form the leaves of a tree. At each level, every ``fan_out``
consecutive nodes (possibly fewer at the end) are combined into the SHA-256 of their hex digests,
until only the group's *subroot* remains. Subroots are combined into the *root* in the same way.

A leaf's path is its rank written in base ``fan_out``. Leaves are shuffled once into blocks of
bounded size and then aggregated one digit column at a time, with each step nesting the child
structs in their parent. The block roots become the leaves of the next tier. Proofs are propagated
down without a join: the path above a block is unioned into that block's group as an extra row,
and the nested struct is transformed and exploded into one proof per leaf. Only Spark SQL is used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from cartage.functions.columns import named
from cartage.llm.expressions import let
from cartage.session import materialize, materialize_with_counts

# Each proof step holds a node's position among its siblings, and the siblings' hashes.
PROOF_SCHEMA = "array<struct<position: int, siblings: array<string>>>"

# Maps each tree's top node (``tree``, ``hash``) to its proof up to the root (``above``).
_UpperProofBuilder = Callable[[DataFrame], DataFrame]


def leaf_hash(*fields: Column) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if it is null."""
    texts = (field.cast("string") for field in fields)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf. It matches the manifest only if the row is unchanged."""

    def hash_parent(node: Column, step: Column) -> Column:
        return _hash_digests(array_insert(step["siblings"], step["position"] + 1, node))

    return aggregate(proof, leaf, hash_parent)


def proof_hash(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    return _hash_digests(flatten(proof["siblings"]))


def _hash_digests(digests: Column) -> Column:
    return sha2(array_join(digests, ""), 256)


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    *,
    id_column: str = "doc_id",
    group_column: str = "source",
    carry: Mapping[str, Column] | None = None,
    fan_out: int = 3,
    block_levels: int = 6,
) -> DataFrame:
    """Return each row's ID, ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Each leaf is the :func:`leaf_hash` of ``fields``, so nulls and empty strings hash differently,
    and texts of any length are read once and never shuffled. Groups are sorted bytewise and their
    rows by ID, both ascending with nulls first. Ties on ID are broken by leaf hash, and duplicate
    rows each get their own leaf. A single leaf is its own subroot, and a single subroot is the
    root. Other columns are dropped, and empty input produces an empty result.

    :param carry: small values to compute from each row and include in the output.
    :param block_levels: tree levels per block, which holds up to ``fan_out ** block_levels``
        nodes. Does not affect the result.
    """
    if fan_out < 2 or block_levels < 1:
        raise ValueError("fan_out must be at least 2, and block_levels at least 1")
    carry = carry or {}
    shape = _Shape(fan_out, block_levels)
    payload = [named(id_column), *carry.values()]
    leaves = rows.select(
        named(group_column).alias("tree"),
        named(id_column).alias("order"),
        leaf_hash(*map(named, fields)).alias("hash"),
        struct(*(column.alias(f"_{i}") for i, column in enumerate(payload))).alias(
            "item"
        ),
    )
    proofs = shape.prove(_rank_nodes(leaves), partial(_build_subroot_proofs, shape))
    result = proofs.select(
        "item.*", "hash", "above.subroot", "above.root", "above.proof"
    )
    return result.toDF(id_column, *carry, "leaf", "subroot", "root", "proof")


def _build_subroot_proofs(shape: "_Shape", tops: DataFrame) -> DataFrame:
    subroots = tops.select(
        lit(0).alias("tree"),
        col("tree").alias("order"),
        "hash",
        col("tree").alias("item"),
    )
    proofs = shape.prove(_rank_nodes(subroots), _build_root_proof)
    upper_proof = col("above").withField("subroot", col("hash"))
    return proofs.select(col("item").alias("tree"), upper_proof.alias("above"))


def _build_root_proof(top: DataFrame) -> DataFrame:
    root_proof = struct(
        col("hash").alias("root"), array().cast(PROOF_SCHEMA).alias("proof")
    )
    return top.select("tree", root_proof.alias("above"))


def _rank_nodes(nodes: DataFrame) -> DataFrame:
    """Replace ``order`` with ``rank``, the node's zero-based position within its ``tree``.

    Nodes are range-partitioned so that large trees are ranked in parallel. Only the first tree in
    a partition can continue from an earlier one, so one offset per partition makes ranks global.
    """
    # Materialize first so that sampling the range boundaries does not rehash the rows.
    nodes = materialize(
        nodes.withColumn("tie", monotonically_increasing_id()), "leaves"
    )
    sort_keys = ["tree", "order", "hash", "tie"]
    sorted_df = nodes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    positions = {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    sorted_df = materialize(
        sorted_df.select("tree", "hash", "item").withColumns(positions), "ranges"
    )

    tree_window = Window.partitionBy("tree").orderBy("range")
    n_preceding = F.sum("count").over(tree_window) - col("count")
    range_counts = (
        sorted_df.groupBy("tree", "range").count().withColumn("before", n_preceding)
    )
    offset_by_range = dict(
        range_counts.filter("before > 0").select("range", "before").collect()
    )
    offsets = [
        offset_by_range.get(i, 0) for i in range(max(offset_by_range, default=0) + 1)
    ]

    local_rank = (
        row_number().over(Window.partitionBy("range", "tree").orderBy("place")) - 1
    )
    # Within each partition, the generated IDs count up from partition_id * 2^33.
    is_first_tree = (
        col("place") - shiftleft(col("range").cast("long"), 33) == local_rank
    )
    offset = when(is_first_tree, get(lit(offsets).cast("array<long>"), col("range")))
    rank = local_rank + coalesce(offset, lit(0))
    return sorted_df.select("tree", rank.alias("rank"), "hash", "item")


@dataclass(frozen=True)
class _Shape:
    fan_out: int
    levels: int

    def prove(
        self, nodes: DataFrame, build_upper_proofs: _UpperProofBuilder
    ) -> DataFrame:
        """Return ``tree``, ``hash``, ``item`` and the proof (``above``) for each ranked node."""
        blocks, n_extra_blocks = materialize_with_counts(
            self._nest(nodes), "blocks", col("block") > 0
        )
        block_roots = blocks.select("tree", col("block").alias("rank"), "node.hash")
        if n_extra_blocks:
            next_tier = self.prove(
                block_roots.withColumn("item", col("rank")), build_upper_proofs
            )
            upper_proofs = next_tier.select("tree", col("item").alias("block"), "above")
        else:
            upper_proofs = build_upper_proofs(block_roots).withColumn("block", lit(0))
        blocks_with_proofs = (
            blocks.unionByName(upper_proofs, allowMissingColumns=True)
            .groupBy("tree", "block")
            .agg(
                *(
                    first(name, ignorenulls=True).alias(name)
                    for name in ("node", "above")
                )
            )
        )
        leaves = self._leaves(col("node"), array().cast(PROOF_SCHEMA), self.levels)
        full_proof = col("above").withField("proof", concat("proof", "above.proof"))
        return blocks_with_proofs.select("tree", "above", inline(leaves)).select(
            "tree", "hash", "item", full_proof.alias("above")
        )

    def _nest(self, nodes: DataFrame) -> DataFrame:
        """Aggregate each ``tree`` and ``block`` into one ``node`` holding its nested subtree.

        Every aggregation includes the block key, so they all share a single shuffle.
        """
        digits = {
            f"digit_{level}": expr(f"rank div {self.fan_out**level} % {self.fan_out}")
            for level in range(self.levels)
        }
        nested = (
            nodes.withColumns(digits)
            .withColumn("block", expr(f"rank div {self.fan_out**self.levels}"))
            .select("tree", "block", *digits, struct("hash", "item").alias("node"))
            .repartition("tree", "block")
        )
        remaining = list(digits)
        while remaining:
            children = sort_array(collect_list(struct(remaining.pop(0), "node")))
            parents = nested.groupBy("tree", "block", *remaining).agg(
                children["node"].alias("children")
            )
            # If a level's first parent has one child, that child is the root and is not rehashed.
            is_first = sum(map(col, remaining), col("block")) == 0
            is_root = is_first & (size("children") == 1)
            hashes = col("children.hash")
            digest = when(is_root, hashes[0]).otherwise(_hash_digests(hashes))
            node = struct(digest.alias("hash"), is_root.alias("is_top"), "children")
            nested = parents.select("tree", "block", *remaining, node.alias("node"))
        return nested

    def _leaves(self, node: Column, proof: Column, height: int) -> Column:
        """Return an array of the node's leaves, each with its proof up to the block root."""
        if height == 0:
            return array(node.withField("proof", proof))

        def get_child_leaves(child: Column, position: Column) -> Column:
            siblings = F.filter(node["children"]["hash"], lambda _, i: i != position)
            step = struct(position.alias("position"), siblings.alias("siblings"))
            child_proof = when(node["is_top"], proof).otherwise(
                concat(array(step), proof)
            )
            # Bind the proof to a variable so that it is not recomputed for every leaf.
            return let(child_proof, lambda path: self._leaves(child, path, height - 1))

        return flatten(transform(node["children"], get_child_leaves))
