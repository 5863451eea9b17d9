"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Fingerprints are deduplicated before comparison. Their 64 bits are split round-robin into
``max_distance + 2`` pieces. Fingerprints within ``max_distance`` match on at least two pieces, so
using every pair of pieces as a bucket key misses no matches. Oversized buckets are split into
stripes, and each pair of stripes forms a comparison cell, so a task compares at most two stripes
per cell. Each cell emits a spanning forest of its matches instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartage.functions.columns import named, quoted
from cartage.llm.batches import (
    sizes_to_offsets,
    make_chunked_udf,
    concat_ranges,
    iter_chunks,
    to_utf8,
    rebatch_by_key,
)
from cartage.llm.components import connected_components, merge_sets
from cartage.session import materialize
from cartage.skew import salted_join

SEED = 42

_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_BLOCKS_PER_BATCH = 1 << 15
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, including duplicates. Text shorter than a
    shingle is treated as one shingle; null text or text with no words has fingerprint 0.
    """

    def hash_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(doc, shingle_words) for doc in texts.to_pylist()], pa.int64()
        )

    return make_chunked_udf(hash_chunk, "long")(to_utf8(text))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    key_pieces: int = 2,
    stripe_size: int = 2_048,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints that differ in at most ``max_distance`` bits are grouped transitively.
    ``key_pieces`` and ``stripe_size`` only affect performance: with billions of distinct
    fingerprints, ``key_pieces=3`` gives smaller buckets at the cost of twice the shuffle.

    Null and empty texts form one group, and texts are never truncated. Duplicate rows are
    preserved. Rows with a null id are grouped but never supply the ``component_id``. Other
    columns are dropped, and empty input returns an empty DataFrame.
    """
    if (
        shingle_words < 1
        or max_distance < 0
        or not 0 < key_pieces <= _BITS - max_distance
    ):
        raise ValueError("shingle_words, max_distance or key_pieces is out of range")
    text_hash = fingerprint(named(text_column), shingle_words)
    fingerprints = materialize(
        docs.select(named(id_column).alias("id"), text_hash.alias("node")),
        "fingerprints",
    )
    cells = _assign_candidate_cells(
        fingerprints.select("node").distinct(), max_distance, key_pieces, stripe_size
    )
    roots = connected_components(_find_spanning_edges(cells, max_distance))
    docs_with_root = salted_join(fingerprints, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    docs_with_root = materialize(docs_with_root, "groups")
    component_ids = docs_with_root.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    return salted_join(docs_with_root, component_ids, ["root"], "left").select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each :func:`find_near_duplicates` group.

    All columns are preserved. Rows that share an id are kept or dropped together, and rows with
    a null id are always kept.
    """
    groups = find_near_duplicates(docs, id_column=id_column, **options).toDF(
        "id", "_", "first"
    )
    duplicates = materialize(
        groups.filter(col("id") != col("first")).select("id"), "duplicates"
    )
    return docs.join(
        duplicates, docs[quoted(id_column)] == duplicates["id"], "left_anti"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = _unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH])
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _BITS)


def _assign_candidate_cells(
    nodes: DataFrame, max_distance: int, key_pieces: int, stripe_size: int
) -> DataFrame:
    """Return ``(cell, node)`` rows where any two nodes within ``max_distance`` share a cell."""
    n_pieces = max_distance + key_pieces
    bucket_keys = []
    for piece_ids in combinations(range(n_pieces), key_pieces):
        mask = np.uint64(
            sum(1 << bit for bit in range(_BITS) if bit % n_pieces in piece_ids)
        )
        mask = lit(int(mask.astype(np.int64))).cast("long")
        bucket_keys.append(xxhash64(mask, col("node").bitwiseAND(mask)))
    bucketed = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    stripe_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / stripe_size).alias("stripes")
    )
    oversized_buckets = materialize(
        stripe_counts.filter(col("stripes") > 1), "crowded-buckets"
    )

    n_stripes = coalesce("stripes", lit(1))
    stripe_pairs = salted_join(bucketed, oversized_buckets, ["bucket"], "left").select(
        "node",
        "bucket",
        pmod(xxhash64("node"), n_stripes).alias("own"),
        explode(sequence(lit(0), n_stripes - 1)).alias("other"),
    )
    cell_id = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return stripe_pairs.select(cell_id.alias("cell"), "node")


def _find_spanning_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            cell_ids = batch["cell"].to_numpy()
            nodes = batch["node"].to_numpy()
            roots = indices = np.arange(len(nodes))
            for a, b in find_close_pairs(
                nodes, np.searchsorted(cell_ids, cell_ids, "right"), max_distance
            ):
                roots = merge_sets(roots, a, b)
            has_parent = roots != indices
            yield pa.record_batch(
                {"a": nodes[has_parent], "b": nodes[roots[has_parent]]}
            )

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(emit_edges, "a long, b long")
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` within Hamming distance ``radius``.

    Fingerprints are transposed into bit planes: the word ``planes[k, block]`` holds bit ``k`` of
    64 fingerprints, so each bitwise operation updates 64 distances.
    """
    fingerprints = fingerprints.astype("<u8")
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % _LANES, "<u8")]
    )
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    planes = np.packbits(columns, axis=1, bitorder="little").view("<u8")

    rows = np.arange(len(fingerprints))
    first_block = (rows + 1) // _LANES
    n_blocks = np.where(rows + 1 < ends, (ends - 1) // _LANES - first_block + 1, 0)
    for chunk in iter_chunks(sizes_to_offsets(n_blocks), _BLOCKS_PER_BATCH):
        query_idx = np.repeat(rows[chunk], n_blocks[chunk])
        block_idx = concat_ranges(first_block[chunk], n_blocks[chunk])
        skip_low = np.maximum(query_idx + 1 - block_idx * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block_idx + 1) * _LANES - ends[query_idx], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matched, lanes = _lanes_within_radius(
            planes, fingerprints[query_idx], block_idx, lanes, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lanes))
        yield query_idx[matched[hit]], block_idx[matched[hit]] * _LANES + lane


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block pairs with a match within ``radius``.

    Distances are tracked in bit-sliced counters, one word per binary digit. Counters are
    initialised to overflow as soon as the distance exceeds the radius, which clears the lane.
    Blocks with no active lanes are pruned.
    """
    width = max(radius.bit_length(), 1)
    initial = (1 << width) - 1 - radius
    digits = [
        np.full(len(lanes), _ALL_LANES * np.uint64(initial >> k & 1))
        for k in range(width)
    ]
    indices = np.arange(len(lanes))
    for bit in range(0, _BITS, 2):
        a, b = (planes[k, blocks] ^ -(queries >> k & 1) for k in (bit, bit + 1))
        # Carry-save adder: add two bit planes to the lowest digit and propagate a single carry.
        half_sum = a ^ b
        carry, digits[0] = (a & b) | (half_sum & digits[0]), digits[0] ^ half_sum
        for k in range(1, width):
            carry, digits[k] = digits[k] & carry, digits[k] ^ carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lanes)
            indices, queries, blocks, lanes = (
                indices[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            digits = [digit[active] for digit in digits]
            if not len(active):
                break
    return indices, lanes
