import random
from pathlib import Path

import numpy as np
import pytest
import xxhash

from cartage.llm import queries
from cartage.llm.components import connected_components
from cartage.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import make_edge_case_rows, make_prose, make_df
from tests.support.tables import assert_same_rows, read_rows


def reference_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + n] for i in range(max(1, len(words) - n + 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_component_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, radius=3):
    fingerprints = [reference_simhash(text) for _, text in rows]
    distinct = set(fingerprints)
    roots = reference_component_roots(
        (a, b)
        for a in distinct
        for b in distinct
        if a <= b and (a ^ b).bit_count() <= radius
    )
    min_id_by_root = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        if doc_id is not None:
            min_id_by_root[roots[fp]] = min(
                doc_id, min_id_by_root.get(roots[fp], doc_id)
            )
    return [
        (doc_id, fp, min_id_by_root.get(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_near_duplicates(count):
    words = make_prose("original", 400).split()
    rng = random.Random(0)
    for doc in range(count):
        words[rng.randrange(len(words))] = f"edit{doc}"
        yield doc, " ".join(words)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_finds_pairs_within_hamming_radius(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        rng.choice(centres)
        ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))})
        for _ in range(330)
    ]
    ends = np.repeat([1, 64, 200, 330], [1, 63, 136, 130])
    actual = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), ends, radius
    )
    assert sorted(pair for a, b in actual for pair in zip(a.tolist(), b.tolist())) == [
        (a, b)
        for a in range(330)
        for b in range(a + 1, ends[a])
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        *((-5, n) for n in range(2000, 2300)),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3300, 3600)) for _ in range(300)
    ]
    noisy_edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7777, 7777), (None, 8888)], "a long, b long"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("components-*"))
    assert_same_rows(
        connected_components(noisy_edges_df, edges_per_part=40),
        reference_component_roots(edges).items(),
    )
    assert len(set(checkpoint_dir.glob("components-*")) - existing_checkpoints) <= 12


@pytest.mark.parametrize("stripe_size", [4, 2048])
def test_groups_match_reference_on_edge_cases_and_incremental_edits(
    spark, no_broadcasts, stripe_size
):
    rows = [
        *make_near_duplicates(150),
        *make_edge_case_rows(),
        (500, "X"),
        (501, "a B"),
        (502, "A\tb\n"),
    ]
    actual = find_near_duplicates(
        make_df(spark, rows), stripe_size=stripe_size
    ).collect()
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual],
        reference_duplicate_groups(rows),
    )


def test_keeps_lowest_doc_id_per_duplicate_group(spark):
    docs_df = make_df(
        spark,
        [
            (3, "a b c"),
            (2, "A b c"),
            (4, "other"),
            (4, "other"),
            (None, "a b c"),
            (6, None),
            (7, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (4,), (4,), (None,), (6,)]
    )
    assert drop_near_duplicates(make_df(spark, [])).count() == 0


def test_sample_tables(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
