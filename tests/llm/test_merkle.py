import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit

from cartage.jobs.tables import load
from cartage.llm import queries
from cartage.llm.merkle import build_manifest, compute_root_from_proof
from cartage.session import settings
from tests.llm.corpus import make_edge_case_rows, make_df
from tests.support.tables import assert_same_rows, read_rows

FIELDS = ("doc_id", "source", "text")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*values):
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(nodes, fan_out):
    """Return the Merkle root of a list of digests and an inclusion proof for each."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for rank, proof in enumerate(proofs):
            parent, position = divmod(rank // span, fan_out)
            proof.append(
                (position, groups[parent][:position] + groups[parent][position + 1 :])
            )
        nodes, span = [digest(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=3):
    """Yield ``(row, leaf, subroot, root, proof)`` for each ``(id, group, ...)`` row."""

    def sort_key(row):
        group_key = row[1] is not None, (row[1] or "").encode()
        return group_key, row[0] is not None, row[0], hash_leaf(*row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    ]
    trees = [
        build_reference_tree([hash_leaf(*row) for row in group], fan_out)
        for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, hash_leaf(*row), subroot, root, proof + subroot_proof


def reference_verification_results(docs, get_received_text):
    fields = [*queries.METADATA_FIELDS, "text"]
    for row, leaf, subroot, root, proof in build_reference_manifest(
        [[d[f] for f in fields] for d in docs]
    ):
        computed_hash = hash_leaf(*row[:-1], get_received_text(row[0], row[-1]))
        for position, siblings in proof:
            computed_hash = digest(
                *siblings[:position], computed_hash, *siblings[position:]
            )
        proof_digest = digest(
            *(sibling for _, siblings in proof for sibling in siblings)
        )
        yield row[
            0
        ], leaf, subroot, root, proof_digest, computed_hash, computed_hash == root


def assert_matches_reference_tree(spark, rows, fan_out=3, **options):
    docs = make_df(spark, rows, FIELDS).withColumns(
        dict.fromkeys(["tree", "rank", "hash"], lit(0))
    )
    manifest = build_manifest(docs, FIELDS, fan_out=fan_out, **options)
    actual = manifest.withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    )
    expected = [
        (row[0], *rest, rest[2])
        for row, *rest in build_reference_manifest(rows, fan_out)
    ]
    assert_same_rows(actual, expected)
    return manifest


@pytest.mark.parametrize(("fan_out", "block_levels"), [(3, 2), (2, 3)])
def test_manifest_matches_reference_across_group_sizes_and_partitions(
    spark, fan_out, block_levels
):
    sizes = [*range(1, 12), 27, 28, 81, 82, 200]
    rows = [
        (n * 37 % 1009 - 500, f"s{size}", "x") for size in sizes for n in range(size)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = assert_matches_reference_tree(
            spark, rows, fan_out, block_levels=block_levels
        )
    plan = manifest._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan


def test_manifest_handles_edge_case_rows(spark):
    sources = [None, "", "Z", "a", "￿", "😀"]
    rows = [
        (doc_id, source, text)
        for source in sources[:2]
        for doc_id, text in make_edge_case_rows()
    ]
    assert_matches_reference_tree(
        spark, rows + [(1, source, "-") for source in sources]
    )


def test_manifest_handles_single_row_and_empty_input(spark):
    assert_matches_reference_tree(spark, [(None, None, None)])
    assert build_manifest(make_df(spark, [], FIELDS), FIELDS).isEmpty()


def test_verification_detects_tampered_sample_documents(spark, sample_dir):
    tampered_text = expr("if(doc_id % 3 = 0, concat(text, '.'), text)")
    actual = queries.build_and_verify_manifest(
        load(spark, sample_dir, "documents"), tampered_text
    )
    docs = read_rows(sample_dir, "documents")
    expected = list(
        reference_verification_results(
            docs, lambda doc_id, text: text + "." * (doc_id % 3 == 0)
        )
    )
    assert_same_rows(actual, expected)
    assert all(row[-1] == (row[0] % 3 != 0) for row in expected)
