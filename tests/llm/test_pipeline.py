import hashlib
import re

import pytest

import corpus_pipeline
from cartage.session import materialize
from tests.llm.corpus import make_edge_case_rows, make_prose, collect_rows, make_df
from tests.support.tables import assert_same_rows, read_rows


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_transforms_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    *stage_dfs, tokens_df = run_stages(spark, docs, sample_dir)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    raw, filtered, deduplicated, decontaminated, pseudonymized = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in (docs, *stage_dfs)
    )
    assert (
        raw.items() > filtered.items() > deduplicated.items() > decontaminated.items()
    )

    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert len(set(deduplicated.values())) == len(deduplicated)
    items = [item["text"] for item in read_rows(sample_dir, "benchmark")]
    assert not any(item in text for text in decontaminated.values() for item in items)
    assert (
        pseudonymized.keys() == decontaminated.keys()
        and pseudonymized != decontaminated
    )
    assert not any(
        re.search(r"@mail\d\.example", text) for text in pseudonymized.values()
    )
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    checksums = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in pseudonymized.items()
    ]
    assert_same_rows(tokens_df.select("doc_id", "decoded_sha256"), checksums)
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), tokens_df)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    docs = make_df(
        spark,
        [*make_edge_case_rows(), (9009, make_prose(1, 30) + " made.up@site.test")],
    )
    result = stage(spark, docs, sample_dir)
    assert name == "byte_bpe" or result.columns == docs.columns
    dropped_ids = {doc_id for doc_id, *_ in collect_rows(docs)} - {
        doc_id for doc_id, *_ in collect_rows(result)
    }
    assert dropped_ids == ({9002, 9003} if name == "simhash_dedup" else set())
    assert stage(spark, docs.limit(0), sample_dir).count() == 0
