import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartage.llm import queries, substring_dedup
from cartage.llm.batches import unpack
from cartage.llm.prefix_free import argsort_suffixes
from cartage.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpus import make_edge_case_rows, make_prose, collect_rows, make_df
from tests.support.tables import assert_same_rows, read_rows


def reference_substring_dedup(rows, min_bytes):
    """Return (doc ID, size, bytes removed, removed spans, remaining bytes) for each row.

    Identical rows are processed once and share the same result.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_bytes + 1):
            if data[offset : offset + min_bytes] in seen:
                duplicate_mask[offset : offset + min_bytes] = True
            seen.add(data[offset : offset + min_bytes])
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(duplicate_mask.sum()),
            spans,
            kept_bytes,
        )
    return [results[row] for row in rows]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=12), max_size=6), st.integers(0, 99)
)
def test_suffix_order_of_repetitive_strings(block_sequences, seed):
    rng = random.Random(seed)
    blocks = [bytes(rng.choices(b"\x00ab\xff", k=rng.randrange(40))) for _ in range(6)]
    strings = [b"".join(blocks[i] for i in sequence) for sequence in block_sequences]
    suffixes = [string[offset:] for string in strings for offset in range(len(string))]
    order = argsort_suffixes(
        *unpack(pa.array(strings, pa.binary())), np.arange(len(suffixes))
    )
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_matches_reference_on_edge_cases_and_injected_duplicates(spark):
    passage = make_prose("passage", 80)
    rows = [
        *make_edge_case_rows(),
        (1, "é" * 49 + "xy"),
        (2, "é" * 49 + "xy!"),
        (3, "é" * 49 + "x"),
        (4, "a" * 300_000),
        (5, f"{make_prose(5, 30)} {passage} {make_prose(6, 9)} {passage}"),
        (-6, f"{passage[:150]} {make_prose(7, 50)}"),
        (7, make_prose("long", 60_000)),
        (None, passage),
    ]
    result_df = deduplicate_substrings(make_df(spark, rows))
    assert_same_rows(result_df.drop("kept_text"), reference_substring_dedup(rows, 100))
    assert deduplicate_substrings(make_df(spark, [])).count() == 0


@pytest.mark.parametrize("min_bytes, max_bucket", [(1, 8192), (12, 2), (100, 3)])
def test_skewed_buckets_do_not_affect_results(
    spark, no_broadcasts, min_bytes, max_bucket
):
    line = make_prose("line", 40)
    rows = [
        (
            doc_id,
            f"{make_prose(doc_id, 20)}{line[: 60 + 3 * doc_id]}{make_prose(-doc_id, 20)}",
        )
        for doc_id in range(1, 40)
    ]
    result_df = deduplicate_substrings(
        make_df(spark, rows), min_bytes=min_bytes, max_bucket=max_bucket
    )
    assert_same_rows(
        result_df.drop("kept_text"), reference_substring_dedup(rows, min_bytes)
    )


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    result_df = deduplicate_substrings(
        make_df(spark, [(1, "abcé"), (2, "abcè!")]), min_bytes=4
    )
    assert (2, b"\xa8!", "�!") in collect_rows(
        result_df.select("doc_id", "kept_bytes", "kept_text")
    )


def test_passage_repeated_once_per_slice_does_not_skew_shuffle_keys(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SLICE_BYTES", 1_000)
    texts = [
        f"{make_prose(n, 300)} {make_prose('shared', 40)}".encode() for n in range(200)
    ]
    batch = pa.record_batch({"doc": range(200), "tie": [0] * 200, "text": texts})
    keys = pa.Table.from_batches(substring_dedup._assign_shuffle_keys(100, [batch]))[
        "anchor"
    ]
    assert np.unique_counts(keys.to_numpy()).counts.max() == 2


def test_sample_tables(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, size, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, size, n_removed, spans, kept_bytes in reference_substring_dedup(
            rows, 100
        )
    ]
    assert_same_rows(queries.substring_dedup_stats(spark, sample_dir), expected)
