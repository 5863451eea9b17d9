import base64
import hashlib
import os
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartage.llm import queries
from cartage.llm.byte_bpe import SPLIT_PATTERN, decode, encode, round_trip
from tests.llm.corpus import make_edge_case_rows, make_df
from tests.support.tables import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def bpe():
    return queries.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.BPE_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def encoded(bpe, texts):
    return bpe.encoder()(pa.array([text.encode() for text in texts], pa.binary()))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0 　's a1é日😀.") | st.text(), max_size=5))
def test_ids_and_offsets_match_reference(bpe, expected_ids, texts):
    ids = encoded(bpe, texts)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]
    starts, ends = (offsets.to_pylist() for offsets in bpe.character_offsets(ids))
    spans = [list(zip(*pair)) for pair in zip(starts, ends)]
    assert spans == [bpe.tokenizer.encode(text).offsets for text in texts]


def test_matches_tiktoken_on_assigned_code_points(bpe, expected_ids):
    characters = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f"{c}'s  {c}" for c in characters[i : i + 500])
        for i in range(0, len(characters), 500)
    ]
    assert encoded(bpe, texts).to_pylist() == list(map(expected_ids, texts))


def test_round_trip_handles_edge_case_rows(spark, bpe, expected_ids):
    rows = [
        *make_edge_case_rows(),
        (1, "<|endoftext|>"),
        (2, "a" * 20_000),
        (3, " " * 5_000 + "x"),
    ]
    tokens_df = encode(make_df(spark, rows), bpe, with_offsets=True)
    assert_same_rows(
        tokens_df.select("doc_id", "token_ids"),
        [(doc_id, expected_ids(text)) for doc_id, text in rows],
    )
    assert_same_rows(
        decode(tokens_df, bpe),
        [(doc_id, (text or "").encode(), text or "") for doc_id, text in rows],
    )
    assert round_trip(make_df(spark, []), bpe).count() == 0


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, bpe, expected_ids):
    ids = expected_ids("𒀀")
    rows = [(1, ids), (2, ids[:-1]), (3, None), (4, [None, -1, 10**6])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), bpe
    )
    assert_same_rows(
        decoded_df.drop("decoded_bytes"), [(1, "𒀀"), (2, "�"), (3, ""), (4, "�" * 3)]
    )


def test_checksums_match_tiktoken_on_sample_data(spark, sample_dir, expected_ids):
    def compute_checksums(doc):
        ids = expected_ids(doc["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_same_rows(
        queries.token_checksums(spark, sample_dir),
        map(compute_checksums, read_rows(sample_dir, "documents")),
    )
