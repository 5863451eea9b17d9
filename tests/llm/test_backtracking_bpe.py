import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartage.llm import backtracking_bpe, queries
from cartage.llm.backtracking_bpe import MergeTable, WordBpe, decode, encode, round_trip
from tests.llm.corpus import make_edge_case_rows, make_prose, make_df
from tests.support.tables import assert_same_rows, read_rows


def get_vocabulary_path(name=queries.WORD_BPE_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def bpe():
    return WordBpe(get_vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_vocabulary_path()))


def reference_round_trip(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def assert_matches_library(bpe, library, texts):
    ids = bpe.encode(pa.array([text.encode() for text in texts], pa.binary()))
    actual = list(zip(ids.to_pylist(), bpe.decode(ids).cast(pa.string()).to_pylist()))
    assert actual == [reference_round_trip(library, text) for text in texts]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_backtracking_matches_reference_bpe(seed):
    """Random merges cover unreachable tokens and tokens with two derivations."""
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if pair not in merges and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    merge_table = MergeTable(list("abc"), merges)
    encode_word = merge_table.word_encoder()
    for _ in range(150):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
        assert [
            merge_table.tokens[n] for n in encode_word(word)
        ] == reference_bpe_merge(word, merges)


TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0　'aAsΣİ1é日😀.!<|",
    "é",
    "́",
    "'ll",
    "</w>",
    "가",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_matches_library_on_arbitrary_text(bpe, library, texts):
    assert_matches_library(bpe, library, texts)


def test_matches_library_on_unicode_characters_and_ascii_tokens(bpe, library):
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    words = [
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    ]
    texts = ["a".join(characters[i : i + 64]) for i in range(0, len(characters), 64)]
    assert_matches_library(
        bpe, library, [*texts, " ".join(words), "".join(words[:5000])]
    )


def test_matches_library_on_long_words_and_multi_chunk_texts(bpe, library, monkeypatch):
    monkeypatch.setattr(backtracking_bpe, "_CHUNK_BYTES", 100)
    texts = [
        "a" * 200_001,
        "",
        make_prose("windows", 900),
        "ha" * 5000 + " !" + "!" * 999,
        " ",
        "end",
    ]
    assert_matches_library(bpe, library, texts)


def test_round_trip_handles_edge_case_rows(spark, bpe, library):
    docs = make_df(spark, make_edge_case_rows())
    expected = [
        (doc_id, *reference_round_trip(library, text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(round_trip(docs, bpe), expected)
    assert_same_rows(decode(encode(docs, bpe), bpe), [row[::2] for row in expected])
    assert round_trip(docs.limit(0), bpe).isEmpty()


def test_skips_unknown_ids_and_replaces_invalid_utf8(spark, bpe, library):
    ids_df = spark.sql("VALUES (1, array(320, NULL, -1, 99999, 49407)), (2, NULL)")
    ids_df = ids_df.toDF("doc_id", "token_ids")
    assert_same_rows(decode(ids_df, bpe), [(1, "a</w> <|endoftext|>"), (2, "")])
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert_same_rows(
        encode(invalid_df, bpe), [(1, reference_round_trip(library, "a�")[0])]
    )


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(get_vocabulary_path("byte_bpe_50k.json"))


def test_checksums_match_library_on_sample_data(spark, sample_dir, library):
    def compute_checksums(text):
        ids, decoded = reference_round_trip(library, text)
        payloads = (" ".join(map(str, ids)), decoded)
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = [
        (doc["doc_id"], *compute_checksums(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.word_token_checksums(spark, sample_dir), expected)
