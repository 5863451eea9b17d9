import functools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cartage.llm import queries
from cartage.llm.batches import StringMemoizer
from cartage.llm.token_counts import (
    SCORE_SCALE,
    WORD_BOUNDARY_MARKER,
    UnigramModel,
    count_tokens,
    load_sentencepiece_scores,
)
from tests.llm.corpus import make_edge_case_rows, collect_rows, make_df
from tests.support.tables import assert_same_rows, read_rows

SCORES = {
    WORD_BOUNDARY_MARKER: -2,
    "a": -3,
    "b": -3,
    "ab": -6,
    WORD_BOUNDARY_MARKER + "ba": -4,
    "ce": -2.5,
    "ñé": -1,
    "ace": -9,
}


def reference_token_count(word, scores):
    """Count the tokens in a single word with Viterbi, minimizing (negated score, token count)."""
    data = WORD_BOUNDARY_MARKER.encode() + word
    best = [(0, 0)]
    piece_costs = {piece.encode(): -score for piece, score in scores.items()}
    for end in range(1, len(data) + 1):
        starts = range(max(0, end - 16), end)
        transitions = [
            (start, piece_costs[data[start:end]])
            for start in starts
            if data[start:end] in piece_costs
        ]
        transitions.append((end - 1, max(piece_costs.values(), default=0) + 10))
        best.append(
            min(
                (best[start][0] + cost, best[start][1] + 1)
                for start, cost in transitions
            )
        )
    return best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé" + WORD_BOUNDARY_MARKER, min_size=1, max_size=4),
        st.integers(-6, -1),
    ),
    st.lists(st.text("abcé", min_size=1, max_size=9), max_size=12),
)
def test_trie_matches_reference_viterbi(scores, words):
    words = [word.encode() for word in words]
    cached_count = StringMemoizer(UnigramModel(scores).count_words, capacity=3)
    for batch in (words, words[::-1], []):
        expected = [reference_token_count(word, scores) for word in batch]
        assert cached_count(pa.array(batch, pa.binary())).to_pylist() == expected


@pytest.mark.parametrize("n_words", [1, 16, 17, 60])
def test_deep_trie_branches_match_reference_viterbi(n_words):
    rng = random.Random(n_words)

    def random_word(n_pieces):
        return "".join(
            rng.choices(["a", "b", "ce", "ñé", "ace", "x"], k=n_pieces)
        ).encode()

    prefix = random_word(50)
    words = [
        prefix[: rng.randint(40, 90)] + random_word(rng.randint(0, 200))
        for _ in range(n_words)
    ]
    counts = UnigramModel(SCORES).count_words(pa.array(words, pa.binary()))
    assert counts.to_pylist() == [reference_token_count(word, SCORES) for word in words]


def test_megabyte_pretoken_is_not_truncated():
    counts = UnigramModel(SCORES).count_words(pa.array([b"ab" * 500_000]))
    assert counts.to_pylist() == [500_001]


def test_token_count_per_pretoken_can_exceed_24_bits():
    counts = UnigramModel(SCORES).count_words(pa.array([b"x" * 17_000_002]))
    assert counts.to_pylist() == [17_000_003]


def test_counts_match_reference_on_edge_cases(spark):
    rows = [*make_edge_case_rows(), (1, "ab" * 2_000)]
    cached_count = functools.cache(lambda word: reference_token_count(word, SCORES))
    doc_words = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    expected = [
        (doc_id, len(words), sum(map(cached_count, words)))
        for doc_id, words in doc_words
    ]
    assert_same_rows(count_tokens(make_df(spark, rows), UnigramModel(SCORES)), expected)
    assert count_tokens(make_df(spark, []), UnigramModel(SCORES)).count() == 0


def test_sample_tables_match_tokenizers_library(spark, sample_dir):
    scores = load_sentencepiece_scores(
        Path(os.environ["TOKENIZER_DIR"], queries.UNIGRAM_MODEL_FILE)
    )
    # A small per-token penalty breaks ties in favor of fewer tokens, matching count_tokens.
    pieces = [
        (piece, round(score * SCORE_SCALE) / SCORE_SCALE - 1e-6)
        for piece, score in scores.items()
    ]
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", -99.0) for byte in range(256)),
        *pieces,
    ]
    unigram = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True)).model
    cached_count = functools.cache(
        lambda word: len(unigram.tokenize(WORD_BOUNDARY_MARKER + word))
    )
    expected = {
        doc["doc_id"]: sum(map(cached_count, doc["text"].split()))
        for doc in read_rows(sample_dir, "documents")
    }
    actual = collect_rows(queries.unigram_token_counts(spark, sample_dir))
    assert {doc_id: n_tokens for doc_id, _, n_tokens in actual} == expected
