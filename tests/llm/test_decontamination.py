import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartage.llm import decontamination, queries
from cartage.llm.block_max_wand import InvertedIndex
from cartage.llm.decontamination import LeakCriteria, drop_contaminated, find_leaks
from tests.llm.corpus import make_edge_case_rows, make_prose, make_df
from tests.support.tables import assert_same_rows, read_rows

ITEM_COLUMNS = ("item_id", "question", "answer")


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 6), st.integers(0, 25)), st.integers(1, 8), max_size=90
    ),
    st.sets(st.integers(0, 7)),
    st.integers(1, 20),
    st.integers(1, 4),
)
def test_wand_matches_brute_force_scoring(postings, query, threshold, block_size):
    terms, items = (np.array([key[i] for key in postings], np.int64) for i in (0, 1))
    index = InvertedIndex(
        terms, items, np.array(list(postings.values()), float), block_size
    )
    scores = {
        item: math.fsum(postings.get((term, item), 0) for term in query)
        for item in range(26)
    }
    term_indices = index.look_up(np.array(list(query), np.int64))
    hits = index.search(term_indices[term_indices >= 0], threshold)
    assert list(hits) == [
        (item, score) for item, score in scores.items() if score >= threshold
    ]


@pytest.mark.parametrize("max_index_words", [150, 10**6])
def test_finds_injected_leaks_among_edge_case_rows(spark, max_index_words):
    questions = [make_prose(f"q{n}", size) for n, size in enumerate([30, 9, 300, 20])]
    answers = [make_prose("a0", 6), "forty two", None, make_prose("a3", 8)]
    items = [
        *zip(range(4), questions, answers),
        (4, None, None),
        (5, "", "no"),
        (6, "ba ce di", None),
    ]
    edited_words = questions[3].split()
    edited_words[7] = edited_words[14] = "changed"
    rows = [
        *make_edge_case_rows(),
        (1, f"{make_prose(1, 120)} {questions[0]} {answers[0]} {make_prose(2, 70)}"),
        (2, f"{make_prose(3, 9_000)}\n“{questions[0].upper().replace(' ', ',  ')}”"),
        (3, f"{questions[1]} Forty-two!"),
        (4, f"{questions[1]} Seven."),
        (5, " ".join(questions[2].split()[200:220])),
        (6, " ".join([*edited_words, answers[3]])),
        (7, " ".join(sorted(questions[0].split())) + " ba ce di no"),
    ]
    docs = make_df(spark, rows)
    items = make_df(spark, items, ITEM_COLUMNS)
    leaks = find_leaks(
        docs, items, answer_column="answer", max_index_words=max_index_words
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "answer_overlap", "longest_run"),
        [
            (1, 0, 1.0, 36),
            (2, 0, 0.0, 30),
            (3, 1, 1.0, 11),
            (5, 2, None, 20),
            (6, 3, 1.0, 13),
        ],
    )


SHORT_ITEMS = [
    (0, "Who wrote the novel Middlemarch?", "George Eliot"),
    (1, "长江发源于中国的哪一个省份？", "青海省"),
    (2, "Two words", None),
]


@pytest.mark.parametrize("in_windows", [False, True])
def test_finds_leaks_of_short_items_and_unsegmented_scripts(
    spark, monkeypatch, in_windows
):
    if in_windows:
        monkeypatch.setattr(decontamination, "CHUNK_BYTES", 16)
        monkeypatch.setattr(decontamination, "_PASSAGES_AT_ONCE", 1)
    rows = [
        (
            1,
            f"{make_prose(1, 253)} who wrote the novel 'Middlemarch'? GEORGE ELIOT. {make_prose(2, 90)}",
        ),
        (2, "Who wrote the novel Middlemarch? Nobody knows."),
        (3, "今天的问题是：长江发源于中国的哪一个省份?青海省就是答案。"),
        (4, "长江很长，中国的省份很多。"),
        (5, "two, words!"),
        (6, "More than two words."),
    ]
    items = make_df(spark, SHORT_ITEMS, ITEM_COLUMNS)
    leaks = find_leaks(make_df(spark, rows), items, answer_column="answer")
    actual = leaks.select("doc_id", "item_id", "longest_run")
    assert_same_rows(actual, [(1, 0, 7), (3, 1, 16), (5, 2, 2)])


def test_scores_match_reference_bm25(spark):
    def count_trigrams(text):
        words = re.findall(r"\w+", text)
        return Counter(zip(words, words[1:], words[2:]))

    texts = [
        f"{make_prose('shared', 9)} {make_prose(n, 8 * n + 8)} {make_prose('shared', 5)}"
        for n in range(4)
    ]
    term_freqs = list(map(count_trigrams, texts))
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term, tf):
        doc_freq = sum(term in item_tf for item_tf in term_freqs)
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return (
            math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf[term]
            * 2.2
            / (tf[term] + length_norm)
        )

    excerpts = [" ".join(text.split()[2:20]) for text in texts]
    items = make_df(spark, list(enumerate(texts)), ITEM_COLUMNS[:2])
    leaks = sorted(
        find_leaks(make_df(spark, list(enumerate(excerpts))), items).collect()
    )
    assert [leak[:2] for leak in leaks] == [(n, n) for n in range(4)]
    for leak, excerpt, tf in zip(leaks, excerpts, term_freqs):
        full_match_score = (
            sum(score_term(term, tf) for term in tf) / len(tf) * min(len(tf), 16)
        )
        score = sum(score_term(term, tf) for term in count_trigrams(excerpt))
        assert leak.score == pytest.approx(score / full_match_score)


def test_searching_50mb_text_keeps_peak_memory_under_300mb():
    postings = pa.table({"term": [1], "item": [0], "impact": [1.0]})
    detector = decontamination._LeakDetector(
        postings.select(["item"]), postings, LeakCriteria()
    )
    text = f"{make_prose(1, 10_000)} ".encode()
    batch = pa.record_batch({"id": [1], "text": [text * (50_000_000 // len(text))]})
    tracemalloc.start()
    assert not list(detector.leaks_in([batch]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 300e6


def test_drops_contaminated_docs_and_handles_empty_tables(spark):
    leak = make_prose("leak", 25)
    docs = make_df(
        spark, [(1, leak), (1, leak), (2, make_prose(2, 50)), (None, leak), (3, None)]
    )
    items, empty_items = (
        make_df(spark, rows, ITEM_COLUMNS) for rows in ([(None, leak, None)] * 2, [])
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,)])
    assert drop_contaminated(docs, empty_items).count() == 5
    assert find_leaks(make_df(spark, []), items).count() == 0


def test_leaks_match_ngram_overlap_on_sample_data(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = {
        item["item_id"]: extract_ngrams(item["text"])
        for item in read_rows(sample_dir, "benchmark")
    }
    docs = {
        doc["doc_id"]: extract_ngrams(doc["text"])
        for doc in read_rows(sample_dir, "documents")
    }
    leaks_by_doc = {
        doc_id: sorted(item for item in items if items[item] & ngrams)
        for doc_id, ngrams in docs.items()
    }
    assert any(leaks_by_doc.values())
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir),
        [(d, bool(i), i) for d, i in leaks_by_doc.items()],
    )
