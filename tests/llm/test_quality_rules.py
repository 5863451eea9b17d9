import re
from collections import Counter

from cartage.llm import queries
from cartage.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import make_edge_case_rows, make_prose, collect_rows, make_df
from tests.support.tables import assert_same_rows, read_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "a\n\na\n \n \na\r\na",
        "#<*> é😀|",
    ]
    rows = [
        *enumerate(texts),
        (7, make_prose(1, 40_000) + " " + make_prose(1, 500)),
        *make_edge_case_rows(),
    ]
    assert_same_rows(
        apply_quality_rules(make_df(spark, rows)).select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert apply_quality_rules(make_df(spark, [])).count() == 0


def test_filters_lines_before_documents(spark):
    body = make_prose(2, 100)
    low_quality_lines = [
        "Home",
        "News | Sport | Weather",
        "All rights reserved.",
        "no stop here",
        "BUY!! IT!! NOW!!",
    ]
    rows = [
        (1, body),
        (2, "\n".join([*low_quality_lines, "", body])),
        (3, "\n".join([*low_quality_lines, make_prose(3, 8)])),
        (4, None),
    ]
    line_count_columns = [
        "n_boilerplate_lines",
        "n_navigation_lines",
        "n_punctuation_lines",
    ]
    result_df = apply_quality_rules(make_df(spark, rows)).select(
        "doc_id", "base_failed", "kept", *line_count_columns, "clean_text"
    )
    assert_same_rows(
        result_df,
        [
            (1, False, True, 0, 0, 0, body),
            (2, False, True, 1, 2, 2, "\n" + body),
            (3, False, False, 1, 2, 2, make_prose(3, 8)),
            (4, True, False, 0, 0, 0, ""),
        ],
    )


def test_navigation_keyword_in_non_latin_text_is_not_flagged(spark):
    expected_by_line = {
        "Введите слово search в поле и нажмите кнопку рядом с ним сейчас.": 0,
        "请点击 home 返回首页。": 0,
        "» Search «": 1,
    }
    result_df = apply_quality_rules(make_df(spark, list(enumerate(expected_by_line))))
    assert_same_rows(
        result_df.select("doc_id", "n_navigation_lines"),
        enumerate(expected_by_line.values()),
    )


def test_sample_tables(spark, sample_dir):
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = collect_rows(result_df.select(*BASE_COLUMNS, "kept"))
    documents = read_rows(sample_dir, "documents")
    assert_same_rows(
        [row[:-1] for row in actual],
        [reference_quality_metrics(d["doc_id"], d["text"]) for d in documents],
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    label_matches = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in actual
        if doc_id in labels and not failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
