import math
import re

import pytest
from pyspark.sql.functions import col

from cartage.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.llm.corpus import collect_rows, spark_hash, make_df
from tests.support.tables import assert_same_rows

RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "b.example.org", "/es/x"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/fr/"),
]


def make_labeled_urls(host_prefixes):
    keyword_labels = {
        "casino": True,
        "pills": True,
        "poker": True,
        "garden": False,
        "museum": False,
        "news": False,
    }
    return [
        (f"https://{prefix}{word}.test/{len(prefix)}", blocked)
        for prefix in host_prefixes
        for word, blocked in keyword_labels.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    urls = make_labeled_urls(["", "www.", "my-", "best", "m.top", "all"])
    examples = urls * 2 + [(None, True), ("x", None)]
    return train_url_model(
        spark.createDataFrame(examples, "url string, blocked boolean"), buckets=4096
    )


def reference_rule_match(url):
    _, separator, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if separator else "").groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda r: (len(str(r)), r.verdict == BLOCK), default=None
    )
    return host, path, rule and str(rule), rule.verdict if rule else ALLOW


def test_rules_match_reference_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG/",
        "http://org",
        "http://notorg/",
        "HTTP://A.Example.ORG/es/1?x=/en/#y",
        "http://b.example.org/es/xy",
        "http://ÉX.org/\nes/",
        "http://example.org/en/12",
        "http://example.org/EN/1",
        "http://example.org?/es/",
        "http://example.org:80/es/",
        "x?u=http://example.org/es/://z",
        "ftp://a.com/fr/",
        "http://example.org/es/" + "ü" * 200_000,
    ]
    rows = [*enumerate(urls), (3, "://"), (None, "http://a.org/")]
    untrained_model = train_url_model(
        spark.createDataFrame([], "url string, blocked boolean"), buckets=16
    )
    result_df = classify_urls(
        make_df(spark, rows, ("page_id", "url")), untrained_model, RULES
    )
    assert_same_rows(
        result_df.drop("block_probability"),
        [(page_id, *reference_rule_match(url)) for page_id, url in rows],
    )


def test_model_classifies_held_out_sites(spark, model):
    held_out = make_labeled_urls(["blog.", "cheap-", "zz9"])
    pages_df = make_df(
        spark, [(i, url) for i, (url, _) in enumerate(held_out)], ("page_id", "url")
    )
    verdicts = dict(
        collect_rows(classify_urls(pages_df, model).select("page_id", "verdict"))
    )
    assert [verdicts[i] == BLOCK for i in range(len(held_out))] == [
        blocked for _, blocked in held_out
    ]


def reference_probability(model, url):
    logit = model.intercept
    for field, part in zip((b"host", b"path"), reference_rule_match(url)):
        padded = f"^{part}$"
        ngrams = [
            padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
        ]
        buckets = [
            spark_hash(field, ngram.encode()) % len(model.weights) for ngram in ngrams
        ]
        logit += sum(model.weights[bucket] for bucket in buckets) / math.sqrt(
            max(len(ngrams), 1)
        )
    return 1 / (1 + math.exp(-logit))


def test_probabilities_match_reference(spark, model):
    urls = [
        None,
        "",
        "x://a",
        "http://ÉX.Casino.org/😀\n/poker?q=1",
        "a://b/" + "pills/" * 500,
    ]
    urls += [url for url, _ in make_labeled_urls(["blog.", "zz9"])]
    pages_df = make_df(spark, list(enumerate(urls)), ("page_id", "url"))
    actual = dict(
        classify_urls(pages_df, model).select("page_id", "block_probability").collect()
    )
    expected = {i: reference_probability(model, url) for i, url in enumerate(urls)}
    assert actual == pytest.approx(expected, abs=1e-4)


def test_model_can_block_on_path_features_alone(spark):
    topic_labels = {"casino": True, "pills": True, "garden": False, "museum": False}

    def make_examples(sites):
        return [
            (f"https://{s}.test/{s[0]}/{t}/", blocked)
            for s in sites
            for t, blocked in topic_labels.items()
        ]

    train_df = spark.createDataFrame(
        make_examples(["one", "two", "six"]), "url string, blocked boolean"
    )
    held_out = make_examples(["zebra", "quay"])
    pages_df = make_df(
        spark, [(i, url) for i, (url, _) in enumerate(held_out)], ("page_id", "url")
    )
    verdicts = sorted(
        classify_urls(pages_df, train_url_model(train_df, buckets=4096)).collect()
    )
    assert [row.verdict == BLOCK for row in verdicts] == [
        blocked for _, blocked in held_out
    ]


def test_rule_overrides_model(spark, model):
    pages_df = make_df(spark, [(1, "https://casino.test/")], ("page_id", "url"))
    (row,) = classify_urls(pages_df, model, [Rule(ALLOW, "test")]).collect()
    assert (row.verdict, row.block_probability > 0.5) == (ALLOW, True)


def test_classification_plan_has_no_shuffle_or_python_udf(spark, model):
    pages_df = spark.range(0).select(
        col("id").alias("page_id"), col("id").cast("string").alias("url")
    )
    result_df = classify_urls(pages_df, model, RULES)
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert result_df.count() == 0
