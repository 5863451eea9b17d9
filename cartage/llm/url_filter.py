"""Allow or block URLs using explicit rules, falling back to a trained model if no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Inference is
one projection of built-in functions with literal weights, so it needs no shuffle or Python UDF.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from cartage.functions.columns import named, with_cached_column
from cartage.llm.expressions import ascii_lower, collection_literal, let, find_matches

ALLOW, BLOCK = "allow", "block"

_NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = collection_literal(self.weights.round(5).tolist(), "array<double>")

        def compute_margin(buckets: Column) -> Column:
            weight_sum = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return weight_sum / sqrt(greatest(size(buckets), lit(1)))

        features = (
            _ngram_buckets(host, "host", len(self.weights)),
            _ngram_buckets(path, "path", len(self.weights)),
        )
        logit = sum(
            (let(indices, compute_margin) for indices in features), lit(self.intercept)
        )
        return 1 / (1 + exp(-logit))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, both empty if null or missing ``://``."""
    url = coalesce(url.cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host), path


def train_url_model(
    labelled_urls: DataFrame,
    *,
    url_column: str = "url",
    label_column: str = "blocked",
    buckets: int = 1 << 15,
    max_examples: int = 20_000,
    max_url_chars: int = 2_048,
    l2: float = 1e-4,
) -> UrlModel:
    """Train the model on labelled URLs, where a label of true or 1 means blocked.

    Spark extracts the features. Training runs on the driver, using up to ``max_examples`` distinct
    examples sampled by hash from URLs of at most ``max_url_chars`` characters. Rows with a null
    URL or label are ignored. Class weights are balanced, regardless of class size. With no
    training examples, the model allows every URL.
    """
    url = named(url_column).cast("string")
    label = named(label_column).cast("boolean")
    host, path = extract_host_and_path(col("url"))
    examples = (
        labelled_urls.select(url.alias("url"), label.alias("label"))
        .filter(col("label").isNotNull() & (length("url") <= max_url_chars))
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(max_examples)
        .select(
            _ngram_buckets(host, "host", buckets),
            _ngram_buckets(path, "path", buckets),
            "label",
        )
        .collect()
    )
    return _fit(examples, buckets, l2)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    a URL is blocked when its probability exceeds ``threshold``. Null or malformed URLs get an empty
    host and path and are scored by the intercept alone. URLs are never truncated. Duplicate rows
    and null ids are preserved, other columns are dropped, and empty input produces empty output.
    """
    host, path = extract_host_and_path(named(url_column))
    parsed = pages.select(
        named(id_column).alias("id"), host.alias("host"), path.alias("path")
    )
    host, path = col("host"), col("path")
    scored = with_cached_column(
        parsed, "probability", model.block_probability(host, path)
    )
    rule = _longest_matching_rule(rules, host, path)
    model_verdict = when(col("probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("rule", rule).select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        col("probability").alias("block_probability"),
    )


def _longest_matching_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda r: (-len(str(r)), r.verdict != BLOCK, r)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict!r}"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(when(is_match, rule_struct))
    return coalesce(*match_exprs, lit(None).cast("struct<name:string,verdict:string>"))


def _ngram_buckets(url_part: Column, field: str, buckets: int) -> Column:
    """Return the hash bucket of each n-gram in a host or path padded with boundary markers."""
    padded = concat(lit("^"), url_part, lit("$"))
    # Consume a full character per match, or Java would resume in the middle of a surrogate pair.
    ngrams = concat(
        *(find_matches(padded, f"(?s)(?=(.{{{n}}})).", 1) for n in _NGRAM_SIZES)
    )
    return transform(
        ngrams, lambda ngram: pmod(xxhash64(lit(field), ngram), buckets).cast("int")
    )


def _fit(examples: list, buckets: int, l2: float, steps: int = 300) -> UrlModel:
    """Minimise the regularised log loss using Nesterov's accelerated gradient descent."""
    if not examples:
        return UrlModel(np.zeros(buckets), -1.0)
    # Model the intercept as an extra bucket present in every example.
    fields = [field for host, path, _ in examples for field in (host, path, [buckets])]
    sizes = np.array([len(field) for field in fields])
    column = np.concatenate([np.array(field, np.int32) for field in fields])
    row = np.repeat(np.arange(len(fields)) // 3, sizes)
    value = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    labels = np.array([label for *_, label in examples], int)
    sample_weights = 1 / (2 * np.bincount(labels)[labels])

    weights = lookahead = np.zeros(buckets + 1)
    for step in range(steps):
        logits = np.bincount(row, value * lookahead[column], len(labels))
        errors = ((1 + np.tanh(logits / 2)) / 2 - labels) * sample_weights
        gradient = (
            np.bincount(column, value * errors[row], buckets + 1) + l2 * lookahead
        )
        previous_weights = weights
        weights = lookahead - gradient
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return UrlModel(weights[:-1], float(weights[-1]))
