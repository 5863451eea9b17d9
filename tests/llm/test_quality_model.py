import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartage.llm import quality_model, queries
from cartage.llm.batches import SubstringHashes
from cartage.llm.quality_model import (
    fit,
    extract_passage_features,
    score_documents,
    train_quality_model,
)
from tests.llm.corpus import make_edge_case_rows, make_prose, collect_rows, make_df
from tests.support.tables import read_rows


def extract_features(*texts):
    return extract_passage_features(
        pa.array([text.encode() for text in texts], pa.binary())
    )


def make_prose_with_junk(seed):
    """Generate ten prose passages and insert a spam passage at a seed-dependent position."""
    words = make_prose(seed, 640).split()
    offset = 64 * (seed % 10)
    return " ".join([*words[:offset], *["$$$ WIN!!"] * 32, *words[offset:]])


def test_gradients_match_finite_differences():
    bags = extract_features(make_prose(1, 200), "", make_prose_with_junk(2), "x")
    labels = np.array([1, 0, 0, 0.5])
    model = fit(bags, labels, steps=3)

    def compute_loss():
        scores = model.forward(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(bags, labels).items():
        direction = np.random.default_rng(0).normal(size=gradient.shape)
        base_loss = compute_loss()
        model.weights[name] += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-2, abs=1e-6
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", make_prose(1, 65), " ", "ab", "ab ab", make_prose(2, 64), ""]
    batched = extract_features(*texts)
    assert np.diff(batched.offsets).tolist() == [1, 2, 1, 1, 1, 1, 1]
    assert (
        batched.features
        == np.vstack([extract_features(text).features for text in texts])
    ).all()


def reference_features(text):
    data = text.encode()
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    n_passages = max(1, math.ceil(len(matches) / 64))
    trigrams = list(zip(words, words[1:], words[2:]))
    positions = range(len(words))
    passages = [
        [n for n in positions if n * n_passages // len(words) == k]
        for k in range(n_passages)
    ]
    boundaries = [
        0,
        *(matches[passage[0]].start() for passage in passages[1:]),
        len(data),
    ]
    for passage, start, end in zip(passages, boundaries, boundaries[1:]):
        hashers = (
            (SubstringHashes(np.frombuffer(words[n], np.uint8)), len(words[n]))
            for n in passage
        )
        buckets = Counter(
            int(hasher.between([0], [size])[0]) % 64 for hasher, size in hashers
        )
        classes = Counter(
            quality_model._CLASS_OF_BYTE[byte] for byte in data[start:end]
        )
        word_counts = [
            *(buckets[bucket] for bucket in range(64)),
            sum(n > 0 and words[n] == words[n - 1] for n in passage),
            len(passage) - len({words[n] for n in passage}),
            sum(n < len(trigrams) and trigrams[n] in trigrams[:n] for n in passage),
        ]
        yield [
            *(
                math.sqrt(classes[k] / max(end - start, 1))
                for k in range(quality_model._N_CLASSES)
            ),
            *(math.sqrt(count / max(len(passage), 1)) for count in word_counts),
            math.log1p(len(passage)),
            math.log1p(end - start),
        ]


def reference_score(model, passages):
    w, pooled, total = model.weights, 0, 0
    for features in passages:
        encoded = np.tanh(
            (features - model.mean) / model.spread @ w["encoder"] + w["encoder_bias"]
        )
        gated = np.tanh(encoded @ w["content"]) / (1 + np.exp(-encoded @ w["gate"]))
        weight = math.exp(gated @ w["attention"])
        pooled = pooled + weight * encoded
        total = total + weight
    return 1 / (1 + math.exp(-(pooled / total @ w["output"] + w["output_bias"].item())))


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_features_and_scores_match_reference(monkeypatch, chunk_bytes):
    monkeypatch.setattr(quality_model, "CHUNK_BYTES", chunk_bytes)
    texts = [
        "",
        " x x\n",
        make_prose_with_junk(3),
        "x x x x",
        " ",
        f"{make_prose(1, 70)} {make_prose(1, 70)}",
        "",
    ]
    bags = extract_features(*texts)
    expected = [np.array(list(reference_features(text))) for text in texts]
    np.testing.assert_allclose(bags.features, np.vstack(expected), rtol=1e-6)
    model = fit(bags, np.arange(len(texts)) % 2, steps=5)
    expected_scores = [reference_score(model, passages) for passages in expected]
    np.testing.assert_allclose(model.forward(bags).scores, expected_scores, rtol=1e-4)


def test_scoring_50mb_text_keeps_peak_memory_under_300mb():
    model = fit(extract_features("a", "b"), np.arange(2), steps=1)
    text = f"{make_prose(1, 10_000)} ".encode()
    texts = pa.array([text * (50_000_000 // len(text))])
    tracemalloc.start()
    model.forward(extract_passage_features(texts))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 300e6


def test_junk_passage_gets_highest_attention_weight(spark):
    rows = [
        (
            doc_id,
            make_prose_with_junk(doc_id) if doc_id % 2 else make_prose(doc_id, 704),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    docs = make_df(spark, rows)
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    holdout_df = docs.filter("doc_id >= 300")
    assert all(
        (score > 0.5) == (doc_id % 2 == 0)
        for doc_id, score in collect_rows(score_documents(holdout_df, model))
    )
    attention_rows = collect_rows(
        holdout_df.filter("doc_id % 2 = 1").select("doc_id", model.attention(docs.text))
    )
    assert all(np.argmax(weights) == doc_id % 10 for doc_id, weights in attention_rows)

    scores = collect_rows(score_documents(make_df(spark, make_edge_case_rows()), model))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(
        make_df(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    scores = collect_rows(score_documents(make_df(spark, make_edge_case_rows()), model))
    assert {score for _, score in scores} == {0.5}
    assert score_documents(make_df(spark, []), model).count() == 0


def test_holdout_accuracy_on_sample_data(spark, sample_dir):
    actual = collect_rows(queries.quality_scores(spark, sample_dir))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_holdout, _, _ in actual
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, is_holdout, _, predicted in actual
        if is_holdout and doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
