"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded and
weighted by a gated attention network, and the weighted sum of their encodings is scored. Long
texts therefore need no truncation, and the model learns which passages matter. Scoring is a
single pass over Arrow batches with no shuffle.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from cartage.functions.columns import named
from cartage.llm.batches import (
    CHUNK_BYTES,
    IS_SPACE,
    SubstringHashes,
    run_start_mask,
    find_words,
    to_list_array,
    mix64,
    ngram_hashes,
    sizes_to_offsets,
    parent_indices,
    pack,
    make_chunked_udf,
    concat_ranges,
    iter_chunks,
    unpack,
    to_utf8,
    iter_windows,
)

PASSAGE_WORDS = 64

# Byte classes for frequency features. Unlisted bytes fall into one extra catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = np.array(
    [
        next((k for k, members in enumerate(_BYTE_CLASSES, 1) if b in members), 0)
        for b in range(256)
    ],
    np.uint8,
)
_WORD_BUCKETS = 64
_N_FEATURES = _N_CLASSES + _WORD_BUCKETS + 5

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64


class PassageBags(NamedTuple):
    """A feature matrix with one row per passage, and the offsets of each document's passages."""

    features: np.ndarray
    offsets: np.ndarray


class _Activations(NamedTuple):
    """Per-layer outputs of a forward pass."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the mean and scale (``spread``) used to standardise the inputs."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the predicted probability of label 1. Null text is treated as empty."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.forward(extract_passage_features(texts)).scores, pa.float64()
            )

        return make_chunked_udf(score_chunk, "double")(to_utf8(text))

    def attention(self, text: Column) -> Column:
        """Return per-passage attention weights, which show the passages that drive the score."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            bags = extract_passage_features(texts)
            return to_list_array(self.forward(bags).attention, bags.offsets)

        return make_chunked_udf(compute_attention, "array<double>")(to_utf8(text))

    def forward(self, bags: PassageBags) -> _Activations:
        w = self.weights
        bag_idx = parent_indices(bags.offsets)
        starts = bags.offsets[:-1]
        inputs = (bags.features - self.mean) / self.spread
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        energy = (content * gate) @ w["attention"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return _Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss by backpropagation."""
        w = self.weights
        bag_idx = parent_indices(bags.offsets)
        acts = self.forward(bags)
        d_logit = (acts.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, w["output"])[bag_idx]
        d_energy = acts.attention * (
            (acts.encoded - acts.pooled[bag_idx]) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_energy, w["attention"])
        d_content = d_gated * acts.gate * (1 - acts.content**2)
        d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
        d_encoded = acts.attention[:, None] * d_pooled
        d_encoded += d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoded *= 1 - acts.encoded**2
        return {
            "encoder": acts.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": acts.encoded.T @ d_content,
            "gate": acts.encoded.T @ d_gate,
            "attention": (acts.content * acts.gate).T @ d_energy,
            "output": acts.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_documents: int = 5_000,
    max_passages: int = 100_000,
    steps: int = 1_500,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, using only their text as input.

    Executors extract features from a sample selected by id hash. The sample is capped at
    ``max_documents`` complete documents and ``max_passages`` total passages, and excludes any
    document with more than a tenth of ``max_passages``. Training runs on the driver and is
    deterministic for a given sample.

    Null ids, null labels and labels with no matching document are ignored; duplicate labels are
    averaged. If the training set is empty, every text scores 0.5.
    """
    texts = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    sampled_labels = (
        labels.select(
            named(id_column).alias("id"),
            named(label_column).cast("double").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )

    def extract_packed_features(chunk: pa.Array) -> pa.Array:
        bags = extract_passage_features(chunk)
        sizes = np.diff(bags.offsets)
        within_limit = sizes <= max_passages / 10
        eligible_features = bags.features[np.repeat(within_limit, sizes)]
        return pack(
            eligible_features.ravel(),
            sizes_to_offsets(sizes * within_limit) * 4 * _N_FEATURES,
        )

    features = make_chunked_udf(extract_packed_features, "binary")(to_utf8(col("text")))
    n_passages = octet_length("features") / (4 * _N_FEATURES)
    cumulative_window = Window.orderBy(xxhash64("id"), "id", "features").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", features.alias("features"))
        .withColumn("used", F.sum(n_passages).over(cumulative_window))
        .filter((n_passages > 0) & (col("used") <= max_passages))
        .select("used", "label", "features")
        .toArrow()
        .sort_by("used")
    )
    data, offsets = unpack(sample["features"].combine_chunks())
    bags = PassageBags(
        data.view(np.float32).reshape(-1, _N_FEATURES), offsets // (4 * _N_FEATURES)
    )
    return fit(bags, sample["label"].to_numpy(), steps)


def score_documents(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and quality ``score`` of each row.

    Null or empty text is scored as one passage with no words. Long texts are processed without
    truncation, in windows that end at whitespace. Duplicate rows and null ids are preserved,
    other columns are dropped, and empty input returns an empty DataFrame.
    """
    return docs.select(named(id_column), model.score(named(text_column)).alias("score"))


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and extract features.

    The features are the relative frequencies of byte classes and word hash buckets, three
    repetition metrics, and the passage length in words and bytes.
    """
    data, offsets = unpack(texts)
    starts, hashes = _hash_words(data, offsets)
    word_offsets = np.searchsorted(starts, offsets.astype(starts.dtype))
    n_words = np.diff(word_offsets)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bag_offsets = sizes_to_offsets(n_passages)

    bag_idx = parent_indices(bag_offsets)
    words_before = -(
        -(np.arange(len(bag_idx)) - bag_offsets[bag_idx])
        * n_words[bag_idx]
        // n_passages[bag_idx]
    )
    word_bounds = np.append(word_offsets[bag_idx] + words_before, len(hashes))
    byte_bounds = starts[word_bounds].astype(np.int64)
    byte_bounds[bag_offsets] = offsets
    del starts

    def compute_trigram_keys(chunk: slice) -> np.ndarray:
        chunk_hashes = hashes[chunk.start : chunk.stop + 2]
        doc_offsets = (word_offsets - chunk.start).clip(0, len(chunk_hashes))
        trigrams, in_bounds = ngram_hashes(chunk_hashes, doc_offsets, 3)
        # Key trigrams that overrun their text by position so they do not count as duplicates.
        trigrams[~in_bounds] = chunk.start + np.flatnonzero(~in_bounds)
        return (trigrams + mix64(parent_indices(doc_offsets)))[
            : chunk.stop - chunk.start
        ]

    repeats_previous = ~run_start_mask(hashes)
    repeats_previous[word_offsets[:-1][n_words > 0]] = False
    repeats_trigram = _duplicate_mask(compute_trigram_keys, len(hashes))
    features = np.empty((len(bag_idx), _N_FEATURES), np.float32)
    for rows in iter_chunks(byte_bounds, CHUNK_BYTES):
        byte_pos, word_pos = (
            bounds[rows.start : rows.stop + 1] for bounds in (byte_bounds, word_bounds)
        )
        word_arrays = (
            arr[word_pos[0] : word_pos[-1]]
            for arr in (hashes, repeats_previous, repeats_trigram)
        )
        sizes = np.diff(byte_pos), np.diff(word_pos)
        features[rows] = _compute_features(
            data[byte_pos[0] : byte_pos[-1]], *sizes, *word_arrays
        )
    return PassageBags(features, bag_offsets)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word start offsets, with ``len(data)`` appended, and the word hashes."""
    starts, hashes = [], [np.zeros(0, np.uint64)]
    for window in iter_windows(data, CHUNK_BYTES):
        words = find_words(~IS_SPACE[data[window]], offsets - window.start)
        starts.append((words.starts + window.start).astype(np.uint32))
        hashes.append(SubstringHashes(data[window]).between(words.starts, words.ends))
    return np.concatenate([*starts, np.uint32([len(data)])]), np.concatenate(hashes)


def _compute_features(
    data: np.ndarray,
    byte_counts: np.ndarray,
    word_counts: np.ndarray,
    hashes: np.ndarray,
    repeats_previous: np.ndarray,
    repeats_trigram: np.ndarray,
) -> np.ndarray:
    """Compute byte-level and word-level features for a chunk of consecutive passages."""
    n_passages = len(byte_counts)
    passage_idx = parent_indices(sizes_to_offsets(word_counts))

    def sqrt_frequencies(
        bins: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(bins, minlength=n_passages * n_bins).reshape(
            n_passages, n_bins
        )
        return np.sqrt(counts / np.maximum(totals, 1)[:, None])

    repeats_word = _duplicate_mask(
        lambda chunk: hashes[chunk] + mix64(passage_idx[chunk]), len(hashes)
    )
    repeat_masks = repeats_previous, repeats_word, repeats_trigram
    byte_bins = (
        np.repeat(np.arange(n_passages) * _N_CLASSES, byte_counts)
        + _CLASS_OF_BYTE[data]
    )
    word_bins = passage_idx * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).astype(np.int64)
    return np.column_stack(
        [
            sqrt_frequencies(byte_bins, _N_CLASSES, byte_counts),
            sqrt_frequencies(word_bins, _WORD_BUCKETS, word_counts),
            *(
                sqrt_frequencies(passage_idx[mask], 1, word_counts)
                for mask in repeat_masks
            ),
            np.log1p(word_counts),
            np.log1p(byte_counts),
        ]
    )


def _duplicate_mask(get_keys: Callable[[slice], np.ndarray], count: int) -> np.ndarray:
    """Flag which of ``count`` keys occurred earlier. Positions are packed into the low bits."""
    index_bits = count.bit_length()
    keys = np.empty(count, np.uint64)
    is_duplicate = np.zeros(count, bool)
    chunks = [
        slice(i, min(i + CHUNK_BYTES, count)) for i in range(0, count, CHUNK_BYTES)
    ]
    for chunk in chunks:
        positions = np.arange(chunk.start, chunk.stop, dtype=np.uint64)
        keys[chunk] = mix64(get_keys(chunk)) >> index_bits << index_bits | positions
    keys.sort()
    for chunk in chunks:
        chunk_keys = keys[chunk.start : chunk.stop + 1]
        is_duplicate[
            chunk_keys[~run_start_mask(chunk_keys >> index_bits)]
            & ((1 << index_bits) - 1)
        ] = True
    return is_duplicate


def fit(
    bags: PassageBags, labels: np.ndarray, steps: int, weight_decay: float = 0.1
) -> QualityModel:
    """Train on random mini-batches of bags using Adam with decoupled weight decay (AdamW)."""
    rng = np.random.default_rng(0)
    shapes = {
        "encoder": (_N_FEATURES, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "attention": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(s[0]), s) for name, s in shapes.items()
    }
    weights |= {
        "encoder_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    if not len(labels):
        return QualityModel(weights, np.zeros(_N_FEATURES), np.ones(_N_FEATURES))

    features = bags.features
    model = QualityModel(
        weights, features.mean(axis=0, dtype=float), features.std(axis=0) + 0.1
    )
    moment1, moment2 = ({name: 0.0 for name in weights} for _ in range(2))
    sizes = np.diff(bags.offsets)
    for step in range(1, steps + 1):
        bag_idx = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = PassageBags(
            features[concat_ranges(bags.offsets[bag_idx], sizes[bag_idx])],
            sizes_to_offsets(sizes[bag_idx]),
        )
        lr = 0.01 * (1 - (step - 1) / steps)
        for name, gradient in model.gradients(batch, labels[bag_idx]).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
            moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
            scale = np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= lr * (
                moment1[name] / (1 - 0.9**step) / scale + weight_decay * weights[name]
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
