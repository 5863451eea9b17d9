"""Detect training documents that contain benchmark items.

Spark builds a BM25 index of the test items, using word trigrams as terms. Every passage of every
document is run as a query against the index. Each item that reaches the score threshold is then
verified by measuring how much of its question and answer appears in the matching passages. The
corpus is never shuffled.

Text is compared as lowercase words with punctuation removed. In scripts written without spaces,
each character is treated as a word.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    explode,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from cartage.functions.columns import named, quoted, union_all
from cartage.llm.batches import (
    CHUNK_BYTES,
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
    release_memory_per_batch,
    iter_chunks,
    unpack,
    to_valid_utf8,
    iter_windows,
)
from cartage.llm.block_max_wand import InvertedIndex
from cartage.session import materialize, new_scratch_path
from cartage.skew import salted_join
from cartage.sources.storage import Location
from cartage.sources.store import task_filesystem

PASSAGE_WORDS, PASSAGE_STRIDE = 128, 64

_TERM_WORDS = 3
_OVERLAP_WORDS = 5
_K1, _B = 1.2, 0.75
# Scores are normalized so that matching a whole item, or this many terms of a longer one, gives 1.
_FULL_MATCH_TERMS = 16

_IS_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

# Half-open code point ranges for Thai and Lao, Myanmar, Khmer, and Japanese and Chinese.
_UNSPACED_SCRIPT_RANGES = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
)
# Half-open code point ranges for general, CJK and full-width punctuation.
_PUNCTUATION_RANGES = (0x2000, 0x2040, 0x3000, 0x3040, 0xFF00, 0xFF10, 0xFF1A, 0xFF21)

# Long texts are hashed in windows that end before whitespace or a Chinese character.
_WINDOW_END = re.compile(rb"[\s\xe4-\xe9]")
_PASSAGES_AT_ONCE = 1 << 12

_EVIDENCE_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "longest_run": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a retrieved item as leaked.

    An item is leaked if any of the following holds:

    - 5-grams shared with the document cover at least ``min_overlap`` of both the question and
      the answer, and at least ``min_words`` words in total.
    - The item and the document share at least ``min_run`` consecutive words.
    - The document contains the whole item verbatim. An item shorter than ``min_quoted_words``
      could be a common phrase, so it counts only if the document has no other words.
    """

    min_score: float = 0.35
    min_overlap: float = 0.5
    min_words: int = 8
    min_run: int = 13
    min_quoted_words: int = 4


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    question_column: str = "question",
    answer_column: str | None = None,
    max_index_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and leaked item, with both IDs and the match metrics.

    The metrics are the best passage's BM25 ``score``, ``question_overlap``, ``answer_overlap``
    (null if there is no answer) and the ``longest_run`` of shared words. An index of up to about
    ``max_index_words`` words is shipped with the tasks. A larger benchmark is written as shards
    that the tasks load. Each shard is searched using global term statistics, so sharding does not
    affect the result.

    Null or empty texts and items never match. Long texts are processed in windows and never
    truncated. Duplicate documents and items each produce their own rows, null IDs are passed
    through, other columns are dropped, and empty input produces an empty result.
    """
    question = named(question_column).cast("string")
    answer = named(answer_column).cast("string") if answer_column else lit("")
    hashed = items.select(
        named(item_id_column).alias("item_id"),
        monotonically_increasing_id().alias("item"),
        _hashed_ngrams(question, 1).alias("question"),
        _hashed_ngrams(answer, 1).alias("answer"),
        _hashed_ngrams(concat_ws(" ", question, answer), _TERM_WORDS).alias("terms"),
    )
    hashed = materialize(hashed, "test-items").filter(size("terms") > 0)
    n_items, n_terms = hashed.agg(F.count("*"), F.sum(size("terms"))).first()
    postings = materialize(
        _build_postings(hashed, n_items, (n_terms or 1) / max(n_items, 1)), "postings"
    )

    texts = docs.select(
        named(id_column).alias("id"), to_valid_utf8(named(text_column)).alias("text")
    )
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, "
        f"item_id {hashed.schema['item_id'].dataType.simpleString()}, "
        "score double, question_overlap double, answer_overlap double, longest_run long"
    )
    hashed = hashed.drop("terms")
    n_shards = math.ceil((n_terms or 1) / max_index_words)
    if n_shards == 1:
        searchers = [
            _LeakDetector(hashed.toArrow(), postings.toArrow(), criteria).leaks_in
        ]
    else:
        searchers = _build_shard_searchers(hashed, postings, criteria, n_shards)
    leaks = union_all(texts.mapInArrow(searcher, schema) for searcher in searchers)
    return leaks.toDF(id_column, item_id_column, *_EVIDENCE_SCHEMA.names)


def _build_shard_searchers(
    items: DataFrame, postings: DataFrame, criteria: LeakCriteria, n_shards: int
) -> list[Callable]:
    """Write the index shards and return a search function for each. The driver loads no shards."""
    shard_dir = Location(
        items.sparkSession, new_scratch_path(items.sparkSession, "index-shards")
    )
    shard = pmod(xxhash64("item"), n_shards)
    table_names = ("items", "postings")
    for name, df in zip(table_names, (items, postings)):
        sharded = df.withColumn("shard", shard).repartition("shard")
        sharded.write.partitionBy("shard").parquet((shard_dir / name).uri)
    filesystem, root = task_filesystem(shard_dir)

    def search_shard(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        paths = (f"{root}/{name}/shard={shard_id}" for name in table_names)
        tables = (pq.read_table(path, filesystem=filesystem) for path in paths)
        return _LeakDetector(*tables, criteria).leaks_in(batches)

    return [
        partial(search_shard, row[0])
        for row in items.select(shard).distinct().collect()
    ]


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    id_column: str = "doc_id",
    **options,
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` detects a benchmark item.

    All columns are preserved. Rows with the same ID, including null, are kept or dropped together.
    """
    leaks = find_leaks(docs, items, criteria, id_column=id_column, **options)
    ids = leaks.toDF("id", "item_id", *_EVIDENCE_SCHEMA.names).select("id").distinct()
    ids = materialize(ids, "contaminated")
    return docs.join(ids, docs[quoted(id_column)].eqNullSafe(ids["id"]), "left_anti")


def _build_postings(items: DataFrame, n_items: int, avg_length: float) -> DataFrame:
    """Return ``term``, ``item`` and ``impact``, the BM25 weight as a fraction of a full match."""
    term_freqs = (
        items.select(
            "item", size("terms").alias("length"), explode("terms").alias("term")
        )
        .groupBy("term", "item", "length")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    tf, df = col("tf"), col("df")
    idf = log1p((n_items - df + 0.5) / (df + 0.5))
    weight = (
        idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * col("length") / avg_length))
    )
    weighted = salted_join(term_freqs, doc_freqs, ["term"], "left").withColumn(
        "weight", weight
    )
    item_window = Window.partitionBy("item")
    full_match_score = avg("weight").over(item_window) * least(
        F.count("*").over(item_window), lit(_FULL_MATCH_TERMS)
    )
    return weighted.select(
        "term", "item", (col("weight") / full_match_score).alias("impact")
    )


def _hashed_ngrams(text: Column, n: int) -> Column:
    def hash_chunk(texts: pa.Array) -> pa.Array:
        words, offsets = _hash_words(texts)
        hashes, is_complete = _ngrams(words, offsets, n)
        return to_list_array(
            hashes[is_complete].view(np.int64), sizes_to_offsets(is_complete)[offsets]
        )

    return make_chunked_udf(hash_chunk, "array<long>")(to_valid_utf8(text))


def _ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`ngram_hashes`, treating a text of fewer than ``n`` words as one n-gram."""
    hashes, is_complete = ngram_hashes(words, offsets, n)
    is_short = (np.diff(offsets) > 0) & (np.diff(offsets) < n)
    first = offsets[:-1][is_short]
    last = offsets[1:][is_short] - 1
    hashes[first], is_complete[first] = mix64(words[first]) + words[last], True
    return hashes, is_complete


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    data, offsets = unpack(texts)
    hashes = [np.zeros(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for window in iter_windows(data, CHUNK_BYTES, _WINDOW_END):
        window_offsets = offsets.clip(window.start, window.stop) - window.start
        word_hashes, word_offsets = _hash_window_words(
            pack(data[window], window_offsets)
        )
        hashes.append(word_hashes)
        counts += np.diff(word_offsets)
    return np.concatenate(hashes), sizes_to_offsets(counts)


def _hash_window_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack(pc.utf8_lower(texts.cast(pa.large_string())))
    three_byte_starts = np.flatnonzero(data >> 4 == 0xE)
    high, middle, low = (data[three_byte_starts + i].astype(np.int32) for i in range(3))
    code_points = (high & 0xF) << 12 | (middle & 0x3F) << 6 | low & 0x3F

    def find_in_ranges(ranges: tuple[int, ...]) -> np.ndarray:
        return three_byte_starts[np.searchsorted(ranges, code_points, "right") % 2 == 1]

    # Also treat U+0080 to U+00BF as punctuation.
    in_word = _IS_WORD_BYTE[data]
    latin = np.flatnonzero(data == 0xC2)
    punct = find_in_ranges(_PUNCTUATION_RANGES)
    in_word[np.concatenate([latin, latin + 1, punct, punct + 1, punct + 2])] = False
    unspaced = find_in_ranges(_UNSPACED_SCRIPT_RANGES)
    starts, ends, _ = find_words(
        in_word, np.concatenate([offsets, unspaced, unspaced + 3])
    )
    return SubstringHashes(data).between(starts, ends), np.searchsorted(starts, offsets)


class _LeakDetector:
    """Searches a task's documents for the items in one benchmark shard."""

    def __init__(self, items: pa.Table, postings: pa.Table, criteria: LeakCriteria):
        self._items = items.sort_by("item").combine_chunks()
        self._criteria = criteria
        item_rows = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        self._index = InvertedIndex(
            postings["term"].to_numpy(), item_rows, postings["impact"].to_numpy()
        )

    def leaks_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_per_batch(batches):
            for chunk in iter_chunks(unpack(batch["text"])[1], CHUNK_BYTES):
                if leaks := list(self._verified(batch["text"][chunk])):
                    rows, items, evidence = map(list, zip(*leaks))
                    ids = [
                        batch["id"][chunk].take(rows),
                        self._items["item_id"].chunk(0).take(items),
                    ]
                    columns = pa.RecordBatch.from_pylist(
                        evidence, _EVIDENCE_SCHEMA
                    ).columns
                    yield pa.record_batch(
                        ids + columns, ["id", "item_id", *_EVIDENCE_SCHEMA.names]
                    )

    def _verified(self, texts: pa.Array) -> Iterator[tuple[int, int, dict]]:
        words, offsets = _hash_words(texts)
        words = words.view(np.int64)
        for (row, item), hits in self._retrieved(words, offsets).items():
            question, answer = (
                self._items[name][item].as_py() for name in ("question", "answer")
            )
            passages = [words[start:end] for _, start, end in hits]
            if evidence := _compute_leak_evidence(
                question, answer, passages, self._criteria
            ):
                yield row, item, evidence | {
                    "score": max(score for score, _, _ in hits)
                }

    def _retrieved(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Map each (text, item) pair to the score, start and end of every matching passage."""
        n_passages = np.maximum(
            1, 1 - (PASSAGE_WORDS - np.diff(offsets)) // PASSAGE_STRIDE
        )
        passage_offsets = sizes_to_offsets(n_passages)
        rows = parent_indices(passage_offsets)
        starts = (
            offsets[rows]
            + (np.arange(len(rows)) - passage_offsets[rows]) * PASSAGE_STRIDE
        )
        ends = np.minimum(starts + PASSAGE_WORDS, offsets[rows + 1])

        hits = defaultdict(list)
        for batch_start in range(0, len(rows), _PASSAGES_AT_ONCE):
            batch = slice(batch_start, batch_start + _PASSAGES_AT_ONCE)
            low, high = starts[batch][0], ends[batch][-1]
            window = words[low:high].view(np.uint64), offsets.clip(low, high) - low
            for i, item, score in self._searched(
                *window, starts[batch] - low, ends[batch] - low
            ):
                passage = batch_start + i
                hits[int(rows[passage]), item].append(
                    (score, starts[passage], ends[passage])
                )
        return hits

    def _searched(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """Query the index with each passage and yield (passage index, item, score) per hit."""
        index = self._index
        threshold = self._criteria.min_score
        trigrams, is_complete = _ngrams(words, offsets, _TERM_WORDS)
        terms = np.where(is_complete, index.look_up(trigrams.view(np.int64)), -1)
        term_ends = np.maximum(np.minimum(starts + 1, ends), ends - _TERM_WORDS + 1)

        # Vectorize WAND's first step across all passages, since most have no pivot.
        upper_bounds = np.append(index.ceilings, 0)[terms]
        cumulative_bounds = np.concatenate([[0], np.cumsum(upper_bounds)])
        has_pivot = (
            cumulative_bounds[term_ends] - cumulative_bounds[starts] >= threshold - 1e-6
        )
        for passage in np.flatnonzero(has_pivot):
            query = np.sort(terms[starts[passage] : term_ends[passage]])
            for item, score in index.search(
                query[run_start_mask(query) & (query >= 0)], threshold
            ):
                yield passage, item, score


def _compute_leak_evidence(
    question: list, answer: list, passages: list[np.ndarray], criteria: LeakCriteria
) -> dict | None:
    """Return the item's overlap metrics against the passages, or None if it is not leaked."""
    overlap_counts = [
        _count_overlapping_words(part, passages) for part in (question, answer)
    ]
    ratios = [
        count / len(part) if part else None
        for count, part in zip(overlap_counts, (question, answer))
    ]
    run = max(
        _longest_common_run(question + answer, passage.tolist()) for passage in passages
    )
    is_covered = all(ratio is None or ratio >= criteria.min_overlap for ratio in ratios)
    is_significant = run >= criteria.min_quoted_words or run == len(passages[0])
    is_verbatim = is_significant and run == len(question) + len(answer)
    if (
        is_verbatim
        or run >= criteria.min_run
        or is_covered
        and sum(overlap_counts) >= criteria.min_words
    ):
        return {
            "question_overlap": ratios[0],
            "answer_overlap": ratios[1],
            "longest_run": run,
        }
    return None


def _count_overlapping_words(part: list, passages: list[np.ndarray]) -> int:
    """Count the words of ``part`` covered by n-grams that also occur in a passage."""
    n = min(_OVERLAP_WORDS, len(part))

    def iter_ngrams(words: list) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(n)))

    ngrams = set(iter_ngrams(part))
    shared = {
        ngram
        for passage in passages
        for ngram in ngrams.intersection(iter_ngrams(passage.tolist()))
    }
    return len(
        {
            pos + k
            for pos, ngram in enumerate(iter_ngrams(part))
            if ngram in shared
            for k in range(n)
        }
    )


def _longest_common_run(item: list, passage: list) -> int:
    positions = defaultdict(list)
    for pos, word in enumerate(passage):
        positions[word].append(pos)
    longest, run_lengths = 0, {}
    for word in item:
        run_lengths = {
            pos: run_lengths.get(pos - 1, 0) + 1 for pos in positions.get(word, ())
        }
        longest = max(longest, *run_lengths.values(), 0)
    return longest
