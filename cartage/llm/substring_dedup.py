"""Remove duplicate substrings from a corpus using suffix sorting.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the substring one
third as long with the smallest rolling hash. Equal windows have equal anchors, so suffixes can be
bucketed by anchor without separating matching windows. The steps are:

1. Group consecutive windows that share an anchor into *runs*. Shuffle only each run's hash and
   position to find repeated anchors. Only those candidate runs can contain duplicates.
2. Extract the bytes of each candidate run as a *segment* and deduplicate segments before the
   shuffle, keeping the earliest. Split oversized buckets by the bytes around the anchor, down to
   whole windows if needed, so even a passage shared by a third of the corpus is not a hot key.
3. Sort the suffixes of the remaining, highly repetitive data using prefix-free parsing. Compare
   adjacent windows byte for byte to find the first occurrence of each.
4. Treat all other candidate windows as duplicates and remove the bytes they cover.

Hashes are only used to group candidates, so collisions affect runtime but not results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cartage.functions.columns import named, union_all
from cartage.llm.batches import (
    CHUNK_BYTES,
    SubstringHashes,
    run_start_mask,
    list_offsets,
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    iter_chunks,
    unpack,
    to_utf8,
    rebatch_by_key,
)
from cartage.llm.prefix_free import argsort_suffixes
from cartage.session import materialize, materialize_with_counts, settings
from cartage.skew import salted_join

# Columns that identify and order documents. The tiebreaker is 0 unless the id is null or repeated.
_DOCUMENT_KEY_COLUMNS = ["doc", "tie"]
_SPANS_SCHEMA = "array<struct<start:long,end:long>>"
_MAX_ID = 2**63 - 1

# Each step is materialized, so its shuffle files can be deleted once its table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SLICE_BYTES = 256 << 10
_BANDS_PER_SPLIT = 8
# Approximate number of recently seen anchors cached per task.
_ANCHOR_CACHE_SIZE = 1 << 21


def deduplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket: int = 8_192,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    "Earlier" means in a document with a smaller integer id, or at a lower offset in the same one.
    Matches are found in the original input, may overlap, and never cross documents. Buckets with
    more than ``max_bucket`` segments are split further, which does not affect the result.

    Returns each row's id, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte spans,
    ``kept_bytes`` and ``kept_text``, which has U+FFFD where a span boundary split a character.

    Null text is treated as empty, and text is never truncated. Null ids sort last. Different texts
    with the same id are ordered by hash; rows with the same id and text count as one document and
    get the same result. Other columns are dropped, and empty input produces empty output.
    """
    if not 1 <= min_bytes < 1 << 16:
        raise ValueError("min_bytes must be between 1 and 65,535")
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        texts = _assign_document_keys(docs, id_column, text_column)
        candidate_runs = materialize(
            _runs_with_repeated_anchor(texts, min_bytes), "suspect-runs"
        )
        segments = _extract_segments(
            texts.join(candidate_runs, _DOCUMENT_KEY_COLUMNS), min_bytes
        )
        first_runs = _find_first_occurrences(
            _assign_buckets(segments, min_bytes, max_bucket), min_bytes
        )
        duplicate_spans = materialize(
            _find_duplicate_spans(candidate_runs, first_runs, min_bytes),
            "repeated-spans",
        )

    text, spans = col("text"), col("spans")
    deduplicated_text = arrow_udf(_remove_spans, "binary")(
        to_utf8(when(spans.isNotNull(), text)), spans
    )
    cleaned = texts.join(duplicate_spans, _DOCUMENT_KEY_COLUMNS, "left").select(
        "id",
        length(text).cast("long").alias("n_bytes"),
        coalesce(spans, array().cast(_SPANS_SCHEMA)).alias("removed"),
        when(spans.isNull(), text).otherwise(deduplicated_text).alias("kept_bytes"),
    )
    return cleaned.select(
        col("id").alias(id_column),
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        "removed",
        "kept_bytes",
        make_valid_utf8(col("kept_bytes").cast("string")).alias("kept_text"),
    )


def _assign_document_keys(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        named(id_column).alias("id"),
        coalesce(named(id_column).cast("long"), lit(_MAX_ID)).alias("doc"),
        to_utf8(named(text_column)).alias("text"),
    )
    duplicate_ids = materialize(
        texts.groupBy("doc").count().filter("count > 1"), "shared-ids"
    )
    if not duplicate_ids.isEmpty():
        texts = salted_join(texts, duplicate_ids, ["doc"], "left")
        tiebreaker = when(col("count").isNull(), 0).otherwise(xxhash64("text"))
        return texts.select("id", "doc", tiebreaker.alias("tie"), "text")
    return texts.select("id", "doc", lit(0).cast("long").alias("tie"), "text")


def _anchor_bytes(min_bytes: int) -> int:
    return max(1, min_bytes // 3)


def _pack_runs(starts: np.ndarray, n_windows: np.ndarray, anchor_at=0) -> np.ndarray:
    """Pack each run's start, window count and first window's anchor offset into one long."""
    return starts << 32 | n_windows << 16 | anchor_at


def _unpack_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = runs.flatten().to_numpy()
    return packed >> 32, packed >> 16 & 0xFFFF, packed & 0xFFFF


def _runs_with_repeated_anchor(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs more than once in the corpus."""
    schema = "anchor long, doc long, tie long, run long, is_known boolean"
    return (
        texts.select(*_DOCUMENT_KEY_COLUMNS, "text")
        .mapInArrow(partial(_assign_shuffle_keys, min_bytes), schema)
        .withColumn("occurrences", expr("count(*) OVER (PARTITION BY anchor)"))
        .filter(col("is_known") | (col("occurrences") > 1))
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("run").alias("runs"))
    )


def _assign_shuffle_keys(
    min_bytes: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's runs with their shuffle keys.

    Each anchor is emitted unsalted about twice per task, however its occurrences are distributed,
    which is enough to detect that its first run has a match. Its other runs are flagged as known
    repeats and get salted keys, so no anchor becomes a hot key.
    """
    seen_cache, repeated_cache = np.zeros((2, _ANCHOR_CACHE_SIZE), np.uint64)
    for batch in stream:
        data, offsets = unpack(batch["text"])
        for chunk_start in range(0, len(data) - min_bytes + 1, _SLICE_BYTES):
            chunk = data[chunk_start : chunk_start + _SLICE_BYTES + min_bytes - 1]
            row, runs, anchors = _find_anchored_runs(
                chunk, offsets - chunk_start, min_bytes
            )

            distinct, first_indices, inverse, counts = np.unique(
                anchors, True, True, True
            )
            slots = distinct % _ANCHOR_CACHE_SIZE
            already_emitted = repeated_cache[slots] == distinct
            is_repeated = (seen_cache[slots] == distinct) | (counts > 1)
            seen_cache[slots], repeated_cache[slots[is_repeated]] = (
                distinct,
                distinct[is_repeated],
            )
            is_unsalted = np.zeros(len(anchors), bool)
            is_unsalted[first_indices[~already_emitted]] = True
            doc_ids = batch["doc"].to_numpy()[row]
            keys = np.where(
                is_unsalted, anchors, mix64(anchors + mix64(doc_ids) + mix64(runs))
            )
            yield pa.record_batch(
                {
                    "anchor": keys.view(np.int64),
                    "doc": doc_ids,
                    "tie": batch["tie"].take(row),
                    "run": runs,
                    "is_known": (already_emitted | (counts > 1))[inverse],
                }
            )


def _find_anchored_runs(
    chunk: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed run and anchor hash of each run in a chunk of a batch's text."""
    hashes = SubstringHashes(chunk).rolling(_anchor_bytes(min_bytes))
    # Store the position in the low bits so that ties resolve to the leftmost anchor.
    position_bits = (_SLICE_BYTES + min_bytes).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    target_width = min_bytes - _anchor_bytes(min_bytes) + 1
    while width < target_width:
        step = min(width, target_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_run_start = run_start_mask(minimizers)
    is_run_start[offsets[(offsets >= 0) & (offsets < len(is_run_start))]] = True
    starts = np.flatnonzero(is_run_start)
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(is_run_start)), offsets[row + 1] - min_bytes + 1
    )
    row, starts, ends = (values[ends > starts] for values in (row, starts, ends))
    anchor_positions = (minimizers[starts] & ((1 << position_bits) - 1)).astype(
        np.int64
    )
    return (
        row,
        _pack_runs(starts - offsets[row], ends - starts, anchor_positions - starts),
        hashes[anchor_positions],
    )


def _extract_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract each run's bytes as ``segment``, with its ``anchor_at``, document key and start."""

    def extract_partition(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            data, offsets = unpack(batch["text"])
            starts, n_windows, anchor_at = _unpack_runs(batch["runs"])
            rows = parent_indices(list_offsets(batch["runs"]))
            sizes = n_windows + min_bytes - 1
            for chunk in iter_chunks(sizes_to_offsets(sizes), CHUNK_BYTES):
                row = rows[chunk]
                segment_bytes = data[
                    concat_ranges(offsets[row] + starts[chunk], sizes[chunk])
                ]
                yield pa.record_batch(
                    {
                        "segment": pack(segment_bytes, sizes_to_offsets(sizes[chunk])),
                        "anchor_at": anchor_at[chunk],
                        "doc": batch["doc"].take(row),
                        "tie": batch["tie"].take(row),
                        "start": starts[chunk],
                    }
                )

    schema = "segment binary, anchor_at long, doc long, tie long, start long"
    return texts.select(*_DOCUMENT_KEY_COLUMNS, "text", "runs").mapInArrow(
        extract_partition, schema
    )


def _assign_buckets(segments: DataFrame, min_bytes: int, max_bucket: int) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and assign a ``bucket`` shared by equal windows.

    A bucket holds the windows whose anchor offset falls in the same band (range of offsets) and
    which match on the bytes that all such windows cover. The initial band spans every offset.
    """
    completed = []
    band_width = min_bytes - _anchor_bytes(min_bytes) + 1
    while True:
        earliest = segments.groupBy("segment", "anchor_at").agg(
            F.min(struct(*_DOCUMENT_KEY_COLUMNS, "start")).alias("place")
        )
        bucket = _bucket_key(min_bytes, band_width).alias("bucket")
        segments = materialize(
            earliest.select("segment", "anchor_at", "place.*", bucket), "segments"
        )
        sizes = segments.groupBy("bucket").count().filter(col("count") > max_bucket)
        oversized, n_oversized = materialize_with_counts(
            sizes, "crowded-buckets", col("count") > 0
        )
        if band_width == 1 or not n_oversized:
            return union_all([*completed, segments])
        completed.append(salted_join(segments, oversized, ["bucket"], "left_anti"))
        band_width = -(-band_width // _BANDS_PER_SPLIT)
        segments = salted_join(segments, oversized, ["bucket"], "left_semi")
        segments = _split_by_band(segments, min_bytes, band_width)


def _bucket_key(min_bytes: int, band_width: int) -> Column:
    min_offset = col("anchor_at") - col("anchor_at") % band_width
    max_offset = least(
        min_offset + band_width - 1, lit(min_bytes - _anchor_bytes(min_bytes))
    )
    shared_bytes = substring(
        "segment",
        col("anchor_at") - min_offset + 1,
        min_bytes - max_offset + min_offset,
    )
    return xxhash64(min_offset, shared_bytes)


def _split_by_band(segments: DataFrame, min_bytes: int, band_width: int) -> DataFrame:
    """Split segments where the anchor offset, which decreases by one per window, changes band."""
    first_offset = col("anchor_at")
    last_offset = first_offset - (length("segment") - min_bytes)
    bands = sequence(
        last_offset - last_offset % band_width, first_offset, lit(band_width)
    )
    max_offset = least(first_offset, col("band") + band_width - 1)
    min_offset = greatest(last_offset, "band")
    band_segment = substring(
        "segment", first_offset - max_offset + 1, max_offset - min_offset + min_bytes
    )
    return segments.withColumn("band", explode(bands)).select(
        band_segment.alias("segment"),
        max_offset.alias("anchor_at"),
        *_DOCUMENT_KEY_COLUMNS,
        (col("start") + first_offset - max_offset).alias("start"),
    )


def _find_first_occurrences(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``firsts``: runs of candidate windows with no earlier occurrence."""

    def sort_buckets(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(stream, "bucket"):
            is_bucket_start = run_start_mask(batch["bucket"].to_numpy())
            is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
            # Windows within a segment are distinct, so single-segment buckets need no sorting.
            singletons = batch.filter(is_singleton)
            n_windows = np.diff(unpack(singletons["segment"])[1]) - min_bytes + 1
            yield _to_run_batch(singletons, np.arange(len(singletons)), 0, n_windows)
            to_sort = batch.filter(~is_singleton)
            bucket_offsets = np.append(
                np.flatnonzero(is_bucket_start[~is_singleton]), len(to_sort)
            )
            for chunk in iter_chunks(
                unpack(to_sort["segment"])[1][bucket_offsets], _SLICE_BYTES
            ):
                yield _find_first_windows(
                    to_sort[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]],
                    min_bytes,
                )

    return (
        segments.drop("anchor_at")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets, "doc long, tie long, run long")
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(collect_list("run").alias("firsts"))
    )


def _find_first_windows(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find each window's first occurrence by sorting suffixes so equal windows are adjacent."""
    segments = segments.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY_COLUMNS, "start")]
    )
    data, offsets = unpack(segments["segment"])
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    suffix_array = positions[argsort_suffixes(data, offsets, positions)]

    windows = np.lib.stride_tricks.sliding_window_view(data, min_bytes)
    is_group_start = np.ones(len(suffix_array), bool)
    step = 1 + CHUNK_BYTES // min_bytes
    for i in range(0, len(suffix_array) - 1, step):
        neighbours = windows[suffix_array[i : i + step + 1]]
        is_group_start[i + 1 : i + step + 1] = (neighbours[1:] != neighbours[:-1]).any(
            axis=1
        )
    first_positions = np.sort(
        np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))
    )

    row = np.searchsorted(offsets, first_positions, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(first_positions - np.arange(len(first_positions)))
        | run_start_mask(row)
    )
    n_windows = np.diff(np.append(run_starts, len(first_positions)))
    return _to_run_batch(
        segments,
        row[run_starts],
        first_positions[run_starts] - offsets[row[run_starts]],
        n_windows,
    )


def _to_run_batch(
    segments: pa.RecordBatch, row: np.ndarray, run_offsets, n_windows
) -> pa.RecordBatch:
    runs = _pack_runs(segments["start"].to_numpy()[row] + run_offsets, n_windows)
    return (
        segments.select(_DOCUMENT_KEY_COLUMNS)
        .take(row)
        .append_column("run", pa.array(runs))
    )


def _find_duplicate_spans(
    candidate_runs: DataFrame, first_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Merge duplicate windows into maximal byte ``spans`` for each document that has any."""

    def compute_spans(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for chunk in iter_chunks(
                list_offsets(batch["runs"]), CHUNK_BYTES // min_bytes
            ):
                rows = batch[chunk]
                candidate_keys, first_keys = (
                    _window_keys(rows[name]) for name in ("runs", "firsts")
                )
                duplicate_keys = np.sort(
                    candidate_keys[
                        ~np.isin(candidate_keys, first_keys, assume_unique=True)
                    ]
                )
                is_span_start = (
                    np.diff(duplicate_keys, prepend=-1 - min_bytes) > min_bytes
                )
                starts, ends = (
                    duplicate_keys[is_span_start],
                    duplicate_keys[np.roll(is_span_start, -1)] + min_bytes,
                )
                spans = pa.StructArray.from_arrays(
                    [pa.array(keys & 0xFFFFFFFF) for keys in (starts, ends)],
                    ["start", "end"],
                )
                offsets = np.searchsorted(starts >> 32, np.arange(len(rows) + 1))
                result = rows.select(_DOCUMENT_KEY_COLUMNS).append_column(
                    "spans", to_list_array(spans, offsets)
                )
                yield result.filter(np.diff(offsets) > 0)

    joined = candidate_runs.join(first_runs, _DOCUMENT_KEY_COLUMNS, "left")
    return joined.mapInArrow(
        compute_spans, f"doc long, tie long, spans {_SPANS_SCHEMA}"
    )


def _window_keys(runs: pa.Array) -> np.ndarray:
    """Return sorted, distinct window keys, each packing a row index and start into one long."""
    starts, n_windows, _ = _unpack_runs(runs)
    keys = np.sort(
        concat_ranges(parent_indices(list_offsets(runs)) << 32 | starts, n_windows)
    )
    return keys[run_start_mask(keys)]


def _remove_spans(stream: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in stream:
        for chunk in iter_chunks(unpack(texts)[1], CHUNK_BYTES):
            data, offsets = unpack(texts[chunk])
            removed, span_offsets = spans[chunk].flatten(), list_offsets(spans[chunk])
            starts, ends = (removed.field(name).to_numpy() for name in ("start", "end"))
            keep_mask = np.ones(len(data), bool)
            keep_mask[
                concat_ranges(
                    offsets[parent_indices(span_offsets)] + starts, ends - starts
                )
            ] = False
            yield pack(
                data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
            )
