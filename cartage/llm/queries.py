"""Full-table queries that run each operator with production settings on a Parquet data directory.

==============  ==========================================================
``documents``   ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``      ``doc_id`` and ``quality``, 0 or 1, for some documents
``benchmark``   ``item_id`` and ``text`` of test items
``pages``       ``page_id``, ``url``, ``html``
``embeddings``  ``vec_id`` and ``embedding``, an array of floats
==============  ==========================================================

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    floor,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from cartage.jobs.tables import load
from cartage.llm import (
    backtracking_bpe,
    byte_bpe,
    decontamination,
    merkle,
    pii,
    quality_model,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    url_filter,
    warc,
    whitening,
)
from cartage.llm.expressions import collection_literal
from cartage.llm.url_filter import ALLOW, BLOCK, Rule
from cartage.session import materialize, new_scratch_path
from cartage.skew import salted_join

log = logging.getLogger(__name__)

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

MIN_QUALITY = 0.3
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 3}

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
UNIGRAM_MODEL_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"

# Embeddings are quantized to an integer grid so that near-duplicates become identical.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
N_COMPONENTS = 16

# Fields hashed into each manifest leaf along with the text, in order.
METADATA_FIELDS = ("doc_id", "source", "lang", "n_chars")

# Config key for the PII surrogate secret. "secret" in the name makes Spark redact it in logs.
SURROGATE_KEY_SETTING = "spark.cartage.surrogate.secret"
_INSECURE_DEFAULT_KEY = "not a secret: for trial runs only"


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify pages by URL rules, falling back to a model trained on ``labelled_urls``.

    ``labelled_urls`` must have ``url`` and ``blocked`` columns.
    """
    model = url_filter.train_url_model(labelled_urls)
    return url_filter.classify_urls(load(spark, data_dir, "pages"), model, URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        load(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = load(spark, data_dir, "documents")
    scored = quality_model.score_documents(
        docs, fit_quality_model(spark, docs, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def substring_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a checksum of the remaining bytes."""
    deduped = substring_dedup.deduplicate_substrings(
        load(spark, data_dir, "documents"), min_bytes=100
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded bytes."""
    encoded = byte_bpe.round_trip(
        load(spark, data_dir, "documents"), load_bpe_vocabulary(tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def round_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive in the scratch directory and read its records back."""
    archive_path = new_scratch_path(spark, "archive")
    warc.write_warc(load(spark, data_dir, "pages"), archive_path, min_revisit_bytes=0)
    records = warc.read_warc(spark, archive_path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the ids of the benchmark items it contains."""
    docs = load(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, load_benchmark_items(spark, data_dir), answer_column="answer"
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    joined = salted_join(
        docs.select("doc_id"), materialize(leaks_by_doc, "leaks"), ["doc_id"], "left"
    )
    return joined.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def pseudonymize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_pii(docs, get_surrogate_key(spark), count_column="n_replaced")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and pass/fail flags."""
    results = quality_rules.apply_quality_rules(load(spark, data_dir, "documents"))
    return results.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token and token counts."""
    scores = token_counts.load_sentencepiece_scores(
        _vocabulary_path(tokenizer_dir, UNIGRAM_MODEL_FILE)
    )
    model = token_counts.UnigramModel(scores)
    return token_counts.count_tokens(load(spark, data_dir, "documents"), model)


def word_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word-level BPE token count and its id and decoded text checksums."""
    bpe = backtracking_bpe.WordBpe(_vocabulary_path(tokenizer_dir, WORD_BPE_FILE))
    encoded = backtracking_bpe.round_trip(load(spark, data_dir, "documents"), bpe)
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whitened values, with one row per valid embedding and component.

    The transform is fitted to the ``n`` distinct quantized vectors. ``deviation`` is the exact
    squared distance from their mean, scaled by ``n**2``, or null on 64-bit overflow.
    """
    embeddings = load(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", transform("embedding", _quantize).alias("embedding")
    )
    result = whitening.whiten(quantized, N_COMPONENTS, count_copies=False)
    whitened = result.rows(
        deviation=_scaled_squared_distance(result.groups, result.weight)
    )
    explained = lit(result.model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(result.weight).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, col("pos")).alias("explained"),
        lit(result.identity_error).alias("identity_error"),
    )


def _quantize(entry: Column) -> Column:
    """Quantize a value to the integer grid, returning null if it is non-finite or out of range."""
    scaled = entry.cast("double") * GRID_STEPS
    return when(F.abs(scaled) < 2.0**62, floor(scaled) + GRID_ORIGIN)


def _scaled_squared_distance(groups: DataFrame, n: int) -> Column:
    """Sum (n * x - S)^2 over entries x of ``vector``; S is that dimension's sum over ``groups``."""
    entries = groups.select(posexplode("vector"))
    sums = (
        entries.groupBy("pos").agg(F.sum(col("col").cast("decimal(28, 0)"))).collect()
    )
    # Compute as n * (x - quotient) - remainder so intermediates stay small for any grid origin.
    means = [list(divmod(int(total), n)) for _, total in sorted(sums)]

    def squared_diff(entry: Column, mean: Column) -> Column:
        scaled = try_multiply(try_subtract(entry, mean[0]), lit(n))
        diff = try_subtract(scaled, mean[1])
        return try_multiply(diff, diff)

    squares = zip_with(
        "vector", collection_literal(means, "array<array<long>>"), squared_diff
    )
    return aggregate(squares, lit(0).cast("long"), lambda acc, x: try_add(acc, x))


def build_and_verify_manifest(docs: DataFrame, received_text: Column) -> DataFrame:
    """Build a Merkle manifest and verify each document's proof against ``received_text``."""
    received_leaf = merkle.leaf_hash(*map(col, METADATA_FIELDS), received_text)
    fields = [*METADATA_FIELDS, "text"]
    manifest = merkle.build_manifest(docs, fields, carry={"received": received_leaf})
    recomputed = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_hash(col("proof")).alias("proof_sha256"),
        merkle.compute_root_from_proof(col("received"), col("proof")).alias(
            "folded_root"
        ),
    )
    return recomputed.withColumn("verified", col("folded_root") == col("root"))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality_model.QualityModel:
    """Train a quality model on about 80% of the labels, holding out the rest for evaluation."""
    train_labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_model.train_quality_model(docs, train_labels)


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark items and split each into ``question`` and ``answer``.

    The answer is the last sentence, or empty if the item has only one sentence.
    """
    text = col("text")
    answer = regexp_extract(text, r"(?s)\A.*[.!?]\s+(\S.*)\z", 1)
    question = left(text, length(text) - length(answer))
    items = load(spark, data_dir, "benchmark")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config, or an insecure public key if unset."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so surrogates follow from a public key",
            SURROGATE_KEY_SETTING,
        )
    return key or _INSECURE_DEFAULT_KEY


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe.from_rank_file(
        _vocabulary_path(tokenizer_dir, BPE_RANKS_FILE)
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
