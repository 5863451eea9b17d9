"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
:mod:`cartage.llm.queries`, and processes the full output of the previous stage. All but the last
preserve the input columns, including extra columns with any name. Every stage accepts null and
empty texts, duplicate rows and empty tables; see the underlying operator for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from cartage.jobs.tables import load
from cartage.llm import byte_bpe, decontamination, pii, queries, simhash
from cartage.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Without labels, keep all rows."""
    model = queries.fit_quality_model(spark, docs, sf_dir)
    return docs.filter(model.score(col("text")) >= queries.MIN_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH_OPTIONS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    items = queries.load_benchmark_items(spark, sf_dir)
    return decontamination.drop_contaminated(docs, items, answer_column="answer")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts. All rows are kept."""
    count_column = max(docs.columns, key=len) + "_count"
    replaced_df = pii.replace_pii(
        docs, queries.get_surrogate_key(spark), count_column=count_column
    )
    if "n_chars" in docs.columns:
        is_changed = replaced_df[len(docs.columns)] > 0
        n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
        replaced_df = replaced_df.withColumn("n_chars", n_chars)
    return replaced_df.drop(count_column)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``packed_ids`` and a checksum of the decoded bytes."""
    encoded_df = byte_bpe.round_trip(docs, queries.load_bpe_vocabulary())
    checksum = sha2("decoded_bytes", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", "packed_ids", checksum)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the scratch directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
