"""Content-based format detection for files without a recognized extension."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from cartage.formats import CSV, JSON, TEXT
from cartage.functions import paths
from cartage.functions.text import strip_bom
from cartage.session import repartition_if_small

LABELS = (JSON.name, CSV.name, TEXT.name)

# Number of model weights per label, independent of the training set size.
NUM_FEATURES = 1 << 14


def _punctuation_pattern(content: Column) -> Column:
    """Collapse each run of letters, digits or spaces to one character, preserving punctuation."""
    pattern = regexp_replace(
        strip_bom(content), r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "a"
    )
    pattern = regexp_replace(pattern, "[0-9]+", "0")
    pattern = regexp_replace(pattern, " +", " ")
    return regexp_replace(pattern, r"[\r\n]+", "\n")


def _extract_features(files: DataFrame) -> DataFrame:
    """Hash the character trigrams of each file's punctuation pattern into binary features."""
    padded = concat(lit("^"), _punctuation_pattern(col("content")), lit("$"))
    trigrams = array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))"), 1))
    hasher = HashingTF(
        inputCol="_runs", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(repartition_if_small(files).withColumn("_runs", trigrams))


def detect_formats(files: DataFrame) -> DataFrame:
    """Train on files with a JSON, CSV or text extension and predict the format of the rest.

    ``files`` must have ``path`` and ``content``. Returns each unlabelled file's other columns,
    plus ``predicted_format`` and ``confidence``. The model is naive Bayes over punctuation
    patterns. It is fitted on integer counts, so the results are deterministic.
    """
    extension_format = paths.format_by_extension(col("path"))
    is_labelled = coalesce(extension_format.isin(*LABELS), lit(False))
    passthrough_columns = [
        name for name in files.columns if name not in ("path", "content")
    ]
    label = (array_position(lit(list(LABELS)), extension_format) - 1).cast("double")
    examples = files.filter(is_labelled).select(label.alias("label"), "content")
    # Add one empty example per label so the model always has all three classes, in order.
    placeholders = files.sparkSession.range(len(LABELS), numPartitions=1).select(
        "id", lit("")
    )
    model = NaiveBayes(smoothing=0.1).fit(
        _extract_features(examples.union(placeholders))
    )

    predictions = model.transform(
        _extract_features(files.filter(~is_labelled).drop("path"))
    )
    return predictions.select(
        *passthrough_columns,
        get(lit(list(LABELS)), col("prediction").cast("int")).alias("predicted_format"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
