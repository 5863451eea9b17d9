"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import xxhash

from tests.support.tables import to_multiset

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "count",
    "names",
    "node",
    "root",
    "score",
    "words",
    "tie",
    "c1",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu ñé".split()


def make_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if i % 33 == 0 else ". " if i % 11 == 0 else " "
        for i in range(1, n_words + 1)
    )
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" .\n") + "."
    )


def make_edge_case_rows():
    """Return null, empty, blank, tiny and long texts, null and duplicate ids, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, "Zwei WÖRTER 😀 日本語。"),
        (9006, make_prose("long", 150_000)),
        (9007, make_prose("twice", 60)),
        (9007, make_prose("twice", 60)),
        (9008, make_prose("one", 40)),
        (9008, make_prose("other", 40)),
        (None, make_prose("nameless", 50)),
    ]


def make_df(spark, rows, column_names=("doc_id", "text"), partitions=3):
    """Build a DataFrame from ``(id, *strings)`` rows and append ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], pa.string() if i else pa.int64())
        for i, name in enumerate(column_names)
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def spark_hash(*values):
    """Compute Spark's ``xxhash64``, treating each byte string as one column value."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def collect_rows(df):
    return list(to_multiset(df).elements())
