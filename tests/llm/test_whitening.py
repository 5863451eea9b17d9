import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartage.llm import queries
from cartage.llm.whitening import whiten
from tests.support.tables import assert_same_rows, read_rows

CONFLICTING_COLUMNS = (
    "id",
    "key",
    "vector",
    "copies",
    "whitened",
    "length",
    "result",
    "pos",
    "col",
)


def to_arrow_table(rows):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
    }
    return pa.table(
        columns
        | {name: pa.array([0] * len(rows), pa.int8()) for name in CONFLICTING_COLUMNS}
    )


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def reference_svd_whitening(train_vectors, vectors, n_components):
    """Return whitened vectors and explained variance ratios, without a covariance matrix."""
    mean = train_vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        train_vectors - mean, full_matrices=False
    )
    whitened = (
        (vectors - mean)
        @ components.T
        / singular_values
        * math.sqrt(len(train_vectors))
    )
    return (
        whitened[:, :n_components],
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_count_copies_controls_duplicate_weighting(spark, no_broadcasts, count_copies):
    rng = np.random.default_rng(1)
    distinct = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 500).astype(
        np.float32
    )
    vectors = np.concatenate([distinct, distinct[[7] * 100], distinct[:20]]).astype(
        np.float64
    )
    result = whiten(
        make_embeddings_df(spark, list(enumerate(vectors))),
        4,
        count_copies=count_copies,
    )
    train_vectors = vectors if count_copies else vectors[:200]
    expected, variance_ratios = reference_svd_whitening(train_vectors, vectors, 4)
    assert_equal_up_to_signs(
        np.array([row[1] for row in sorted(result.rows().collect())]), expected
    )
    np.testing.assert_allclose(result.model.explained, variance_ratios)
    assert (result.weight, result.groups.count()) == (len(train_vectors), 200)
    assert result.identity_error < 1e-9


INVALID_VECTORS = [None, [], [1, None], [math.nan, 1], [1, -math.inf], [1, 2, 3]]


def test_handles_edge_cases_and_zero_variance_component(spark):
    rows = [(1, [1, 0.0]), (1, [1, 0.0]), (2, [1, -0.0]), (None, [3, 0])]
    rows += [(9, vector) for vector in INVALID_VECTORS]
    result = whiten(make_embeddings_df(spark, rows), 5, count_copies=False)
    expected = [(1, [-1, 0]), (1, [-1, 0]), (2, [-1, 0]), (None, [1, 0])]
    assert_same_rows(result.rows(), expected + [(9, None)] * len(INVALID_VECTORS))
    assert (result.weight, result.identity_error, list(result.model.explained)) == (
        2,
        0,
        [1, 0],
    )


def test_whitens_components_with_equal_variance(spark):
    result = whiten(
        make_embeddings_df(spark, list(enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]])))
    )
    assert result.identity_error < 1e-12 and list(result.model.explained) == [0.5, 0.5]


@pytest.mark.parametrize(
    ("vectors", "wanted"),
    [
        ([], []),
        (INVALID_VECTORS[:-1] + [[1e30, 0]], []),
        ([[0.5], [0.501]], [(n, 1, 1, 0, 0.0, 0.0, 0.0) for n in range(2)]),
        (
            [[-1e9], [1e9]],
            [(0, 1, 2, None, -1.0, 1.0, 0.0), (1, 1, 2, None, 1.0, 1.0, 0.0)],
        ),
    ],
    ids=["no rows", "no usable rows", "one grid point", "deviation beyond 64 bits"],
)
def test_edge_case_tables(spark, tmp_path, vectors, wanted):
    pq.write_table(
        to_arrow_table(list(enumerate(vectors))), tmp_path / "embeddings.parquet"
    )
    assert_same_rows(queries.whitened_embeddings(spark, str(tmp_path)), wanted)


def test_sample_embeddings(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    quantized = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in row["embedding"]] for row in rows]
    )
    train_vectors = np.unique(quantized, axis=0)
    whitened, variance_ratios = reference_svd_whitening(train_vectors, quantized, 16)
    deviations = (
        (len(train_vectors) * quantized - train_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)

    actual = queries.whitened_embeddings(spark, sample_dir).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    assert list(zip(*actual.select(range(4)).to_pydict().values())) == [
        (row["vec_id"], component, len(train_vectors), deviation)
        for row, deviation in zip(rows, deviations)
        for component in range(1, 17)
    ]
    assert_equal_up_to_signs(actual["whitened"].to_numpy().reshape(-1, 16), whitened)
    np.testing.assert_allclose(
        actual["explained"].to_numpy(), np.tile(variance_ratios, len(rows))
    )
    [error] = actual["identity_error"].unique().to_pylist()
    assert 0 < error < 1e-9
