"""PCA whitening of embeddings, computed once per distinct vector.

Duplicates in a corpus produce duplicate embeddings, so identical vectors are grouped first. Each
group is weighted by its row count, or by one if duplicates should not bias the fit. Tasks compute
partial scatter matrices from centred, weighted batches, and Spark sums them. Only the resulting
dimensions-by-dimensions matrix is collected to the driver. Each group is then whitened once and
joined back to the input rows, using a digest of the vector as the join key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    forall,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType

from cartage.functions.columns import named
from cartage.llm.batches import to_list_array
from cartage.session import materialize
from cartage.skew import salted_join

# Variance below this fraction of the largest variance is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Total weight, weighted mean and weighted population covariance of a set of vectors."""

    weight: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The columns of ``axes`` are unit eigenvectors of the covariance, in descending order of
    ``variances``. Each axis is signed so that its largest-magnitude entry is positive. An axis
    along which the vectors do not vary has variance 0 and whitens every vector to 0.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments, n_components: int | None = None) -> "Whitening":
        variances, axes = np.linalg.eigh(moments.covariance)
        variances, axes = (
            variances[::-1][:n_components],
            axes[:, ::-1][:, :n_components],
        )
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
        variances = np.where(
            variances > _VARIANCE_TOLERANCE * variances.max(initial=0), variances, 0
        )
        return cls(
            moments.mean, axes * signs, variances, float(np.trace(moments.covariance))
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vector: Column) -> Column:
        """Whiten a vector column. Vectors must have the fitted length and contain no nulls."""
        stddev = np.where(self.variances > 0, np.sqrt(self.variances), np.inf)
        mean, matrix = self.mean, self.axes / stddev

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (_as_matrix(vectors, len(mean)) - mean) @ matrix
            return to_list_array(
                whitened.ravel(), np.arange(len(vectors) + 1) * matrix.shape[1]
            )

        return arrow_udf(project, "array<double>")(vector)


@dataclass(frozen=True)
class WhiteningResult:
    """The result of :func:`whiten`.

    ``groups`` has each distinct ``vector``, its number of ``copies`` and its ``whitened`` form.
    ``weight`` is the total sample weight of the fit. ``identity_error`` is the maximum absolute
    difference between the whitened vectors' empirical covariance and the identity matrix, over
    the components with non-zero variance.
    """

    model: Whitening
    groups: DataFrame
    weight: int
    identity_error: float
    _members: DataFrame
    _id_column: str

    def rows(self, **metrics: Column) -> DataFrame:
        """Return each input row's id, ``whitened`` vector and any ``metrics`` of its group."""
        metric_columns = (column.alias(name) for name, column in metrics.items())
        results = self.groups.select(
            "key", struct("whitened", *metric_columns).alias("result")
        )
        joined = salted_join(self._members, results, ["key"], "left")
        return joined.select(col("id").alias(self._id_column), "result.*")


def whiten(
    embeddings: DataFrame,
    n_components: int | None = None,
    *,
    count_copies: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> WhiteningResult:
    """Fit a PCA whitening model on all valid vectors and transform them.

    A vector is valid if it is non-empty, has no null or non-finite elements, and has the most
    common length among such rows (ties go to the longer). Other rows are excluded from the fit,
    and their ``whitened`` is null. ``n_components`` is capped at the number of dimensions. Axes
    with equal variance form an arbitrary orthonormal basis of their eigenspace. Duplicate rows
    and null ids are preserved, other columns are dropped, and empty input produces empty output.

    :param count_copies: weight each distinct vector by its row count if true, otherwise by one.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    rows = embeddings.select(
        named(id_column).alias("id"), named(vector_column).alias("vector")
    )
    rows = rows.withColumn("vector", _finite_or_null(col("vector"), rows))
    groups = (
        rows.filter(F.size("vector") > 0)
        .groupBy("vector")
        .agg(count("*").alias("copies"))
    )
    groups = materialize(groups.withColumn("length", F.size("vector")), "vectors")
    length_counts = groups.groupBy("length").agg(F.sum("copies").alias("rows"))
    most_common = length_counts.orderBy(desc("rows"), desc("length")).first()
    dimensions = most_common["length"] if most_common else 0
    groups = groups.filter(col("length") == dimensions).drop("length")

    vector = col("vector")
    weight = col("copies") if count_copies else lit(1)
    moments = compute_moments(groups, vector, weight, dimensions)
    model = Whitening.of(moments, n_components)
    result_columns = {"key": _digest(vector), "whitened": model.apply(vector)}
    groups = materialize(groups.withColumns(result_columns), "whitened")

    covariance = compute_moments(
        groups, col("whitened"), weight, len(model.variances)
    ).covariance
    error = np.abs(covariance - np.diag(model.variances > 0)).max(initial=0)
    members = materialize(rows.select("id", _digest(vector).alias("key")), "members")
    return WhiteningResult(
        model, groups, moments.weight, float(error), members, id_column
    )


def compute_moments(
    df: DataFrame, vector: Column, weight: Column, dimensions: int
) -> Moments:
    """Compute the weighted mean and covariance.

    Uses two passes so that the vectors are centred before they are multiplied.
    """
    weighted = df.select(vector.alias("vector"), weight.cast("double").alias("weight"))

    def sum_batches(
        term: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += term(
                    _as_matrix(batch["vector"], dimensions), batch["weight"].to_numpy()
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(total), "part": total[total != 0]}
            )

        partial_sums = weighted.mapInArrow(sum_partition, "cell long, part double")
        cells, sums = partial_sums.groupBy("cell").sum("part").toArrow().columns
        return np.bincount(cells.to_numpy(), sums.to_numpy(), size)

    *sums, total_weight = sum_batches(
        lambda x, w: np.append(w @ x, w.sum()), dimensions + 1
    )
    mean = np.array(sums) / (total_weight or 1)

    def compute_scatter(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return ((centred.T * weights) @ centred).ravel()

    scatter_matrix = sum_batches(compute_scatter, dimensions**2).reshape(
        dimensions, dimensions
    )
    return Moments(round(total_weight), mean, scatter_matrix / (total_weight or 1))


def _finite_or_null(vector: Column, df: DataFrame) -> Column:
    """Return the vector if all elements are finite, else null. Adding 0 normalizes -0.0 to 0.0."""
    if isinstance(df.schema["vector"].dataType.elementType, IntegralType):
        return when(forall(vector, lambda x: x.isNotNull()), vector)
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: x.cast("double") + 0.0))


def _digest(vector: Column) -> Column:
    return unhex(sha2(vector.cast("string"), 256))


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )
