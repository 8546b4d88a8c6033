"""k-means clustering of compounds by atomic fractions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, from_json, lit
from pyspark.sql.types import StructType

from crystalyard.functions.elements import PeriodicTable
from crystalyard.session import checkpoint

_TOLERANCE = 1e-12


def cluster_by_composition(
    compounds: DataFrame,
    elements: PeriodicTable,
    k: int = 16,
    max_misassigned_fraction: float = 0.02,
    seed: int = 1,
) -> DataFrame:
    """Assign equally weighted compounds to ``k`` clusters numbered from 0.

    ``sq_distance`` is the squared distance to the centroid of the assigned cluster. MLlib provides the initial
    centroids but may leave clusters empty or stop before converging. Lloyd iterations therefore continue until no
    cluster is empty and at most ``max_misassigned_fraction`` of the compounds are closer to another centroid.
    """
    element_indices = expr("transform(composition, atom -> atom.rank - 1) AS axes")
    fractions = col("composition.fraction").alias("shares")
    points = checkpoint(
        compounds.select("reduced_formula", "n_entries", element_indices, fractions)
    )
    centroids = _init_centroids(points, k, len(elements.symbols), seed)
    while True:
        assigned = checkpoint(
            points.withColumn(
                "cluster_no", _assign_cluster(centroids, lit(0))["nearest_no"]
            )
        )
        centroids, sizes = _compute_centroids(assigned, centroids.shape)
        with_distances = assigned.withColumn(
            "placement", _assign_cluster(centroids, col("cluster_no"))
        )
        scored = checkpoint(with_distances.select(*assigned.columns, "placement.*"))

        empty_clusters = np.flatnonzero(sizes == 0)
        outliers = scored.filter(f"nearest > {_TOLERANCE}").orderBy(
            desc("nearest"), "reduced_formula"
        )
        new_centroids = (
            outliers.take(len(empty_clusters)) if len(empty_clusters) else []
        )
        for cluster_no, point in zip(empty_clusters, new_centroids):
            centroids[cluster_no, point.axes] = point.shares
        misassigned = scored.filter(f"nearest < sq_distance - {_TOLERANCE}")
        if (
            not new_centroids
            and misassigned.count() <= max_misassigned_fraction * sizes.sum()
        ):
            return scored.select(
                "reduced_formula", "n_entries", "cluster_no", "sq_distance"
            )


def _init_centroids(
    points: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    """Return a ``k`` by ``dimensions`` centroid matrix, padded with zero rows if MLlib finds fewer centroids."""
    centroids = np.zeros((k, dimensions))
    if not points.isEmpty():
        vectors = checkpoint(
            points.select(_to_sparse_vector(dimensions).alias("features"))
        )
        fitted_centroids = (
            KMeans(k=k, seed=seed, tol=1e-3, solver="row").fit(vectors).clusterCenters()
        )
        centroids[: len(fitted_centroids)] = fitted_centroids
    return centroids


def _to_sparse_vector(dimensions: int) -> Column:
    """Convert a point to a sparse MLlib vector. The JSON round trip keeps the conversion in the JVM."""
    vector_struct = (
        f"struct(0 AS type, {dimensions} AS size, axes AS indices, shares AS values)"
    )
    return from_json(
        expr(f"to_json(struct({vector_struct} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _compute_centroids(
    assigned: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster centroids and sizes. Collects at most one row per cluster and element to the driver."""
    fractions = assigned.selectExpr("cluster_no", "inline(arrays_zip(axes, shares))")
    sums = np.zeros(shape)
    for cluster_no, element_index, total in (
        fractions.groupBy("cluster_no", "axes").sum("shares").collect()
    ):
        sums[cluster_no, element_index] = total
    # The fractions of a compound sum to one, so a row sums to the size of its cluster.
    sizes = np.rint(sums.sum(axis=1))
    return sums / np.maximum(sizes, 1)[:, None], sizes


def _assign_cluster(centroids: np.ndarray, current_cluster: Column) -> Column:
    """Return a struct of a point's nearest cluster and its squared distances to the nearest and current centroids."""
    sq_norms = np.where(centroids.any(axis=1), (centroids**2).sum(axis=1), np.inf)

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("nearest_no int, nearest double, sq_distance double")
    def find_nearest_centroid(
        element_indices: pa.Array, fractions: pa.Array, cluster_nos: pa.Array
    ) -> pa.Array:
        # |x - c|² = |c|² + Σ x (x - 2c), so the sum only needs the few nonzero entries of x.
        x = fractions.flatten().to_numpy()[:, None]
        terms = x * (x - 2 * centroids.T[element_indices.flatten().to_numpy()])
        sizes = element_indices.value_lengths().to_numpy()
        sq_distances = np.maximum(
            sq_norms + np.add.reduceat(terms, np.cumsum(sizes) - sizes), 0
        )
        columns = {
            "nearest_no": sq_distances.argmin(axis=1).astype(np.int32),
            "nearest": sq_distances.min(axis=1),
            "sq_distance": sq_distances[np.arange(len(sizes)), cluster_nos.to_numpy()],
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return find_nearest_centroid("axes", "shares", current_cluster)
