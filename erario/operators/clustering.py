"""Deterministic k-means clustering whose result is independent of input partitioning."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct

from erario.operators.groups import count_rows_by_key
from erario.operators.staging import checkpoint
from erario.session import run_concurrently

Point = Sequence[float]

_POINTS_PER_TASK = 1_000_000
_SEEDS = (1, 2, 3)


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def nearest_centre(features: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return a struct with the squared `distance` to a row's nearest centre and its `index`."""

    def squared_distance(centre: Point) -> Column:
        return sum(
            (col(name) - coord) ** 2
            for name, coord in zip(features, centre, strict=True)
        )

    candidates = (
        struct(squared_distance(centre), lit(index))
        for index, centre in enumerate(centres)
    )
    return array_min(
        array(*candidates).cast("array<struct<distance: double, index: int>>")
    )


def fit_centres(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    max_iterations: int = 10_000,
) -> list[Point]:
    """Fit centres for `num_clusters` non-empty clusters, capped at the number of distinct points.

    MLlib initializes centres per partition, so points are first repartitioned and sorted by value.
    Several seeds are tried and the lowest-cost result is used. Raises `ConvergenceError` if any
    run fails to converge before `max_iterations`.
    """
    points_df = checkpoint(count_rows_by_key(df, features))
    distinct_count = points_df.count()
    if distinct_count <= num_clusters:
        return sorted(tuple(row) for row in points_df.select(*features).collect())

    vectors_df = checkpoint(
        points_df.repartition(distinct_count // _POINTS_PER_TASK + 1, *features)
        .sortWithinPartitions(*features)
        .select(array_to_vector(array(*features)).alias("features"), "row_count")
    )

    def fit_with_seed(seed: int) -> tuple[float, list[Point]]:
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=max_iterations, tol=1e-6)
        model = kmeans.setWeightCol("row_count").fit(vectors_df)
        if model.summary.numIter >= max_iterations:
            raise ConvergenceError(
                f"k-means did not converge in {max_iterations} iterations"
            )
        # Round so that floating-point summation order across tasks cannot affect the result.
        centres = [centre.round(12).tolist() for centre in model.clusterCenters()]
        return round(model.summary.trainingCost, 9), centres

    _, best_centres = min(
        run_concurrently(
            df.sparkSession, *(partial(fit_with_seed, seed) for seed in _SEEDS)
        )
    )
    return _reseed_empty_clusters(points_df, features, best_centres, num_clusters)


def _reseed_empty_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    centres: list[Point],
    num_clusters: int,
) -> list[Point]:
    """Replace each empty cluster's centre with the point farthest from its assigned centre."""
    while True:
        nearest = nearest_centre(features, centres)
        farthest_point = F.max(struct(nearest["distance"], *features))
        farthest_by_cluster = dict(
            points_df.groupBy(nearest["index"]).agg(farthest_point).collect()
        )
        centres = [centres[index] for index in sorted(farthest_by_cluster)]
        if len(centres) == num_clusters:
            return centres
        centres.append(max(farthest_by_cluster.values())[1:])
