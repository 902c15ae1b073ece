"""K-means clustering of generation mixes.

MLlib's k-means initialises from a random sample, so its result depends on the partitioning of the input. This
implementation initialises by grouping points on their largest source. It is therefore deterministic, its clusters
are easy to label, and since no iteration can increase the within-cluster sum of squares, the result is at least as
compact as the initial grouping. Each iteration is one aggregation that collects only the cluster means.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.execution import cached
from gridtally.functions.base import sum_columns
from gridtally.functions.numbers import coalesce_zero

Point = Sequence[float]

# Squared distances below this are floating-point noise: the point coincides with the centroid.
_DISTANCE_EPSILON = 1e-13


def cluster_points(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` from that cluster's mean.

    Iterates until at most a ``tolerance`` fraction of the rows is closer to another cluster's mean. Raises
    ``DataError`` if it does not converge within ``max_passes`` iterations.
    """
    # Removing null checks keeps the generated distance code small enough for the JVM to compile.
    df = df.withColumns({col: coalesce_zero(col) for col in feature_cols})
    with cached(df.select(*feature_cols)) as points:
        centroids, means = [], _init_centroids(points, feature_cols, k)
        if not means:
            return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
        for _ in range(max_passes):
            candidates = _add_farthest_centroids(points, feature_cols, means, k)
            new_means, reassigned_fraction = _update_centroids(
                points, feature_cols, centroids, candidates
            )
            if (
                len(centroids) == len(means) == len(candidates)
                and reassigned_fraction <= tolerance
            ):
                break
            centroids, means = candidates, new_means
        else:
            raise DataError(
                f"k-means has not settled after {max_passes} passes; allow more or a greater tolerance"
            )

    mean_sql = f"from_json('{json.dumps(means)}', 'array<array<double>>')[cluster]"
    distance = F.sqrt(
        F.expr(
            " + ".join(
                f"pow(`{col}` - {mean_sql}[{i}], 2)"
                for i, col in enumerate(feature_cols)
            )
        )
    )
    return df.withColumn(
        "cluster", _nearest_centroid(feature_cols, centroids)
    ).withColumn("distance", distance)


def describe_clusters(clustered: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return each cluster's ``size`` and mean."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("size"), *[F.avg(col).alias(col) for col in feature_cols]
    )


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> list[Point]:
    """Group points by largest feature and return the means of the ``k - 1`` biggest groups and of the remainder."""
    argmax = F.array_position(
        F.array(*feature_cols), F.array_max(F.array(*feature_cols))
    )
    groups = (
        points.groupBy(argmax.alias("axis"))
        .agg(F.count("*").alias("size"), _centroid_expr(feature_cols))
        .collect()
    )
    groups.sort(key=lambda group: (-group.size, group.axis))
    means = [group.mean for group in groups[: k - 1]]
    remaining = groups[k - 1 :]
    if remaining:
        size = sum(group.size for group in remaining)
        means.append(
            [
                sum(group.mean[i] * group.size for group in remaining) / size
                for i in range(len(feature_cols))
            ]
        )
    return means


def _add_farthest_centroids(
    points: DataFrame, feature_cols: Sequence[str], means: list[Point], k: int
) -> list[Point]:
    """Extend the means to at most ``k`` centroids by repeatedly adding the point farthest from the existing ones."""
    # Round the means: their last digits depend on row order and must not affect tie-breaking.
    centroids = [[round(coordinate, 11) for coordinate in mean] for mean in means]
    while len(centroids) < k:
        min_sq_distance = F.array_min(
            _distance_scores(feature_cols, centroids)
        ) + sum_columns(F.pow(col, 2) for col in feature_cols)
        candidates = points.withColumn("_gap", min_sq_distance).filter(
            F.col("_gap") > _DISTANCE_EPSILON
        )
        farthest = (
            candidates.orderBy(F.desc("_gap"), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if farthest is None:
            break
        centroids.append(list(farthest))
    return centroids


def _update_centroids(
    points: DataFrame, feature_cols: Sequence[str], old: list[Point], new: list[Point]
) -> tuple[list[Point], float]:
    """Assign points to the ``new`` centroids and return the cluster means and the fraction of points reassigned."""
    previous_cluster = _nearest_centroid(feature_cols, old) if old else F.lit(-1)
    assigned = points.withColumns(
        {"cluster": _nearest_centroid(feature_cols, new), "before": previous_cluster}
    )
    moved_count = F.expr("count_if(cluster != before) AS moved")
    groups = sorted(
        assigned.groupBy("cluster")
        .agg(F.count("*").alias("size"), moved_count, _centroid_expr(feature_cols))
        .collect()
    )
    return [group.mean for group in groups], sum(group.moved for group in groups) / sum(
        group.size for group in groups
    )


def _centroid_expr(feature_cols: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'avg(`{col}`)' for col in feature_cols)}) AS mean"
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: list[Point]) -> Column:
    scores = _distance_scores(feature_cols, centroids)
    return (F.array_position(scores, F.array_min(scores)) - 1).cast("int")


def _distance_scores(feature_cols: Sequence[str], centroids: list[Point]) -> Column:
    """Return the squared distance to each centroid minus the point's squared norm, which is the same for all centroids.

    Building a single SQL expression takes one JVM call instead of hundreds.
    """

    def build_score_sql(centroid: Point) -> str:
        products = [
            f"`{col}` * {-2 * coordinate!r}D"
            for col, coordinate in zip(feature_cols, centroid)
        ]
        return " + ".join([f"{math.hypot(*centroid) ** 2!r}D", *products])

    return F.expr(f"array({', '.join(map(build_score_sql, centroids))})")
