"""Families of methods with a like profile of imprecision, bias and scatter."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    forall,
    lit,
    sqrt,
    stddev_pop,
)

from assaylens.functions.numbers import is_finite
from assaylens.plans.catalog import get_distinct_measurands
from assaylens.schemas import MEASURAND_KEY
from assaylens.storage import materialize

PROFILE_FEATURES = ["cv_pct", "bias_mean", "bias_sd"]
_SCALED_FEATURES = [f"standard_{name}" for name in PROFILE_FEATURES]
# Sums of doubles vary in their last bits from run to run; rounding to this many digits hides that.
_SIGNIFICANT_DIGITS = 12
# The layout for k-means follows from the data alone, so that it is the same on any cluster.
_MIN_TASKS = 8
_POINTS_PER_TASK = 250_000

Point = Sequence[float]


def _round_significant(values: Sequence[float | None]) -> list[float]:
    return [float(f"{value or 0.0:.{_SIGNIFICANT_DIGITS}g}") for value in values]


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add the `_AXES`. Each figure is first scaled to at most 1, so its squares cannot overflow."""
    largest = profiles.agg(*(F.max(F.abs(name)) for name in PROFILE_FEATURES)).first()
    scaled = [
        col(name) / (size or 1.0) for name, size in zip(PROFILE_FEATURES, largest)
    ]
    moments = profiles.agg(*(array(avg(x), stddev_pop(x)) for x in scaled)).first()
    return profiles.withColumns(
        {
            axis: (x - mean) / sd if sd else lit(0.0)
            for axis, x, (mean, sd) in zip(
                _SCALED_FEATURES, scaled, map(_round_significant, moments)
            )
        }
    )


def _squared_distance(centre: Column) -> Column:
    return sum(
        F.pow(col(axis) - centre[i], 2) for i, axis in enumerate(_SCALED_FEATURES)
    )


def _assign_clusters(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest centre, and the squared distance to it."""
    distances = array(*(_squared_distance(lit(list(centre))) for centre in centres))
    nearest = array_position(distances, array_min(distances)).cast("int") - 1
    return points.withColumns({"cluster": nearest, "gap": array_min(distances)})


def _fit_k_means(
    points: DataFrame, n_points: int, n_clusters: int, seed: int
) -> list[Point]:
    """MLlib's centres. A fixed layout of the distinct profiles makes its draws repeatable."""
    weighted = (
        points.groupBy(*_SCALED_FEATURES)
        .count()
        .repartition(max(_MIN_TASKS, n_points // _POINTS_PER_TASK), *_SCALED_FEATURES)
        .sortWithinPartitions(*_SCALED_FEATURES)
        .select(array_to_vector(array(*_SCALED_FEATURES)).alias("features"), "count")
    )
    model = KMeans(
        k=n_clusters, seed=seed, weightCol="count", maxIter=100, tol=1e-2
    ).fit(weighted)
    return [_round_significant(centre) for centre in model.clusterCenters()]


def _fill_empty_clusters(
    points: DataFrame, centres: Sequence[Point], n_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Assign the points, giving the farthest a cluster of its own while there are too few."""
    while True:
        assigned = _assign_clusters(points, centres)
        clusters = (
            assigned.groupBy("cluster")
            .agg(
                count("*").alias("size"),
                array(*map(avg, _SCALED_FEATURES)).alias("mean"),
                F.max(array("gap", *_SCALED_FEATURES)).alias("farthest"),
            )
            .collect()
        )
        gap, *farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) == n_clusters or gap == 0:
            return assigned, clusters
        centres = [centres[cluster.cluster] for cluster in sorted(clusters)] + [
            farthest
        ]


def cluster_measurands(
    qc_summary: DataFrame,
    eqa_summary: DataFrame,
    mappings: DataFrame,
    n_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the directly measured measurands by their standardised `PROFILE`.

    Clusters are numbered by falling size, and `distance` is to the cluster's mean.
    """
    profiles = materialize(
        get_distinct_measurands(mappings)
        .filter(~col("is_ratio"))
        .join(qc_summary, MEASURAND_KEY)
        .join(eqa_summary, MEASURAND_KEY)
        .select(*MEASURAND_KEY, *PROFILE_FEATURES)
    ).filter(forall(array(*PROFILE_FEATURES), is_finite))
    n_points = profiles.count()
    if n_points == 0:
        return profiles.withColumns({"cluster_no": lit(1), "distance": lit(0.0)})

    points = _standardise_features(profiles)
    assigned, clusters = _fill_empty_clusters(
        points, _fit_k_means(points, n_points, n_clusters, seed), n_clusters
    )
    clusters.sort(key=lambda cluster: (-cluster.size, cluster.cluster))
    indices = lit([cluster.cluster for cluster in clusters])
    means = lit([_round_significant(cluster.mean) for cluster in clusters])
    return (
        assigned.withColumn(
            "cluster_no", array_position(indices, col("cluster")).cast("int")
        )
        .withColumn(
            "distance", sqrt(_squared_distance(element_at(means, col("cluster_no"))))
        )
        .select(*MEASURAND_KEY, *PROFILE_FEATURES, "cluster_no", "distance")
    )
