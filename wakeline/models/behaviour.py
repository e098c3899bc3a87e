"""Cluster vessels by their speed behaviour using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from wakeline.analytics.fixes import MOVING_KNOTS
from wakeline.functions import named, with_columns
from wakeline.models.training import SEED, repartition_deterministically, with_features
from wakeline.sources.scratch import materialize
from wakeline.sources.storage import StoragePath

CLUSTERS = 6
MIN_FIXES = 30

# k-means can converge to a poor local optimum, so restart while the unexplained variance ratio exceeds this threshold.
GOOD_FIT_THRESHOLD = 0.27
MAX_STARTS = 5

FEATURES = {
    "mean_sog": "avg(sog)",
    "sd_sog": "stddev_pop(sog)",
    "still_share": f"avg(double(sog < {MOVING_KNOTS}))",
}


def speed_profiles(fixes: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each vessel that has at least ``MIN_FIXES`` non-null speeds."""
    vessels = fixes.groupBy("mmsi").agg(*named(**FEATURES, speeds="count(sog)"))
    return vessels.filter(f"speeds >= {MIN_FIXES}").drop("speeds")


def _standardised_features(scaling: dict[str, list[float]]) -> list[str]:
    return [
        f"(({name} - {mean}D) / {stddev}D)" if stddev else "0D"
        for name, (mean, stddev) in scaling.items()
    ]


def _fit_centroids(points: DataFrame, variance: float) -> list[list[float]]:
    fits = []
    for attempt in range(MAX_STARTS):
        model = KMeans(k=CLUSTERS, seed=SEED + attempt, maxIter=100, tol=0.01).fit(
            points
        )
        fits.append(
            (
                CLUSTERS - len(model.clusterCenters()),
                model.summary.trainingCost,
                attempt,
                model,
            )
        )
        if (
            fits[-1][:2] <= (0, GOOD_FIT_THRESHOLD * variance)
            or not model.summary.trainingCost
        ):
            break
    return sorted(centroid.tolist() for centroid in min(fits)[-1].clusterCenters())


def fit_clusters(profiles: DataFrame, path: str) -> None:
    """Fit k-means and save each feature's mean and standard deviation, plus the scaled centroids, slowest first."""
    moments = {
        name: f"array(avg({name}), IF(max({name}) - min({name}) > 1e-12, stddev_pop({name}), 0))"
        for name in FEATURES
    }
    scaling = profiles.select(*named(**moments, vessels="count(*)")).first().asDict()
    vessel_count = scaling.pop("vessels")
    centroids = [[0.0] * len(FEATURES)]
    if varying_feature_count := sum(1 for _, stddev in scaling.values() if stddev):
        points = repartition_deterministically(
            with_features(profiles, _standardised_features(scaling)),
            ["mmsi"],
            vessel_count,
        )
        centroids = _fit_centroids(
            points, variance=vessel_count * varying_feature_count
        )
    StoragePath(profiles.sparkSession, f"{path}/model.json").write_json(
        {"scaling": scaling, "centres": centroids}
    )


def assign_clusters(profiles: DataFrame, path: str) -> DataFrame:
    """Add a ``cluster`` column with the index of the nearest saved centroid."""
    model = StoragePath(profiles.sparkSession, f"{path}/model.json").read_json()
    scaled_features = _standardised_features(model["scaling"])
    distance_exprs = ", ".join(
        " + ".join(f"pow({x} - {c}D, 2)" for x, c in zip(scaled_features, centroid))
        for centroid in model["centres"]
    )
    with_distances = with_columns(profiles, distances=f"array({distance_exprs})")
    return with_distances.select(
        *profiles.columns,
        *named(cluster="int(array_position(distances, array_min(distances))) - 1"),
    )


def cluster_vessels(fixes: DataFrame, path: str) -> DataFrame:
    """Fit the clusters, save them under ``path`` and return each vessel's profile with its cluster."""
    profiles = materialize(speed_profiles(fixes), "profiles")
    fit_clusters(profiles, path)
    return assign_clusters(profiles, path)
