"""Cluster teams into playing styles by shot location and turnover rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.functions.numeric import flag
from courtflow.functions.text import SHOTS
from courtflow.sources.scratch import materialize

# Maps each feature in a team's profile to the prefix of the outcomes it counts.
SHARE_FEATURES = {
    "three_share": "three",
    "paint_share": "paint",
    "two_share": "two",
    "turnover_share": "turnover",
}

_MAX_ITERATIONS = 1000


def cluster_styles(
    events: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Return each team's profile, k-means ``cluster`` and ``distance`` from the cluster centroid."""
    profiles = materialize(
        events.filter(
            F.col("team").isNotNull() & F.col("outcome").isin(*SHOTS, "turnover")
        )
        .groupBy("team")
        .agg(
            *(
                F.avg(flag(F.col("outcome").startswith(prefix))).alias(name)
                for name, prefix in SHARE_FEATURES.items()
            )
        )
    )
    # Spark's k-means fails if it finds fewer than k initial centroids, so cap k at the number of
    # distinct profiles and run one initialisation step per cluster.
    k = profiles.select(*SHARE_FEATURES).distinct().limit(num_clusters).count()
    if k > 1:
        features = profiles.withColumn(
            "features", array_to_vector(F.array(*SHARE_FEATURES))
        )
        model = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-5,
            predictionCol="cluster",
        ).fit(features)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(f"The styles did not settle in {_MAX_ITERATIONS} steps.")
        clustered = model.transform(features)
    else:
        clustered = profiles.withColumn("cluster", F.lit(0))
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in SHARE_FEATURES)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in SHARE_FEATURES)
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "team", *SHARE_FEATURES, "cluster", distance.alias("distance")
    )
