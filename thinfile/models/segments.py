"""Segment borrowers by behaviour with k-means, and derive default labels from the riskiest segment."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.draws import SEED
from thinfile.functions.numeric import total, weighted_sum
from thinfile.models.training import materialize_for_training
from thinfile.operators.encoding import BEHAVIOR_ENCODING
from thinfile.operators.labels import LABEL
from thinfile.operators.reshape import fill_non_finite
from thinfile.operators.scaling import fit_scales
from thinfile.session import checkpoint, run_concurrently

DEFAULT_NUM_CLUSTERS = 4
MAX_CLUSTERS = 10_000
NUM_RESTARTS = 10
MAX_ITERATIONS = 3_000

# Each restart caches its own copy of the points, so concurrency is limited to keep the total within this bound.
MAX_CACHED_POINTS = 2_000_000

# Weights applied to a segment's feature means to compute its risk score.
SEGMENT_RISK_WEIGHTS = {
    "debt_burden_ratio": 1.0,
    "income_consistency_score": -0.5,
    "loan_repayment_consistency": -0.5,
}


def validate_num_clusters(k: int) -> None:
    """Raise if ``k`` is too small to separate the data, or too large to keep the cluster summary small."""
    if not 2 <= k <= MAX_CLUSTERS:
        raise InvalidInputError(
            f"The number of clusters must be from 2 to {MAX_CLUSTERS:,}, not {k}"
        )


def segment(
    features_df: DataFrame,
    k: int = DEFAULT_NUM_CLUSTERS,
    columns: Sequence[str] = BEHAVIOR_ENCODING.numeric,
    starts: int = NUM_RESTARTS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``point`` (the z-scores of ``columns``) and the ``cluster`` assigned by the best of ``starts`` k-means runs.

    ``features_df`` is read several times, so it should be materialised. The result is checkpointed.
    """
    validate_num_clusters(k)
    num_rows, features_df = features_df.count(), fill_non_finite(features_df, columns)
    scaled_df = features_df.withColumn(
        "point", array(*(scale.z_score() for scale in fit_scales(features_df, columns)))
    )
    if num_rows == 0:
        return scaled_df.withColumn("cluster", lit(0))
    vectors_df = scaled_df.withColumn("features", array_to_vector("point"))
    train_df = materialize_for_training(
        vectors_df.select("user_id", "features"), num_rows
    )
    # MLlib's block solver fails with fewer distinct points than clusters, and outliers can exhaust its two init steps.
    kmeans = partial(
        KMeans,
        k=k,
        solver="row",
        initSteps=min(k, 5),
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster",
    )
    fit_tasks = [
        partial(kmeans(seed=seed + restart).fit, train_df) for restart in range(starts)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        fit_tasks,
        at_once=max(1, MAX_CACHED_POINTS // num_rows),
    )
    if any(model.summary.numIter >= MAX_ITERATIONS for model in models):
        raise InvalidInputError(
            f"{k} clusters did not settle within {MAX_ITERATIONS:,} iterations"
        )
    # Runs that converge to the same clusters differ only by rounding error; pick the first to keep cluster IDs stable.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.10g}")
    )
    return checkpoint(best_model.transform(vectors_df).drop("features"))


def with_distances(
    segmented_df: DataFrame, dimensions: int = len(BEHAVIOR_ENCODING.numeric)
) -> DataFrame:
    """Add ``distance_sq``, the squared Euclidean distance from each point to its cluster centroid."""
    point, centroid = col("point"), col("centre")
    centroids_df = segmented_df.groupBy("cluster").agg(
        array(*(avg(point[i]) for i in range(dimensions))).alias("centre")
    )
    distance_sq = total(
        (point[i] - centroid[i]) * (point[i] - centroid[i]) for i in range(dimensions)
    )
    # Safe to broadcast: at most MAX_CLUSTERS rows.
    return (
        segmented_df.join(broadcast(centroids_df), "cluster")
        .withColumn("distance_sq", distance_sq)
        .drop("centre")
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each cluster's size, share of borrowers, risk feature means and ``segment_risk``.

    ``loan_default`` is 1 for the riskiest cluster only; ties are broken by the lowest cluster ID.
    """
    cluster_stats_df = (
        segmented_df.groupBy("cluster")
        .agg(
            count("*").alias("borrowers"),
            *(avg(name).alias(name) for name in SEGMENT_RISK_WEIGHTS),
        )
        .withColumn("segment_risk", weighted_sum(SEGMENT_RISK_WEIGHTS))
    )
    summary_df = cluster_stats_df.agg(
        sort_array(collect_list(struct("*"))).alias("clusters"),
        max_by("cluster", struct("segment_risk", -col("cluster"))).alias("riskiest"),
        F.sum("borrowers").alias("everyone"),
    )
    return (
        summary_df.select(inline("clusters"), "riskiest", "everyone")
        .withColumn("share", col("borrowers") / col("everyone"))
        .withColumn(LABEL, (col("cluster") == col("riskiest")).cast("int"))
        .drop("riskiest", "everyone")
    )


def label_by_segment(segmented_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join each row to its cluster's ``segment_risk`` and ``loan_default`` from ``segment_profiles``."""
    # Safe to broadcast: at most MAX_CLUSTERS rows.
    return segmented_df.drop("point").join(
        broadcast(profiles_df.select("cluster", "segment_risk", LABEL)), "cluster"
    )
