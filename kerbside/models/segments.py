"""K-means segmentation of parishes by complaint volume and category mix."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop, when

from kerbside.functions.statistics import has_variance
from kerbside.operators.relational import count_by, add_pushdown_barrier
from kerbside.plans import silver
from kerbside.plans.silver import SilverViews
from kerbside.schemas import PARISH
from kerbside.session import run_concurrently
from kerbside.storage.scratch import materialize

PROFILE_FEATURES = ["complaints", "share_recolha", "share_pragas"]

NUM_SEGMENTS = 4
MIN_COMPLAINTS = 30
NUM_RESTARTS = 3
MAX_ITERATIONS = 300
PROFILES_PER_TASK = 250_000
MIN_PARTITIONS = 2


def build_parish_profiles(geography: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the complaint count and flag shares of each parish that reaches ``MIN_COMPLAINTS``."""
    return (
        add_pushdown_barrier(incidents.select(PARISH, "is_pedido_recolha", "is_pragas"))
        .groupBy(PARISH)
        .agg(
            count("*").alias("complaints"),
            avg("is_pedido_recolha").alias("share_recolha"),
            avg("is_pragas").alias("share_pragas"),
        )
        .filter(col("complaints") >= MIN_COMPLAINTS)
        .join(silver.get_parish_keys(geography), PARISH)
        .withColumnRenamed(PARISH, "freguesia_norm")
    )


def segment_profiles(profiles: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment``, the k-means cluster of the standardised profile.

    Segments are numbered from 1 in ascending order of complaint volume.
    """
    profiles = materialize(profiles)
    num_parishes = profiles.count()
    if not num_parishes:
        return profiles.withColumn("segment", lit(1))
    features = _standardised_features(profiles)

    # Random initialisation depends on partitioning and row order, so make both deterministic.
    weighted_df = count_by(profiles, PROFILE_FEATURES, "weight")
    partitioned_df = weighted_df.repartition(
        MIN_PARTITIONS + num_parishes // PROFILES_PER_TASK, *PROFILE_FEATURES
    )
    training_df = materialize(
        partitioned_df.sortWithinPartitions(*PROFILE_FEATURES).withColumn(
            "features", features
        )
    )
    model = _fit_best_kmeans(training_df, k)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    predictions_df = model.transform(profiles.withColumn("features", features))
    return predictions_df.select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )


def parish_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parishes into four segments by complaint volume and category mix."""
    views = SilverViews.over(spark, data_dir)
    return segment_profiles(build_parish_profiles(views.geography, views.incidents))


def _standardised_features(profiles: DataFrame) -> Column:
    """Return a vector of z-scores for log volume and the two shares. Constant features become 0."""
    raw_features = [ln("complaints"), col("share_recolha"), col("share_pragas")]
    # Cast to single precision to hide floating-point noise caused by summation order.
    moments = [
        array(avg(feature), when(has_variance(feature), stddev_pop(feature))).cast(
            "array<float>"
        )
        for feature in raw_features
    ]
    z_scores = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(raw_features, profiles.agg(*moments).first())
    ]
    return array_to_vector(array(*z_scores))


def _fit_best_kmeans(training_df: DataFrame, k: int) -> KMeansModel:
    """Fit several seeds and return the model with the most non-empty clusters, then lowest cost."""

    def sort_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_nonempty, np.float32(model.summary.trainingCost)

    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    params = dict(
        k=k, weightCol="weight", initSteps=k, maxIter=MAX_ITERATIONS, solver="row"
    )
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, training_df)
        for seed in range(NUM_RESTARTS)
    ]
    return min(run_concurrently(training_df.sparkSession, *fit_tasks), key=sort_key)
