"""Segment applicants with k-means on portfolio size and product mix.

A single k-means run can converge to a poor local optimum, so several run in parallel and the lowest-cost one is kept.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log10,
    struct,
    upper,
)

from feedlake.analytics.applicants import add_applicant_column
from feedlake.layout import GENERIC, PRODUCT_KEY
from feedlake.operators.gold import is_active
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_listing

NUM_SEGMENTS = 5
PROFILE_COLUMNS = ["log_size", "generic_share", "discontinued_share", "patented_share"]

NUM_KMEANS_RUNS = 4

# Training takes a few dozen iterations. Failing to converge within this limit raises an error.
MAX_PASSES = 10_000


def build_applicant_profiles(products: DataFrame, patents: DataFrame) -> DataFrame:
    """Compute each applicant's log product count and its shares of generic, discontinued and patented products."""
    is_generic = upper("appl_type").eqNullSafe(GENERIC)
    patented = patents.select(*PRODUCT_KEY, lit(True).alias("is_patented")).distinct()
    product_count = count("*")
    applicant_products = (
        add_applicant_column(products)
        .groupBy("applicant", *PRODUCT_KEY)
        .agg(
            bool_or(is_generic).alias("is_generic"),
            bool_or(~is_active()).alias("is_discontinued"),
        )
    )
    return (
        join_aggregate(applicant_products, patented, PRODUCT_KEY, "left")
        .groupBy("applicant")
        .agg(
            log10(product_count).alias("log_size"),
            (count_if("is_generic") / product_count).alias("generic_share"),
            (count_if("is_discontinued") / product_count).alias("discontinued_share"),
            (count_if("is_patented") / product_count).alias("patented_share"),
        )
    )


def assign_segments(profiles: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each profile's ``segment``, numbered from 0 for the smallest applicants."""
    profiles = stage(profiles)
    # Many small applicants have identical profiles, so training on weighted distinct profiles is much cheaper.
    points = stage(
        profiles.groupBy(array(*PROFILE_COLUMNS).alias("point")).agg(
            count("*").alias("weight")
        )
    )
    sample_points = [row.point for row in points.take(n_segments + 1)]
    centroids = (
        sample_points
        if len(sample_points) <= n_segments
        else _fit_best_centroids(points, n_segments)
    )
    return profiles.withColumn(
        "segment", _find_nearest_centroid(sorted(centroids)) if centroids else lit(0)
    )


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to each profile."""
    distances = (
        sum((col(name) - value) ** 2 for name, value in zip(PROFILE_COLUMNS, centroid))
        for centroid in centroids
    )
    candidates = (
        struct(dist.alias("distance"), lit(i).alias("segment"))
        for i, dist in enumerate(distances)
    )
    return array_min(array(*candidates))["segment"]


def _fit_best_centroids(points: DataFrame, n_segments: int) -> list[list[float]]:
    training = points.select(array_to_vector("point").alias("features"), "weight")

    def fit(seed: int) -> KMeansModel:
        model = KMeans(
            k=n_segments, weightCol="weight", maxIter=MAX_PASSES, seed=seed
        ).fit(training)
        if model.summary.numIter >= MAX_PASSES:
            raise RuntimeError(
                f"the applicant segments did not converge in {MAX_PASSES} passes"
            )
        return model

    with ThreadPoolExecutor(NUM_KMEANS_RUNS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(points.sparkSession)(fit), seed)
            for seed in range(NUM_KMEANS_RUNS)
        ]
    # Models with an empty cluster rank last.
    models = (future.result() for future in futures)
    best_model = min(
        models,
        key=lambda model: (0 in model.summary.clusterSizes, model.summary.trainingCost),
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def applicant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current applicants into five segments, such as large generic manufacturers and small patent holders."""
    listing = read_current_listing(spark, data_dir, described=True)
    return assign_segments(build_applicant_profiles(listing.products, listing.patents))
