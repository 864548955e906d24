"""Spark session builder with recommended settings. The library does not require any of them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have few partitions, so write them concurrently instead of sorting all rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A job's queries share generated cleaning code, which overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use Java's case mapping. ICU's takes seconds to initialize per JVM and differs only for recent Unicode letters.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Micro-batches are cached for only a few seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override ``SETTINGS``."""
    builder = SparkSession.builder.appName("feedlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
