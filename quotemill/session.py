"""Spark session tuning. These settings only save time and space; every job also runs without them."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Long-running jobs checkpoint intermediate results in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch can need more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Outputs have a few partitions, by status or by month. Writing them concurrently avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression triples the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.config(map=SETTINGS)
