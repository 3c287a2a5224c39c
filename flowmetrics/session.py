"""Session settings the jobs are designed for.

The library never starts a session; callers apply these to their own.
"""

from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
RUNTIME_SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Event files are ~1-2 KB each: count a file open as 8 KB, not 4 MB, so a
    # scan task packs thousands of them instead of a few dozen.
    "spark.sql.files.openCostInBytes": "8192",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_SETTINGS` and size file listing to the cluster.

    A stream of one file per event hands Spark thousands of new paths per
    micro-batch. Spark lists them with a parallel job of up to 10,000 tasks by
    default; one task per core of the cluster is enough and far cheaper.
    """
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max(1, spark.sparkContext.defaultParallelism)),
    )
    return spark


def build_session(app_name: str = "flowmetrics", master: str | None = None) -> SparkSession:
    """A session with UTC time, AQE and the settings above (for the command line)."""
    builder = SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC")
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
