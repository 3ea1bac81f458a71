"""SparkSession setup with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by exchange wallets, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting: use a shuffled hash join when a per-wallet table's partitions fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each sort and aggregate in a task zeroes its own memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # A single micro-batch or iteration generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "txrisk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_local_settings(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode (a single process on one machine)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return the defaults for local mode, where Spark's 200 shuffle partitions only add overhead."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": num_cores} if is_local(spark) else {}
