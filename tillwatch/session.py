"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

from tillwatch.sources.scratch import is_local

RUNTIME_FILTER = "spark.sql.optimizer.runtime.bloomFilter"

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting skewed join partitions is worth the extra shuffle it may introduce.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every shuffle partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A Bloom filter on the report period's join keys prunes old responses and orders pre-shuffle.
    # Spark's defaults require a very small creation side; these allow 32 MB, for 30 million keys.
    f"{RUNTIME_FILTER}.creationSideThreshold": "2g",
    f"{RUNTIME_FILTER}.applicationSideScanSizeThreshold": "1g",
    f"{RUNTIME_FILTER}.expectedNumItems": "30000000",
    f"{RUNTIME_FILTER}.maxNumItems": "30000000",
    f"{RUNTIME_FILTER}.numBits": str(1 << 28),
    f"{RUNTIME_FILTER}.maxNumBits": str(1 << 28),
    # Use RocksDB because per-order streaming state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "tillwatch") -> SparkSession:
    """Build a session with ``SQL_DEFAULTS``. Settings from ``spark-submit`` take precedence."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording a Python call site for every column doubles the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        # Limit shuffle partitions: each state store partition writes files in every micro-batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
