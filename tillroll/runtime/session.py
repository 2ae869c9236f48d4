"""Spark session builders for CLI and streaming jobs. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# None of these settings affects query results.
STREAM_SETTINGS = {
    # State for running product totals grows with the number of products, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one class loader so generated code is compiled once rather than once per stream.
    "spark.sql.artifact.isolation.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    **STREAM_SETTINGS,
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one sketch per cell in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streams checkpoint a DataFrame in every micro-batch; without cleanup the files accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tillroll").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def build_stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create a streaming session with the config of ``spark`` and the given state partition count.

    A stream takes its state partition count from the session on first start, and commits every
    partition in every micro-batch. A separate session lets that count differ from the shuffle
    partition count of batch jobs in the same application.
    """
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**runtime_overrides, **STREAM_SETTINGS}.items():
        # The builder also records application-level settings, which a session cannot modify.
        if session.conf.isModifiable(key) or key.startswith("spark.tillroll."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
