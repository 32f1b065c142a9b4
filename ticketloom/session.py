"""Build a Spark session with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Speculative execution would duplicate billable model calls.
    "spark.speculation": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stateful streams never evict their state, so it must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The stages share a lot of generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On some Linux kernels, a loopback connection to a Python worker deadlocks when its buffers fill in both directions.
# Clusters must opt in explicitly, because the socket directory needs a short path.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = RECOMMENDED_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("ticketloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
