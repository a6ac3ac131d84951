"""SparkSession builder with this library's recommended settings. Operators also work in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default type, INT96, has no statistics, which prevents data skipping when filtering on arrival time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use RocksDB because the streaming jobs' state doesn't fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording a Python call site for each expression takes longer than building a large rule set.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("tieout")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
