"""SparkSession builders with defaults tuned for the warehouse jobs."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Star schema joins are one-to-one. When all partitions are small, a shuffled hash join avoids two sorts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LAUNCH_MECHANISM = "VFORK" if sys.platform == "linux" else "POSIX_SPAWN"


def build_session(
    app_name: str = "tremorlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster set by ``spark-submit``. Job results do not depend on these defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Without Hadoop's native library, every file write spawns a process. These make that rarer and cheaper.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.defaultJavaOptions": f"-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism={_LAUNCH_MECHANISM}",
    }
    return build_session(settings={**local_settings, **(settings or {})})
