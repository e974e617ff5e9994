"""SparkSession setup for running the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tasks are short in local mode, so per-task setup overhead dominates.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "256k",
    "spark.shuffle.checksum.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
}


def get_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with ``cores`` threads if given, else the spark-submit session."""
    builder = SparkSession.builder.appName("tabsmith").config(map=_SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
