"""Spark session for jobs that are started from the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "orderloom", conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )
