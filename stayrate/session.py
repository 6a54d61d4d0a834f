"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create a new one. Results do not depend on its settings.

    Configure the master, memory, shuffle partitions and ``spark.checkpoint.dir`` through
    ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
