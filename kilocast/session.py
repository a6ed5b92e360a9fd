"""SparkSession factory and default configuration for kilocast jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A job generates more classes than the default codegen cache size of 100, and loops and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams and loops checkpoint often, so let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("kilocast").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
