"""SparkSession setup for the CLI and tests. The library accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and timeouts are left to the deployment."""
    config = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("fieldcast").config(map=config).getOrCreate()
