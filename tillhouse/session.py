"""SparkSession factory for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# No job needs the Spark UI. Capturing each expression's Python call site would double the time to build a query plan.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Unspecified settings fall back to ``spark-submit`` and the cluster defaults."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
