"""SparkSession setup for the CLI. The library itself runs on any classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # By default, sketch aggregates fall back to sort-based aggregation above 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("shelfgauge").config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
