"""Build a Spark session tuned for these jobs. The jobs also work with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Pages can be hundreds of kilobytes, and Arrow batches cannot spill to disk.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # HTML compresses about 10x, so even a small split is expensive to process.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding ``DEFAULT_SETTINGS``."""
    builder = SparkSession.builder.appName("yardbook").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
