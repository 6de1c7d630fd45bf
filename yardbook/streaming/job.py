"""Base class and shared helpers for streaming jobs.

Late rows must never be dropped, so no watermarks are used. Each job stores its state in keyed
tables and reads and rewrites only the partitions affected by each micro-batch. Batch processing is
idempotent, so a job can be safely restarted after stopping at any point.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardbook.sources.keyed_table import KeyedTable
from yardbook.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the given input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


class StreamJob(ABC):
    """A streaming job with tables and checkpoints under ``out_dir``; ``result`` is its output."""

    result: KeyedTable

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of the :meth:`prepare` output."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or uses ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.out_dir}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated result."""
        self.start(*streams).awaitTermination()
        return self.result.read()

    def _table(
        self, name: str, key_schema: str, value_schema: str, **layout: dict
    ) -> KeyedTable:
        path = f"{self.out_dir}/{name}"
        key_columns = [field.split()[0] for field in key_schema.split(",")]
        return KeyedTable(
            self.spark, path, f"{key_schema}, {value_schema}", key_columns, **layout
        )
