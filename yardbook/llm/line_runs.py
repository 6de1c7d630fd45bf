"""An incremental index of line hashes, stored as levelled, sorted runs like an LSM tree.

A run is a Parquet table bucketed and sorted by ``line_hash``, so a sort-merge join does not need to
shuffle it. Each batch writes only its own run, to level 0. A level holds one run; when a second is
added, the two are compacted into the next level. Each hash is therefore rewritten a logarithmic
number of times.
"""

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_MANIFEST_SCHEMA = "batches int, buckets int, levels array<string>"


class LineHashIndex:
    """The index in ``folder`` as of the last committed batch. Supports one writer at a time.

    A batch is committed once it is in the manifest, so an interrupted batch can be retried.
    ``levels`` holds the name of each level's run, if any; other runs are no longer read and can be
    deleted. A new index has one bucket per shuffle partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        initial_manifest = 0, int(spark.conf.get("spark.sql.shuffle.partitions")), []
        self.batches, self.buckets, self.levels = (
            self._last_manifest() or initial_manifest
        )

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_hash`` and ``doc_id`` rows for documents not in any earlier batch.

        The ``keeper`` of a new line is the largest ``doc_id`` in the batch that contains it. For a
        line that is already indexed, the batch only increases the document count.
        """
        line_docs = lines.select("line_hash", F.col("doc_id").cast("long")).distinct()
        stats = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        unseen = stats
        for run in self._runs():
            unseen = unseen.join(run.hint("merge"), "line_hash", "left_anti")
        entries = stats.drop("keeper").unionByName(
            unseen.drop("n_docs"), allowMissingColumns=True
        )
        entries = entries.repartition(self.buckets, "line_hash").groupBy("line_hash")
        run = self._write(
            entries.agg(*(F.max(name).alias(name) for name in ("n_docs", "keeper")))
        )
        self._commit(self._compacted(run, self.levels))

    def read(self) -> DataFrame:
        """Return the document count (``n_docs``) and ``keeper`` id for each ``line_hash``."""
        return reduce(
            _merge_runs, self._runs() or [self.spark.createDataFrame([], _RUN_SCHEMA)]
        )

    def _compacted(self, new_run: str, levels: list[str | None]) -> list[str | None]:
        existing_run, *deeper_levels = levels or [None]
        if existing_run is None:
            return [new_run, *deeper_levels]
        merged_run = self._write(
            _merge_runs(self._open(new_run), self._open(existing_run))
        )
        return [None, *self._compacted(merged_run, deeper_levels)]

    def _runs(self) -> list[DataFrame]:
        return [self._open(name) for name in self.levels if name]

    # Spark reads bucketing metadata only from the catalog. The tables below are external, so
    # dropping one removes its catalog entry but keeps its files.

    def _write(self, entries: DataFrame) -> str:
        name = f"run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(name, "parquet", path=f"{self.folder}/{name}")
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _open(self, name: str) -> DataFrame:
        table = f"run_{uuid.uuid4().hex}"
        location = f"{self.folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet LOCATION '{location}'
            CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"""
        )
        run = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return run

    def _last_manifest(self) -> tuple | None:
        try:
            manifests = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
                f"{self.folder}/manifest"
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return manifests.orderBy(F.desc("batches")).first()

    def _commit(self, levels: list[list[str]]) -> None:
        manifest = self.spark.range(1, numPartitions=1).select(
            F.lit(self.batches + 1).alias("batches"),
            F.lit(self.buckets).alias("buckets"),
            F.lit(levels).cast("array<string>").alias("levels"),
        )
        manifest.write.parquet(f"{self.folder}/manifest", mode="append")
        self.batches, self.levels = self.batches + 1, levels


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two runs by hash, summing their counts. Only a hash's oldest entry has a ``keeper``."""
    # Use a join instead of a union and aggregate: Spark 4.1 incorrectly treats a union of bucketed
    # scans as still bucketed, which would leave hashes unmerged.
    older = older.toDF("line_hash", "n_old", "old_keeper")
    joined = newer.hint("merge").join(older, "line_hash", "full")
    return joined.select(
        "line_hash",
        (F.zeroifnull("n_docs") + F.zeroifnull("n_old")).alias("n_docs"),
        F.coalesce("old_keeper", "keeper").alias("keeper"),
    )
