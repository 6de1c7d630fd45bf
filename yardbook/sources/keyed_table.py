"""A partitioned Parquet table that supports upserts and replacing rows by key.

Each commit is a regular Spark write to ``data/batch=<n>`` containing the new rows plus the
unchanged rows of the directories that held their keys. ``manifest.txt`` lists the active
directories, one per line, and is replaced last. A reader that scans only those directories sees
each row once, and a job that fails midway leaves the table unchanged. Assumes a single writer.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from yardbook.jvm import Storage, escape_glob
from yardbook.operators.key_sets import KeySet
from yardbook.runtime import materialize

# Partition column names mapped to SQL expressions over the key. A commit rewrites whole
# directories, so leagues are grouped in blocks to keep partition size independent of league count.
SEASON_PARTITIONING = {"season": "season", "league_block": "league_id DIV 1000"}
WEEK_PARTITIONING = {"season": "season", "week_no": "week_no"} | SEASON_PARTITIONING


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table. ``key`` columns are never null; a key may have zero or more rows."""

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    partitions: Mapping[str, str] = field(default_factory=WEEK_PARTITIONING.copy)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._conform(self._scan(self.folders()))

    def lookup(
        self, lookup_keys: DataFrame | KeySet, on: list[str] | None = None
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys`` on the full key, or on the key columns ``on``.

        Only the partitions of ``lookup_keys`` are scanned, so ``on`` must determine the partition.
        """
        lookup_keys = _to_key_set(lookup_keys, on or self.key)
        pruned_df = self._scan(self._in_partitions_of(lookup_keys.keys, self.folders()))
        return self._conform(lookup_keys.join(pruned_df, "semi"))

    def upsert(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge the batch with the existing rows for its keys using ``merge_fn``.

        ``merge_fn`` must be insensitive to row order and duplicates, so that batches can arrive
        late or be replayed. Returns ``merge_fn`` applied to the batch alone.
        """
        batch_df = materialize(merge_fn(self._conform(batch_df)))
        self.replace(merge_fn(self.lookup(batch_df).unionByName(batch_df)), batch_df)
        return batch_df

    def replace(self, rows: DataFrame, keys: DataFrame | KeySet | None = None) -> None:
        """Replace all existing rows for ``keys`` (default: the keys in ``rows``) with ``rows``.

        ``keys`` must include every key in ``rows`` and is read several times. Passing the result
        of ``materialize_keys`` avoids shuffling the existing rows to find the unchanged ones.
        """
        rows = self._conform(rows)
        partition_dirs = self.folders()
        stale_dirs = []
        if partition_dirs:
            if keys is None:
                keys = rows = materialize(rows)
            keys = _to_key_set(keys, self.key)
            if stale_dirs := self._holding(
                keys, self._in_partitions_of(keys.keys, partition_dirs)
            ):
                unchanged_df = keys.join(self._scan(stale_dirs), "anti")
                rows = rows.unionByName(self._conform(unchanged_df))
        active_dirs = sorted(
            {*partition_dirs, *self._write_batch(rows, partition_dirs)}.difference(
                stale_dirs
            )
        )
        with self._storage.drafts() as staging_dir:
            manifest_text = "".join(f"data/{directory}\n" for directory in active_dirs)
            self._storage.write_text(self._manifest, manifest_text, staging_dir)

    def folders(self) -> list[str]:
        """Return the active partition directories, relative to ``data``."""
        if not self._storage.exists(self._manifest):
            return []
        lines = self._storage.read_text(self._manifest).split("\n")
        return [line.removeprefix("data/") for line in lines if line]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, safe to delete while no job is running."""
        orphaned_dirs = set(self._written("batch=*")).difference(self.folders())
        return [
            f"{self._storage.root}/{directory}" for directory in sorted(orphaned_dirs)
        ]

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, f"{self.path}/data")

    @property
    def _manifest(self) -> str:
        return f"{self.path}/manifest.txt"

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(DataType.fromDDL(self.schema))

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        schema = DataType.fromDDL(f"{self.schema}, batch int")
        root = self._storage.root
        if not partition_dirs:
            return self.spark.range(0).select().to(schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(
            *(escape_glob(f"{root}/{directory}") for directory in partition_dirs)
        )

    def _partition(self) -> Column:
        segments = (
            F.concat(F.lit(f"{name}="), F.expr(sql))
            for name, sql in self.partitions.items()
        )
        return F.concat_ws("/", *segments)

    def _in_partitions_of(
        self, rows: DataFrame, partition_dirs: list[str]
    ) -> list[str]:
        target_partitions = (
            _collect_partition_names(rows, self._partition()) if partition_dirs else ()
        )
        return [
            directory
            for directory in partition_dirs
            if unquote(directory).partition("/")[2] in target_partitions
        ]

    def _holding(self, keys: KeySet, partition_dirs: list[str]) -> list[str]:
        matched_df = keys.join(self._scan(partition_dirs), "semi")
        partition_path = F.format_string("batch=%d/%s", "batch", self._partition())
        matched_dirs = (
            _collect_partition_names(matched_df, partition_path)
            if partition_dirs
            else ()
        )
        return [
            directory
            for directory in partition_dirs
            if unquote(directory) in matched_dirs
        ]

    def _write_batch(self, rows: DataFrame, partition_dirs: list[str]) -> list[str]:
        batch_ids = [
            int(directory.partition("/")[0].removeprefix("batch="))
            for directory in partition_dirs
        ]
        candidate_dirs = (
            f"batch={batch_id}" for batch_id in count(max(batch_ids, default=0) + 1)
        )
        root = self._storage.root
        batch_dir = next(
            name
            for name in candidate_dirs
            if not self._storage.exists(f"{root}/{name}")
        )
        output_df = rows.withColumns(
            {name: F.expr(sql) for name, sql in self.partitions.items()}
        )
        # Rebalancing coalesces a small partition into one file and splits a large one.
        rebalanced_df = output_df.hint("rebalance", *self.partitions)
        rebalanced_df.write.partitionBy(*self.partitions).parquet(f"{root}/{batch_dir}")
        return self._written(batch_dir)

    def _written(self, batch_glob: str) -> list[str]:
        partition_glob = "".join(f"/{name}=*" for name in self.partitions)
        return self._storage.glob(self._storage.root, batch_glob + partition_glob)


def _to_key_set(keys: DataFrame | KeySet, on: list[str]) -> KeySet:
    return keys if isinstance(keys, KeySet) else KeySet(keys.select(*on).distinct())


def _collect_partition_names(rows: DataFrame, partition_path: Column) -> set[str]:
    """Collect the distinct partition paths: one per directory, so no larger than a manifest."""
    return {name for (name,) in rows.select(partition_path).distinct().collect()}
