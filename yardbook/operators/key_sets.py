"""Filter rows by key without shuffling them, for keys with many rows or large rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.bloom import split_by_bloom_filter
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize_with_metrics, materialize_table

MAX_BROADCAST_KEYS = 200_000


@dataclass(frozen=True)
class KeySet:
    """A set of distinct ``keys``. Without a ``count``, the planner chooses the join strategy."""

    keys: DataFrame
    count: int | None = None

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Return the exact ``semi`` or ``anti`` join of ``rows`` with these keys.

        Small key sets are broadcast. For larger sets, only a Bloom filter is broadcast and its few
        false positives are identified from the key columns, scanning ``rows`` up to three times.
        """
        join_keys = self.keys.columns
        if self.count is None or self.count <= MAX_BROADCAST_KEYS:
            return self._plain_join(rows, how)
        hashed_rows, hashed_keys = (
            side.withColumn("_hash", F.xxhash64(*join_keys))
            for side in (rows, self.keys)
        )
        candidates, unmatched = split_by_bloom_filter(
            hashed_rows, hashed_keys, "_hash", self.count
        )
        # Wrap the key in a struct so that keys containing nulls still match when joined back.
        candidates = candidates.withColumn("_key", F.struct(*join_keys))
        unmatched_keys = (
            candidates.select(*join_keys).distinct().join(self.keys, join_keys, "anti")
        )
        false_positive_keys = materialize_keys(
            unmatched_keys.select(F.struct(*join_keys).alias("_key")), ["_key"]
        )
        if how == "semi":
            return false_positive_keys._plain_join(candidates, "anti").select(
                *rows.columns
            )
        false_positive_rows = false_positive_keys._plain_join(
            candidates, "semi"
        ).select(*rows.columns)
        return unmatched.drop("_hash").unionByName(false_positive_rows)

    def _plain_join(self, rows: DataFrame, how: str) -> DataFrame:
        can_broadcast = self.count is not None and self.count <= MAX_BROADCAST_KEYS
        keys_df = F.broadcast(self.keys) if can_broadcast else self.keys
        return join_summary(rows, keys_df, keys_df.columns, how)


def materialize_keys(rows: DataFrame, keys: list[str]) -> KeySet:
    """Materialize and count the distinct ``keys`` of ``rows``."""
    distinct_keys = rows.select(*keys).distinct()
    keys_df, metrics = materialize_with_metrics(
        distinct_keys, materialize_table, keys=F.count("*")
    )
    return KeySet(keys_df, metrics["keys"])
