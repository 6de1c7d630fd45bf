"""Order documents in a ring by descending id, range-partitioned into blocks to limit task size.

Each document's successor has the next smaller ``doc_id``, and the last wraps around to the first.
Null ids sort last, ties are broken by text, and duplicate rows are adjacent. Rows with the same id
belong to the same block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal
from yardbook.jvm import estimated_bytes
from yardbook.llm.documents import text_or_empty

TASK_BYTES = 8 << 20
_BLOCKS_PER_TASK = 16
# The driver collects only one id per block. Past this limit, the block size grows instead.
_MAX_BLOCKS = 1 << 20
_ROW_BYTES = 500


def build_ring(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (null as empty), ``block`` and ``place`` (position in the block).

    Each block ends with a copy of the next block's first row, flagged ``lent``; drop these overlap
    rows after use. Texts are shuffled once, and later per-block operations need no further shuffle.
    Empty input returns no rows.
    """
    docs = docs.select("doc_id", text_or_empty())
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max(shuffle_partitions, estimated_bytes(docs) // TASK_BYTES), _MAX_BLOCKS // 4
    )
    upper_bounds = _sample_block_upper_bounds(
        docs, min(num_partitions * _BLOCKS_PER_TASK, _MAX_BLOCKS)
    )
    bounds_array = nested_literal(upper_bounds, "array<bigint>")

    df = docs.withColumn(
        "block", _count_below(bounds_array, len(upper_bounds), F.col("doc_id"))
    )
    is_upper_bound = F.get(bounds_array, "block") == F.col("doc_id")
    is_overlap = F.explode(
        F.when(is_upper_bound, F.lit([False, True])).otherwise(F.lit([False]))
    )
    block = (F.col("block") + F.col("lent").cast("int")) % max(len(upper_bounds), 1)
    df = (
        df.withColumn("lent", is_overlap)
        .withColumn("block", block)
        .repartition(num_partitions, "block")
    )
    window = Window.partitionBy("block").orderBy("lent", F.desc("doc_id"), "text")
    return df.withColumn("place", F.row_number().over(window))


def get_next_value(column: str) -> Column:
    """Return the next row's value of a non-null column. Requires ``block`` and ``place``."""
    window = Window.partitionBy("block").orderBy("place")
    return F.coalesce(F.lead(column).over(window), F.first(column).over(window))


def _sample_block_upper_bounds(docs: DataFrame, num_blocks: int) -> list[int]:
    """Return the max id and a size-weighted sample of ids, so long texts get narrower id ranges."""
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / (
        F.octet_length("text") + _ROW_BYTES
    )
    sample = (
        docs_with_id.select("doc_id", sample_key.alias("draw"))
        .orderBy("draw")
        .limit(num_blocks)
    )
    upper_bounds = (
        sample.select("doc_id").union(docs_with_id.agg(F.max("doc_id"))).dropna()
    )
    return sorted(set(upper_bounds.toArrow()["doc_id"].to_pylist()))


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` by binary search. A null value returns 0."""
    strides = F.lit([2**power for power in range(size.bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
