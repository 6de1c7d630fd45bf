"""Optimal one-dimensional clustering within groups of any size."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from yardbook.operators.joins import join_summary
from yardbook.operators.ordered import order_groups
from yardbook.runtime import materialize

NUM_BINS = 256
_PARTS_PER_SPLIT = 16
_WIDE_BINS_PER_PASS = 8
# If within-bin error is at most this fraction of the error, the cuts are within 7% of optimal.
_HIDDEN_SHARE = 0.001
_PLAN_TYPE = pa.struct(
    {
        "tiers": pa.list_(pa.struct({"low": pa.float64(), "mean": pa.float64()})),
        "split": pa.map_(
            pa.int64(), pa.struct({"first": pa.int64(), "values": pa.int64()})
        ),
    }
)


def assign_tiers(
    df: DataFrame, keys: list[str], value_col: str, tier_count: int
) -> DataFrame:
    """Add ``tier`` (1 for the highest values) and ``tier_mean``. Equal values share a tier.

    The cut points minimise the squared distances to the tier means. Each group is pre-aggregated
    into bins, so the task that computes its cuts never sees individual rows. Bins are refined until
    those adjacent to a cut hold one distinct value and splitting the others could not give a much
    better cut. The error is then at most 1.07 times the optimum for any group size, and optimal
    for up to ``NUM_BINS`` distinct values.
    """
    df = materialize(df)
    binned = _assign_initial_bins(df, keys, value_col)
    tiers = None
    while True:
        plans = materialize(_plan_cuts(binned, keys, value_col, tier_count))
        converged = plans.where(F.size("split") == 0).select(
            *keys, F.col("tiers").alias("_tiers")
        )
        tiers = converged if tiers is None else tiers.unionByName(converged)
        pending = plans.where(F.size("split") > 0)
        if pending.isEmpty():
            break
        parent_bin = F.col("split")[F.col("bin")]
        width = F.ceil(parent_bin["values"] / _PARTS_PER_SPLIT)
        # A sub-bin's id is its first rank, negated to avoid collisions with the initial bin ids.
        sub_bin = (F.col("place") - parent_bin["first"]) % width - F.col("place")
        refined = join_summary(binned, pending, keys).withColumn(
            "bin", F.coalesce(sub_bin, "bin")
        )
        binned = materialize(refined.select(*binned.columns))
    tier = F.size(F.filter("_tiers.low", lambda low: low > F.col(value_col))) + 1
    tiered = join_summary(df, tiers, keys).withColumn("tier", tier)
    return tiered.withColumn(
        "tier_mean", F.element_at("_tiers.mean", F.col("tier"))
    ).drop("_tiers")


def _assign_initial_bins(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return each distinct value with its ``weight`` (count), ``place`` (rank) and ``bin``.

    Each bin covers a narrow range of both rank and magnitude.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))
    ranked = order_groups(counts, keys, [value_col]).rows.withColumn(
        "scale", F.asinh(value_col)
    )
    stats = ranked.groupBy(*keys).agg(
        F.count("*").alias("values"),
        F.min("scale").alias("from"),
        F.max("scale").alias("to"),
    )
    by_rank = (F.col("place") - 1) * NUM_BINS / F.col("values")
    by_scale = F.try_divide(
        (F.col("scale") - F.col("from")) * NUM_BINS, F.col("to") - F.col("from")
    )
    bin_id = (F.floor(by_rank) + F.zeroifnull(F.floor(by_scale))).alias("bin")
    return join_summary(ranked, stats, keys).select(
        *keys, value_col, "weight", "place", bin_id
    )


def _plan_cuts(
    binned: DataFrame, keys: list[str], value_col: str, tier_count: int
) -> DataFrame:
    """Compute each group's optimal ``tiers`` over whole bins, and the bins to ``split`` next."""
    bin_stats = F.struct(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.sum("weight").alias("weight"),
        F.sum(F.col(value_col) * F.col("weight")).alias("total"),
        F.min("place").alias("first"),
        F.count("*").alias("values"),
        "bin",
    )
    plan_group = partial(_plan_group_cuts, tier_count)

    def plan_groups(groups: pa.Array) -> pa.Array:
        offsets = np.cumsum(groups.value_lengths().to_numpy())
        fields = (
            np.split(field.to_numpy(), offsets)[:-1]
            for field in groups.flatten().flatten()
        )
        return pa.array(list(map(plan_group, *fields)), _PLAN_TYPE)

    plan_udf = F.arrow_udf(
        plan_groups, from_arrow_type(_PLAN_TYPE)
    ).asNondeterministic()
    bins = binned.groupBy(*keys, "bin").agg(bin_stats.alias("summed"))
    groups = bins.groupBy(*keys).agg(
        F.sort_array(F.collect_list("summed")).alias("bins")
    )
    return groups.withColumn("plan", plan_udf("bins")).select(*keys, "plan.*")


def _plan_group_cuts(tier_count: int, *bins: np.ndarray) -> tuple[list, list]:
    low, high, weight, total, first_rank, size, bin_id = bins
    edges, error = _cut(weight, total, tier_count)
    tiers = [
        (low[a], total[a:b].sum() / weight[a:b].sum()) for b, a in zip(edges, edges[1:])
    ]
    split_candidates = {edge - side for edge in edges[1:-1] for side in (0, 1)}
    bin_error_bounds = weight * ((high - low) / 2) ** 2
    if bin_error_bounds.sum() > _HIDDEN_SHARE * error:
        split_candidates.update(np.argsort(bin_error_bounds)[-_WIDE_BINS_PER_PASS:])
    return tiers, [
        (bin_id[i], (first_rank[i], size[i])) for i in split_candidates if size[i] > 1
    ]


def _cut(
    weight: np.ndarray, total: np.ndarray, tier_count: int
) -> tuple[list[int], float]:
    """Return the optimal tier edges in descending order, and the between-bin squared error."""
    mean = total / weight
    # Sum relative to each tier's first bin so a distant outlier does not cost the others precision.
    weight_matrix = np.triu(np.tile(weight, (len(mean), 1)))
    offset = mean - mean[:, None]
    count, sums, squares = (
        (weight_matrix * offset**power).cumsum(axis=1) for power in range(3)
    )
    # cost[i, j] is the squared error of a single tier covering bins [i, j).
    cost = np.full((len(mean) + 1, len(mean) + 1), np.inf)
    cost[:-1, 1:] = np.where(
        count > 0, squares - sums**2 / np.maximum(count, 1), np.inf
    )
    min_cost = cost[0]
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(min(tier_count, len(mean)) - 1):
        candidate_costs = min_cost[:, None] + cost
        min_cost = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    edges = [len(mean)]
    for best_start in reversed(backpointers):
        edges.append(best_start[edges[-1]])
    return edges, min_cost[-1]
