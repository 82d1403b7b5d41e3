"""Skew-aware grouped operations for tables where a few keys may hold much of the data.

Nearly all cells, scenes and runs are small, and the cheapest plan for them is a single shuffle that
co-locates each group in one task. A calibration site or a very large run would overload that task, so hot
groups are split off first and processed with partial aggregation, range partitioning and bounded
broadcasts. Both plans use every row and produce the same results.

A task holds all its small groups in memory at once, in each hash table and sort, where they take many times
their shuffle size. The task count therefore scales with the row count.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.arithmetic import alias_columns
from landloom.sources.storage import materialize
from landloom.sources.tables import rebalance_by

HOT_ROWS_SETTING = "spark.landloom.hotGroupRows"
DEFAULT_HOT_ROWS = 200_000
TASK_ROWS_SETTING = "spark.landloom.taskRows"
# Deduplicating and sorting this many samples takes about 300 MB.
DEFAULT_TASK_ROWS = 500_000
# Bounds every broadcast below. If more groups are hot, the smallest are treated as regular groups;
# none of those can hold more than 1/100,000 of the rows.
MAX_HOT_GROUPS = 100_000
# This many rows, each with a path and a few numeric columns, take about 100 MB.
MAX_BROADCAST_ROWS = 500_000

_EXPECTED_HITS = 100
# Minimum target size of a salt bucket, to avoid writing small files.
_MIN_SHARE_ROWS = 10_000


class GroupOps:
    """Grouped operations used by :func:`apply_per_group` when each group fits in one task.

    Groups are shuffled into ``n_tasks`` partitions. If it is not set, Spark chooses the partition count.
    """

    hot = False

    def __init__(self, keys: Sequence[str], n_tasks: int | None = None) -> None:
        self.keys, self.n_tasks = list(keys), n_tasks

    def together(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys so that later grouped steps need no shuffle. Duplicates may remain.

        A join needs no further shuffle if both sides were partitioned this way.
        """
        return (
            df.repartition(self.n_tasks, *self.keys)
            if self.n_tasks
            else df.repartition(*self.keys)
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Repartition as in :meth:`together` and drop duplicate rows."""
        return self.together(df).distinct()

    def medians(
        self,
        df: DataFrame,
        value_cols: Sequence[str],
        flags: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute the distinct row count ``n``, flag counts and exact medians per group and ``by``.

        The input must come from :meth:`together`. Values must be finite or null, and flags must not be null.
        A single set per group deduplicates and serves all columns, at half the cost of one buffer per column.
        """
        keys = [*self.keys, *by]
        null_sentinel = F.lit(math.inf)
        filled = df.withColumns(
            {name: F.coalesce(name, null_sentinel) for name in value_cols}
        )
        row_set = F.collect_set(
            F.struct([name for name in df.columns if name not in keys])
        )
        counts = {"n": F.size(row_set)} | {
            name: F.size(F.array_remove(row_set[name], False)) for name in flags
        }
        sorted_values = {
            name: F.sort_array(F.array_remove(row_set[name], null_sentinel))
            for name in value_cols
        }
        results = {name: F.col(name).cast("bigint") for name in counts} | {
            name: _median_of_sorted(name) for name in value_cols
        }
        return (
            filled.groupBy(keys)
            .agg(*alias_columns(counts | sorted_values))
            .withColumns(results)
        )

    def attach(self, df: DataFrame, *by: str, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row. ``by`` may split a group into a few subgroups, such as months."""
        window = Window.partitionBy(*self.keys, *by)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup table that has at most one row per group."""
        return df.join(lookup, self.keys, how)

    def join_many(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Join many-to-many on the group keys with a table that is too large to broadcast."""
        return df.join(other.hint("merge"), self.keys)

    def slices(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add a ``slice`` column that splits each ordered group into contiguous ranges that fit in one task."""
        return df.withColumn("slice", F.lit(0))

    def number(self, df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*order_by)
        )
        return df.withColumn(name, row_number.cast("bigint") - 1)


class HotGroupOps(GroupOps):
    """Grouped operations for groups of any size. ``hot_keys`` lists at most ``MAX_HOT_GROUPS`` groups."""

    hot = True

    def __init__(self, hot_keys: DataFrame) -> None:
        super().__init__(hot_keys.columns)
        self.members = hot_keys

    def together(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def distinct(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def medians(
        self,
        df: DataFrame,
        value_cols: Sequence[str],
        flags: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> DataFrame:
        # Spark's median merges per-task value counts, so memory scales with the sensor's range, not the row count.
        counts = {"n": F.count("*")} | {name: F.count_if(name) for name in flags}
        return df.groupBy(*self.keys, *by).agg(
            *alias_columns(counts), *(F.median(name).alias(name) for name in value_cols)
        )

    def attach(self, df: DataFrame, *by: str, **aggregates: Column) -> DataFrame:
        keys = [*self.keys, *by]
        aggregated = df.groupBy(keys).agg(*alias_columns(aggregates))
        return df.join(
            (
                broadcast_if_small(materialize(aggregated))
                if by
                else F.broadcast(aggregated)
            ),
            keys,
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        hot_lookup = lookup.join(F.broadcast(self.members), self.keys, "semi")
        return df.join(F.broadcast(hot_lookup), self.keys, how)

    def join_many(self, df: DataFrame, other: DataFrame) -> DataFrame:
        # Salt each group with a hash of all columns, and replicate the other side once per salt bucket.
        n_buckets = _get_shuffle_partitions(df)
        hot_other = other.join(F.broadcast(self.members), self.keys, "semi")
        replicated = hot_other.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        salted = df.withColumn("share", F.pmod(F.hash(*df.columns), F.lit(n_buckets)))
        return (
            GroupOps([*self.keys, "share"]).join_many(salted, replicated).drop("share")
        )

    def slices(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return df.repartitionByRange(*self.keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )

    def number(self, df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
        sliced = materialize(self.slices(df, order_by))
        slice_key = [*self.keys, "slice"]
        rows_before = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy("slice")
        ) - F.col("count")
        offsets = (
            sliced.groupBy(*slice_key)
            .count()
            .select(*slice_key, rows_before.alias("slice_start"))
        )
        numbered = (
            GroupOps(slice_key).number(sliced, order_by, name).join(offsets, slice_key)
        )
        return numbered.select(
            *df.columns, (F.col("slice_start") + F.col(name)).alias(name)
        )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
    row_cost: float = 1,
) -> DataFrame:
    """Apply ``transform(df, ops)`` to regular and hot groups separately, and union the results.

    Keys must not be null. ``row_cost`` is the size of each row relative to a typical row, measured
    once its group has been co-located in one task.
    """
    n_regular_rows, hot_keys = _estimate_skew(df, keys, row_cost)
    ops = GroupOps(keys, _estimate_task_count(df, n_regular_rows))
    if hot_keys is None:
        return transform(df, ops)
    regular_rows, hot_rows = (
        df.join(F.broadcast(hot_keys), list(keys), how) for how in ("anti", "semi")
    )
    return transform(regular_rows, ops).unionByName(
        transform(hot_rows, HotGroupOps(hot_keys))
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of any size with at most one row per key, without shuffling a hot key to one task."""
    return apply_per_group(df, keys, lambda subset, ops: ops.join(subset, lookup, how))


def deduplicate_and_cluster(
    df: DataFrame,
    keys: Sequence[str],
    group_sizes: DataFrame,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and cluster them for a write partitioned by ``keys``, in a single shuffle.

    The sort that the write already requires makes duplicates adjacent, so no hash table is built. Spark cannot split
    a task that deduplicates, so large groups are salted first with a hash of ``deal_by`` (all columns by default).
    Deduplication gets a separate shuffle only if the duplicates of a single row would overflow a salt bucket.

    ``group_sizes`` is a materialized table with one row per group: the keys, the approximate row count (``n_rows``)
    and the count of the most duplicated row (``most_copies``). It affects only the plan, not the result.
    """
    target_rows = target_rows_per_partition(df)
    group_key = F.struct(*keys)
    n_rows, max_copies = (
        group_sizes.agg(F.sum("n_rows"), F.max("most_copies")).fillna(0).first()
    )
    if max_copies > target_rows:
        return rebalance_by(df.distinct(), *keys)
    large_groups = (
        group_sizes.filter(F.col("n_rows") > target_rows)
        .orderBy(F.desc("n_rows"))
        .limit(MAX_HOT_GROUPS)
    )
    bucket_counts = large_groups.select(
        group_key.alias("large_group"),
        F.ceil(F.col("n_rows") / target_rows).alias("n_shares"),
    )
    salt = F.pmod(F.hash(*(deal_by or df.columns)), "n_shares").alias("share")
    salted = df.join(
        F.broadcast(bucket_counts), group_key == F.col("large_group"), "left"
    ).select(*df.columns, salt)
    clustered = rebalance_by(
        salted, *keys, "share", n_tasks=_estimate_write_task_count(df, n_rows)
    )
    window = Window.partitionBy(*keys, *salted.drop(*keys).columns).orderBy("share")
    deduplicated = (
        clustered.withColumn("copy", F.row_number().over(window))
        .filter(F.col("copy") == 1)
        .select(df.columns)
    )
    # Adding 0 normalizes -0.0 to 0.0, as distinct() does, so the result does not depend on which duplicate is kept.
    return deduplicated.withColumns(
        {name: F.col(name) + 0 for name, dtype in df.dtypes if dtype == "double"}
    )


def target_rows_per_partition(df: DataFrame) -> int:
    """Estimate how many rows fill a shuffle partition of the advisory size, assuming eight bytes per column."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    n_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(n_bytes // (8 * len(df.columns)), _MIN_SHARE_ROWS)


def sizing_sample_fraction(df: DataFrame) -> float:
    """Return the minimum sample fraction needed to estimate ``group_sizes`` for :func:`deduplicate_and_cluster`."""
    return _EXPECTED_HITS / target_rows_per_partition(df)


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a narrow DataFrame has few enough rows to broadcast. Triggers a count."""
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small, to avoid shuffling the large side of a join."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def _median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    n = F.size(array_col)
    return (
        F.get(array_col, F.shiftright(n - 1, 1)) + F.get(array_col, F.shiftright(n, 1))
    ) / 2


def _get_hot_row_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_task_count(df: DataFrame, n_rows: float) -> int | None:
    """Return the task count for ``n_rows`` (at least the shuffle partition count), or None if one task is enough."""
    required_tasks = math.ceil(n_rows / _get_rows_per_task(df))
    return (
        max(required_tasks, _get_shuffle_partitions(df)) if required_tasks > 1 else None
    )


def _estimate_write_task_count(df: DataFrame, n_rows: float) -> int:
    """Estimate the write task count, aiming for two tasks per salt bucket to limit hash collisions.

    Above Spark's bypass merge threshold each map task buffers its output, so exceed it only if the row count requires.
    """
    bypass_threshold = int(
        df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    n_tasks = math.ceil(2 * n_rows / target_rows_per_partition(df))
    if n_rows <= bypass_threshold * _get_rows_per_task(df):
        n_tasks = min(n_tasks, bypass_threshold)
    return max(n_tasks, _get_shuffle_partitions(df))


def _estimate_skew(
    df: DataFrame, keys: Sequence[str], row_cost: float
) -> tuple[float, DataFrame | None]:
    """Return the estimated total row count of the regular groups, and the hot keys (None if there are none).

    Both come from a small sample of keys, like Spark's range partition bounds, and affect only the plan.
    A full task and a group at the hot threshold are each expected to contribute at least 100 sampled rows,
    so the probability of missing such a group is about 1e-8.
    """
    threshold = max(1, _get_hot_row_threshold(df) / row_cost)
    fraction = min(1.0, _EXPECTED_HITS / min(threshold, _get_rows_per_task(df)))
    sample = df.select(*keys).sample(fraction, seed=0)
    aggregates = {"count": F.count("*"), "is_total": F.grouping_id() > 0}
    key_counts = sample.groupingSets([list(keys), []], *keys).agg(
        *alias_columns(aggregates)
    )
    candidates = key_counts.filter(
        F.col("is_total") | (F.col("count") >= threshold * fraction / 2)
    )
    top_counts = candidates.orderBy(F.desc("count")).limit(MAX_HOT_GROUPS + 1).toArrow()
    total = top_counts.filter(pc.field("is_total"))
    hot_groups = top_counts.filter(~pc.field("is_total"))
    n_regular_rows = (
        sum(total["count"].to_pylist()) - sum(hot_groups["count"].to_pylist())
    ) / fraction
    return n_regular_rows, (
        df.sparkSession.createDataFrame(hot_groups.select(list(keys)))
        if len(hot_groups)
        else None
    )
