"""Prefix sums and lag over a global sort order, without moving all rows to a single partition.

Rows are range-partitioned into blocks. A window function runs within each block, and values from preceding blocks come
from a summary with one row per block. The summary is broadcast: it has at most ``spark.sql.shuffle.partitions`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.llm.tables import Store, stored


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[str], store: Store = stored
) -> DataFrame:
    """Add ``block``, the range partition ID, and materialize it because Spark resamples the boundaries for each job."""
    return store(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_prefix_sums(
    blocks: DataFrame, order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a cumulative sum column for each named expression, including the current row."""
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_totals = blocks.groupBy("block").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    block_offsets = block_totals.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
            for name in exprs
        }
    )
    prefix_sums = {
        name: F.col(name) + F.sum(expr).over(running_window)
        for name, expr in exprs.items()
    }
    return blocks.join(F.broadcast(block_offsets), "block").withColumns(prefix_sums)


def with_previous_row(
    blocks: DataFrame, order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``predecessor``, a struct of the previous row's sort keys and ``columns``, null for the first row overall."""
    row_struct = F.struct(*order_by, *columns)
    last_rows = blocks.groupBy("block").agg(F.max(row_struct).alias("last"))
    block_predecessors = last_rows.select(
        "block", F.lag("last").over(Window.orderBy("block")).alias("predecessor")
    )
    previous_in_block = F.lag(row_struct).over(
        Window.partitionBy("block").orderBy(*order_by)
    )
    return blocks.join(F.broadcast(block_predecessors), "block").withColumn(
        "predecessor", F.coalesce(previous_in_block, "predecessor")
    )
