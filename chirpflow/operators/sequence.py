"""Order-dependent values within a partition of a message topic, without hot tasks.

A window over a whole topic partition would put all of its history into one
task.  These helpers cut the order key into fixed-size blocks, summarise
each block, carry the summaries forward across blocks (a small window over
block summaries) and finish inside each block, so no task holds more than
one block of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def _block(order_col: str, block: int):
    return F.floor(F.col(order_col) / F.lit(block)).cast("bigint")


def prior_max(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str,
              block: int = BLOCK) -> DataFrame:
    """Add ``out_col``: the greatest non-null value among earlier rows of the group."""
    with_block = df.withColumn("_block", _block(order_col, block))
    keys = [*group_cols, "_block"]
    block_max = with_block.groupBy(*keys).agg(F.max(value_col).alias("_block_max"))
    before_blocks = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, F.max("_block_max").over(before_blocks).alias("_carried"))
    inside = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_block.join(carried, keys)
        .withColumn(out_col, F.greatest(F.col("_carried"), F.max(value_col).over(inside)))
        .drop("_block", "_carried")
    )


def previous_row_value(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str,
                       block: int = BLOCK) -> DataFrame:
    """Add ``out_col``: a struct holding the previous row's value, null for the first row.

    The value is wrapped so that a null value of the previous row stays
    distinct from having no previous row.
    """
    wrapped = df.withColumns({"_block": _block(order_col, block), "_wrapped": F.struct(F.col(value_col).alias("value"))})
    keys = [*group_cols, "_block"]
    block_last = wrapped.groupBy(*keys).agg(F.max_by("_wrapped", order_col).alias("_last"))
    blocks = Window.partitionBy(*group_cols).orderBy("_block")
    carried = block_last.select(*keys, F.lag("_last").over(blocks).alias("_carried"))
    inside = Window.partitionBy(*keys).orderBy(order_col)
    return (
        wrapped.join(carried, keys)
        .withColumn(out_col, F.coalesce(F.lag("_wrapped").over(inside), F.col("_carried")))
        .drop("_block", "_carried", "_wrapped")
    )


def gap_runs(df: DataFrame, group_cols: list[str], order_col: str, gap: int, block: int = BLOCK,
             sums: list[str] | None = None) -> DataFrame:
    """Split each group's rows into runs whose order values lie at most ``gap`` apart.

    Gives the group's columns, ``first`` and ``last`` order value of each
    run, its ``rows`` and the sums of the named columns.  The order column
    holds whole numbers and ``block`` is larger than ``gap``.  Runs are found
    inside blocks; only those close enough to a block's border to go on in
    the next one (two per block) are compared across blocks.
    """
    sums = sums or []
    totals = [F.sum(c).alias(c) for c in ["rows", *sums]]

    def numbered(rows: DataFrame, groups: list[str], begins: str, ends: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(begins)
        apart = F.col(begins) - F.lag(ends).over(order) > gap
        return rows.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(order))

    placed = df.select(*group_cols, *sums, F.col(order_col).alias("_at"), F.lit(1).alias("rows")).withColumn("_block", _block("_at", block))
    inside = numbered(placed, [*group_cols, "_block"], "_at", "_at")
    runs = inside.groupBy(*group_cols, "_block", "_run").agg(F.min("_at").alias("first"), F.max("_at").alias("last"), *totals)
    start = F.col("_block") * block
    open_ended = (F.col("first") < start + gap) | (F.col("last") >= start + block - gap)
    columns = [*group_cols, "first", "last", "rows", *sums]
    joined = numbered(runs.where(open_ended).select(columns), group_cols, "first", "last").groupBy(*group_cols, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *totals)
    return runs.where(~open_ended).select(columns).unionByName(joined.select(columns))
