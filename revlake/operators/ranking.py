"""Row numbering that never puts a whole key into one task.

A plain ``row_number()`` over ``Window.partitionBy(key)`` sorts every row of a
key in one task, so one hot key (a topic partition, a big category, a label)
stalls the whole job.  Here rows are first grouped into blocks (a range of the
order column, a file split, a page); block sizes are counted with a partial
aggregate, turned into running offsets over the small table of blocks, and
added to a row number computed inside each block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def blocked_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
    out: str = "rank",
) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``group_cols``.

    Rows are ordered by ``block_cols`` and then ``order_cols``; the block
    columns must be monotone in that order (for example ``offset div 100000``
    ahead of ``offset``).  Only a block's rows share a sort task.
    """
    group_cols, block_cols, order_cols = list(group_cols), list(block_cols), list(order_cols)
    keys = group_cols + block_cols
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        before = Window.partitionBy(*group_cols).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = df.withColumn("_pos", F.row_number().over(inside))
    return (
        numbered.join(offsets, on=keys, how="inner")
        .withColumn(out, (F.col("_base") + F.col("_pos")).cast("long"))
        .drop("_base", "_pos")
    )
