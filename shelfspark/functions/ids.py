"""Surrogate keys that rise with a chosen order, assigned without a single-task window.

A global ``row_number()`` puts every row into one task. Instead the rows are range
partitioned on the order, each partition numbers its rows locally, and a prefix sum
over the per-partition counts (one small row per partition) gives each partition its
offset. The numbered rows are checkpointed to the shared checkpoint folder first, so a
recomputation after a lost executor can never renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_ids(df: DataFrame, order: Sequence[str | Column], start: int | Column, name: str,
               partitions: int | None = None, width: str | None = None) -> DataFrame:
    """Add column ``name`` holding ``start``, ``start + 1``, ... in the order of ``order``.

    With ``width``, each row takes as many ids as that column says, and gets the first.

    Rows that tie on ``order`` get distinct ids in an unspecified order. ``start`` may
    be a scalar-subquery column such as ``max(id) + 1`` of an existing table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without a count, adaptive execution sizes the ranges from the data; coalescing
    # merges neighbouring ranges only, so partition order still follows ``order``.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    numbered = (
        ranged.sortWithinPartitions(*cols)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mono"), 33)
    local = F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
    size = F.max(local) + 1
    if width:
        before = Window.partitionBy(part).orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
        local, size = F.coalesce(F.sum(width).over(before), F.lit(0)), F.sum(width)
    sizes = numbered.groupBy(part.alias("_part")).agg(size.alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.select("*", part.alias("_part"), local.alias("_local"))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_off") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_off", "_mono")
    )


def next_id(table: DataFrame, id_col: str, *referring: DataFrame) -> Column:
    """One more than the largest id in ``table`` (1 for an empty table), as a scalar subquery.

    Ids in ``referring`` tables count too, so that a new row takes over no orphans.
    """
    ids = reduce(DataFrame.unionByName, [t.select(id_col) for t in (table, *referring)])
    return ids.select(F.coalesce(F.max(id_col), F.lit(0)) + 1).scalar()
