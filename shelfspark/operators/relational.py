"""Generic relational operators used by the catalog queries.

All of them are compositions of DataFrame operators, so Catalyst keeps filters at the
scan, prunes columns, and picks the join strategy from real sizes under adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def divide(pairs: DataFrame, divisor: DataFrame, entities: DataFrame, entity: str, value: str) -> DataFrame:
    """Relational division by counting: the entities related to every divisor value.

    ``pairs`` holds (entity, value) rows, ``divisor`` one column ``value`` and
    ``entities`` the candidate entities (with any payload columns). Values match
    null-safely, so a NULL in the divisor must be matched by a NULL in the pairs. An
    empty divisor admits every entity. Only aggregates travel: distinct pairs that hit
    the divisor are counted per entity and compared with the divisor's size, which is
    a scalar subquery, never a product.
    """
    div = divisor.select(F.col(value).alias("_v")).distinct()
    size = div.select(F.count(F.lit(1))).scalar()
    p = pairs.select(F.col(entity).alias("_e"), F.col(value).alias("_pv")).distinct()
    hits = p.join(div, p["_pv"].eqNullSafe(div["_v"]), "left_semi")
    counts = hits.groupBy("_e").agg(F.count(F.lit(1)).alias("_n"))
    return (
        entities.join(counts, entities[entity] == counts["_e"], "left")
        .where(F.coalesce(F.col("_n"), F.lit(0)) == size)
        .drop("_e", "_n")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """An ordered limit; Spark plans it as a per-partition top-k merged in one step."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread: str | None = None, buckets: int = 32, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ranks 1..k.

    A group may hold a large share of all rows, so ranking runs in two rounds. First
    each group is split into ``buckets`` sub-groups by a hash of ``spread`` and the top
    k of every sub-group is kept; then the surviving ``buckets * k`` rows per group are
    ranked. No task ever holds more than one sub-group, and the result is exact because
    every row of a group's top k is in the top k of its sub-group.
    """
    group = list(group)
    if spread is not None and buckets > 1:
        salt = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
        w1 = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


# Rows dealt to more tasks than this are kept in memory while a file is read.
MOST_TASKS = 200


def deal_by_key(df: DataFrame, *keys: str, rows: int | None = None, task_rows: int = 500_000) -> DataFrame:
    """``df`` with all rows of a key in one task, for grouping by keys that have few rows each.

    Combining such rows in each file first saves next to nothing, and takes memory for all rows of
    the file. So they are dealt at once, to as many tasks as their number ``rows`` asks for.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(min(rows // task_rows + 1, MOST_TASKS), *keys)


def distinct_by_key(df: DataFrame, key: str, task_rows: int = 500_000) -> DataFrame:
    """The distinct rows of a table in which ``key`` has few rows for each value."""
    return deal_by_key(df, key, task_rows=task_rows).distinct()


def first_per_key(df: DataFrame, key: str, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The earliest row per ``key`` by ``order``: one aggregate with map-side partial merging.

    Picking with ``min_by`` over the ordering keeps a hot key to one partial row per
    task, where a window would sort all of that key's rows in one task.
    """
    ordering = F.struct(*order)
    payload = F.struct(*[F.col(c) for c in list(cols) + list(order)])
    picked = df.groupBy(key).agg(F.min_by(payload, ordering).alias("_p"))
    return picked.select(key, *[F.col(f"_p.{c}").alias(c) for c in list(cols) + list(order)])


def insert_ignore(target: DataFrame, rows: DataFrame, key: str, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows to insert under a unique ``key``: the first row per key, unless ``target`` has it.

    The result holds only new keys, so appending it to ``target`` twice adds nothing
    the second time. Rows with a NULL key are left out.
    """
    first = first_per_key(rows.where(F.col(key).isNotNull()), key, cols, order)
    return first.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")
