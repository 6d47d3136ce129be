"""Load an exported catalog under its declared constraints.

Exports carry no constraints, so their tables may hold missing values, broken domains,
orphans and repeated keys. Parent tables are restored first: what references a rejected
row is an orphan and goes too, so the restored tables pass every integrity check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog, table_path
from shelfspark.operators.relational import deal_by_key
from shelfspark.plans.common import as_catalog
from shelfspark.plans.integrity_queries import DOMAIN_RULES, FOREIGN_KEYS, REQUIRED_COLUMNS, ROW_ID, UNIQUE_KEYS
from shelfspark.session import new_output_dir

PARENTS_FIRST = ["author", "book", "archive_document", "book_edition", "book_author", "archive_stats", "book_archive_link"]
FALSE_IF_MISSING = {"has_fulltext"}
REASONS = ["null", "domain", "orphan", "duplicate"]


def _judge(rows: DataFrame, table: str, restored: str) -> DataFrame:
    """Distinct rows with their number of ``copies`` and the first ``reason`` to reject them, or null."""
    columns = rows.columns
    missing = F.lit(False)
    for column in REQUIRED_COLUMNS[table]:
        missing = missing | F.col(column).isNull()
    broken = F.lit(False)
    for of_table, _, _, rule in DOMAIN_RULES:
        if of_table == table:
            broken = broken | ~F.coalesce(F.expr(rule), F.lit(True))
    judged = (rows.fillna(False, subset=[c for c in columns if c in FALSE_IF_MISSING])
              .withColumn("reason", F.when(missing, "null").when(broken, "domain")))

    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == table:
            parents = rows.sparkSession.read.parquet(table_path(restored, parent)).select(
                F.col(parent_column).alias(column), F.lit(True).alias("_found"))
            orphan = F.col(column).isNotNull() & F.col("_found").isNull()
            judged = (judged.join(parents, column, "left")
                      .withColumn("reason", F.coalesce("reason", F.when(orphan, "orphan"))).drop("_found"))

    # Copies share the first key of their table, so one shuffle by that key serves both to
    # count them and to find other rows that hold it.
    keys = [key for of_table, key in UNIQUE_KEYS if of_table == table]
    judged = deal_by_key(judged, *keys[0], rows=rows.count()).groupBy(*columns, "reason").agg(F.count(F.lit(1)).alias("copies"))

    # The lowest id holds a key; the other columns decide between rows that share an id.
    first = [ROW_ID[table]] if table in ROW_ID else []
    order = F.struct(*first, *[c for c in columns if c not in first])
    repeated = F.lit(False)
    for n, key in enumerate(keys):
        no_key = reduce(Column.__or__, [F.col(c).isNull() for c in key])
        # Rows without a key never collide, so they need not meet in one task.
        alike = Window.partitionBy(*key, F.when(no_key, F.xxhash64(*columns)))
        holder = F.min(F.when(F.col("reason").isNull(), order)).over(alike)
        judged = judged.withColumn(f"_repeats{n}", ~no_key & F.coalesce(order > holder, F.lit(False)))
        repeated = repeated | F.col(f"_repeats{n}")
    return judged.select(*columns, "copies", F.coalesce("reason", F.when(repeated, "duplicate")).alias("reason"))


def restore_catalog(spark: SparkSession, source: str | Catalog, out: str | None = None) -> DataFrame:
    """Write the rows that the constraints allow, and report per table how many were rejected and why.

    Restored tables go to ``out`` (default: a fresh folder below the shared one), rejected
    rows to ``out/rejected`` with their ``reason`` and how many ``copies`` of each it
    covers. A missing full-text flag is filled with false. Of identical rows one is kept.
    """
    cat, out = as_catalog(spark, source), out or new_output_dir(spark, "restored")
    judgements = new_output_dir(spark, "judged")
    reports = []
    for table in PARENTS_FIRST:
        rows = cat.table(table)
        _judge(rows, table, out).write.parquet(table_path(judgements, table))
        judged = spark.read.parquet(table_path(judgements, table))
        kept = judged.where(F.col("reason").isNull())
        kept.select(*rows.columns).write.parquet(table_path(out, table))
        spare = kept.withColumn("copies", F.col("copies") - 1).withColumn("reason", F.lit("duplicate")).where("copies > 0")
        rejected = judged.where(F.col("reason").isNotNull()).unionByName(spare)
        rejected.write.parquet(table_path(f"{out}/rejected", table))
        tally = rejected.select("reason", "copies").unionByName(kept.select(F.lit("kept").alias("reason"), F.lit(1).alias("copies")))
        counts = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("copies"))), F.lit(0)).alias(f"{r}_rows") for r in [*REASONS, "kept"]]
        reports.append(tally.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"), *counts)
                       .select(F.lit(table).alias("table_name"), "*"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
