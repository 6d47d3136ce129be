"""Writing the catalog: full refreshes with declared types, and clustered layouts.

A refresh always writes to a folder that is not being read, then the new folder is
the catalog. A clustered write range-partitions rows on a column and sorts within
each file, so every file and row group covers a narrow value range; Parquet's
min/max statistics then let a point lookup skip all other files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import CATALOG_TABLES, SCHEMAS, Catalog, table_path
from shelfspark.plans.common import as_catalog
from shelfspark.session import new_output_dir


def typed(df: DataFrame, name: str) -> DataFrame:
    """The table's declared columns in declared order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def write_catalog(cat: Catalog, root: str, tables=CATALOG_TABLES) -> str:
    """Overwrite each table under ``root`` in full, repeats included."""
    for name in tables:
        typed(cat.table(name), name).write.mode("overwrite").parquet(table_path(root, name))
    return root


def _same_place(a: str, b: str) -> bool:
    return os.path.normpath(a.replace("file:", "")) == os.path.normpath(b.replace("file:", ""))


def write_catalog_tables(spark: SparkSession, source: str | Catalog, out: str | None = None) -> DataFrame:
    """Full refresh of the seven typed tables; returns rows written per table, read back."""
    cat = as_catalog(spark, source)
    out = out or new_output_dir(spark, "catalog")
    if cat.root is not None and _same_place(cat.root, out):
        raise ValueError("a refresh never overwrites the folder it reads from")
    write_catalog(cat, out)
    counts = [spark.read.parquet(table_path(out, n)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in CATALOG_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def write_clustered(df: DataFrame, cols: list[str], path: str, files: int = 16,
                    tie_break: list[str] | None = None) -> str:
    """Write ``df`` range-partitioned on ``cols`` into about ``files`` files, each sorted.

    Range bounds come from a sample, so files hold similar row counts even when values
    are skewed; a single hot value can still fill a file of its own.
    """
    order = cols + (tie_break or [])
    (df.repartitionByRange(files, *[F.col(c).asc_nulls_last() for c in cols])
     .sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))
    return path


# Clustered files hold about this many rows each, and there are at least MIN_FILES.
ROWS_PER_FILE = 500_000
MIN_FILES = 16


def write_clustered_books(spark: SparkSession, source: str | Catalog, out: str | None = None,
                          files: int | None = None) -> DataFrame:
    """Write books clustered by first publish year and return the written table.

    ``books_in_year`` over the result reads only the files and row groups whose year
    range holds the year looked up. The file count follows the row count.
    """
    cat = as_catalog(spark, source)
    if files is None:
        files = max(MIN_FILES, -(-cat.book.count() // ROWS_PER_FILE))
    path = table_path(out or new_output_dir(spark, "clustered"), "book")
    write_clustered(typed(cat.book, "book"), ["first_publish_year"], path, files, tie_break=["book_id"])
    return spark.read.parquet(path)
