"""Tables arranged by an id, so that joins and groupings on it need no shuffle.

Rows are dealt into buckets by a hash of the id and sorted by it within each. Spark knows the
arrangement from its table catalog: a join of two tables with the same id and number of
buckets reads matching buckets together. ``tables`` in the same folder lists each table's
arrangement, so that another session can take the tables up again.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import table_path

TABLES = "table_name string, id_column string, buckets int, columns string"
ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows: int) -> int:
    """A power of two, so that tables of different sizes still fit each other."""
    return max(8, 1 << (max(1, -(-rows // ROWS_PER_BUCKET)) - 1).bit_length())


def _catalog_name(root: str, name: str) -> str:
    return f"arranged_{sha256(table_path(root, name).encode()).hexdigest()[:16]}_{name}"


def write_bucketed(df: DataFrame, root: str, name: str, id_column: str, buckets: int) -> DataFrame:
    """Write ``df`` as table ``name`` below ``root``, arranged by ``id_column``; returns the written table.

    Null ids share a bucket. Each bucket is one file, so ids that may hold a large share of the
    rows should be summed up before.
    """
    spark = df.sparkSession
    (df.repartition(buckets, id_column).write.bucketBy(buckets, id_column).sortBy(id_column)
     .option("path", table_path(root, name)).saveAsTable(_catalog_name(root, name)))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    (spark.createDataFrame([(name, id_column, buckets, columns)], TABLES).coalesce(1)
     .write.mode("append").parquet(f"{root}/tables"))
    return spark.table(_catalog_name(root, name))


def read_bucketed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root`` with its arrangement, also in a session that did not write it."""
    layout = spark.read.schema(TABLES).parquet(f"{root}/tables").where(F.col("table_name") == name).first()
    if layout is None:
        raise ValueError(f"no arranged table {name} below {root}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_catalog_name(root, name)} ({layout.columns}) USING parquet "
              f"CLUSTERED BY (`{layout.id_column}`) SORTED BY (`{layout.id_column}`) INTO {layout.buckets} BUCKETS "
              f"LOCATION '{table_path(root, name)}'")
    return spark.table(_catalog_name(root, name))
