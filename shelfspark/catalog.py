"""The catalog: seven typed tables stored as Parquet, one folder (or file) per table.

A catalog folder holds ``<name>.parquet`` for each table. Tables are read lazily, so a
query that touches two columns of one table scans only those columns, and filters
reach the Parquet reader as pushed predicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the catalog tables: ids are 64-bit, years and counts 32-bit.
SCHEMAS: dict[str, T.StructType] = {
    "author": T.StructType([
        T.StructField("author_id", T.LongType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_key", T.StringType()),
    ]),
    "book": T.StructType([
        T.StructField("book_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("first_publish_year", T.IntegerType()),
        T.StructField("cover_edition_key", T.StringType()),
        T.StructField("has_fulltext", T.BooleanType()),
    ]),
    "book_edition": T.StructType([
        T.StructField("edition_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("edition_number", T.IntegerType()),
        T.StructField("edition_year", T.IntegerType()),
        T.StructField("language", T.StringType()),
    ]),
    "book_author": T.StructType([
        T.StructField("book_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
    ]),
    "archive_document": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("identifier", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("creator", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("downloads", T.IntegerType()),
        T.StructField("subject", T.StringType()),
    ]),
    "archive_stats": T.StructType([
        T.StructField("stat_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("last_access_date", T.DateType()),
        T.StructField("daily_downloads", T.IntegerType()),
    ]),
    "book_archive_link": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
    ]),
}

CATALOG_TABLES = tuple(SCHEMAS)

# Raw search responses as landed: one row per HTTP response.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RESPONSE_TABLES = ("archive_responses", "library_responses", "library_next_pages")

# Primary key column of each table that has a single-column surrogate key.
ID_COLUMNS = {
    "author": "author_id",
    "book": "book_id",
    "book_edition": "edition_id",
    "archive_document": "doc_id",
    "archive_stats": "stat_id",
    "book_archive_link": "link_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """Read one table, cast to its declared types, optionally keeping only ``cols``.

    Casting to the declared type is a no-op projection when the files already have it,
    and it keeps downstream schemas stable when a writer widened or narrowed a column.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name) or (RESPONSE_SCHEMA if name in RESPONSE_TABLES else None)
    if schema is not None:
        present = set(df.columns)
        df = df.select([
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ])
    if cols is not None:
        df = df.select(*cols)
    return df


@dataclass
class Catalog:
    """Lazy handle on the tables of one catalog folder.

    ``frames`` may override tables with DataFrames already in hand, for example the
    next state produced by a delete, or rows a test built.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise KeyError(f"table {name} is not in this catalog")
        df = scan_table(self.spark, self.root, name)
        self.frames[name] = df
        return df

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        merged = dict(self.frames)
        merged.update(frames)
        return Catalog(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in RESPONSE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Catalog:
    """A catalog over DataFrames in hand; missing tables are empty with the declared schema."""
    full = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    for name in RESPONSE_TABLES:
        full[name] = spark.createDataFrame([], RESPONSE_SCHEMA)
    full.update(frames)
    return Catalog(spark, None, full)
