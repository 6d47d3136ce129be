"""Merge books that the catalog holds more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import SCHEMAS, Catalog, table_path
from shelfspark.operators.graph import connected_components
from shelfspark.plans.common import as_catalog
from shelfspark.session import ensure_checkpoint_dir, new_output_dir


def spaced_title_key(title: Column | str) -> Column:
    """The lower-cased title without outer white space, each inner run of it being one space."""
    return F.trim(F.regexp_replace(F.lower(title), r"\p{IsWhite_Space}+", " "))


def copies_of_books(cat: Catalog) -> DataFrame:
    """(book_id, kept_id) of every book that has copies, itself included; the lowest id is kept.

    Copies share a cover key, or a title and an author. Copies of copies are copies too.
    """
    covers = cat.book.where("cover_edition_key <> ''").select("book_id", F.concat(F.lit("cover "), "cover_edition_key").alias("sign"))
    # A digest stands for the title, which may be long and is repeated for each author.
    titles = cat.book.select("book_id", spaced_title_key("title").alias("key")).where("key <> ''").select("book_id", F.sha2("key", 256).alias("key"))
    written = titles.join(cat.book_author.select("book_id", "author_id").distinct(), "book_id")
    signs = covers.unionByName(written.select("book_id", F.concat_ws(" ", F.lit("title"), "key", "author_id").alias("sign")))
    shared = signs.groupBy("sign").agg(F.min("book_id").alias("first"), F.max("book_id").alias("last")).where("first < last")
    groups = connected_components(signs.join(shared, "sign").select("first", "book_id"), "first", "book_id")
    return groups.select(F.col("v").alias("book_id"), F.col("label").alias("kept_id"))


def merge_duplicate_books(spark: SparkSession, source: str | Catalog, out: str | None = None) -> DataFrame:
    """Each book kept for a group of copies, with the size of the group and what now refers to it.

    Where the kept book has no value in a column, it takes that of the lowest-id copy with one.
    The next ``book``, ``book_author``, ``book_edition`` and ``book_archive_link`` tables go to
    ``out`` (default: a fresh folder below the shared one). There the kept book has each author,
    document and edition (number, year and language) of its copies once, under the lowest id.
    Books without copies and rows that refer to them stay as they are. A kept book can match
    further books by the authors it gained; another run merges these.
    """
    ensure_checkpoint_dir(spark)
    cat, out = as_catalog(spark, source), out or new_output_dir(spark, "merged-books")
    copies = copies_of_books(cat)
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("book_id"))).alias(c) for c in cat.book.columns if c != "book_id"]
    kept = (cat.book.join(copies, "book_id").groupBy("kept_id").agg(*filled, F.count(F.lit(1)).alias("copies"))
            .withColumnRenamed("kept_id", "book_id").checkpoint())
    merged = {"book": kept.select(*cat.book.columns)}
    for table, row_id, values in (("book_author", [], ["author_id"]), ("book_archive_link", ["link_id"], ["doc_id"]),
                                  ("book_edition", ["edition_id"], ["edition_number", "edition_year", "language"])):
        moved = cat.table(table).join(copies, "book_id").select(F.col("kept_id").alias("book_id"), *values, *row_id)
        rows = moved.groupBy("book_id", *values).agg(*[F.min(c).alias(c) for c in row_id]) if row_id else moved.distinct()
        merged[table] = rows.select(*SCHEMAS[table].names).checkpoint()
    for table, rows in merged.items():
        others = cat.table(table).join(copies.select("book_id"), "book_id", "left_anti").select(*rows.columns)
        others.unionByName(rows).write.parquet(table_path(out, table))

    for table, value, name in (("book_author", "author_id", "authors"), ("book_edition", "edition_id", "editions"),
                               ("book_archive_link", "doc_id", "documents")):
        kept = kept.join(merged[table].groupBy("book_id").agg(F.count(value).alias(name)), "book_id", "left")
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("authors", "editions", "documents")]
    return kept.select(*cat.book.columns, "copies", *counts)
