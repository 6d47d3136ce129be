"""Name authors that were stored under their library key, and merge each with their other rows.

Earlier loads wrote a key such as ``OL100123A`` as the name of an author and left the key
column empty. Later loads added the same author again under the real name, so books of one
person point at several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog, table_path
from shelfspark.operators.relational import first_per_key
from shelfspark.plans.common import as_catalog
from shelfspark.plans.ingest_queries import named_authors, normalize_library_records
from shelfspark.session import ensure_checkpoint_dir, new_output_dir
from shelfspark.sources.responses import ARRIVAL, library_records

KEY_AS_NAME = r"\AOL[0-9]+A\z"


def resolve_legacy_authors(spark: SparkSession, source: str | Catalog, out: str | None = None) -> DataFrame:
    """Each author row named by a key, with the person's name, kept id and number of distinct books.

    All rows that hold one key are one person, kept under the lowest id. The name is that of
    the person's first named row, else the earliest that library responses give the key, else
    the key. The next ``author`` and ``book_author`` tables go to ``out`` (default: a fresh
    folder below the shared one): merged rows are gone, and each of the person's authorships
    points at the kept row once. Persons without a row named by a key stay as they are.
    """
    ensure_checkpoint_dir(spark)
    cat, out = as_catalog(spark, source), out or new_output_dir(spark, "resolved-authors")
    by_key = F.col("author_key").isNull() & F.col("author_name").rlike(KEY_AS_NAME)
    keyed = cat.author.select("author_id", "author_name", by_key.alias("legacy"),
                              F.when(by_key, F.col("author_name")).otherwise(F.col("author_key")).alias("key"))
    keyed = keyed.where(F.col("key").isNotNull())
    named_id = F.when(F.col("author_name") != F.col("key"), F.col("author_id"))
    persons = (keyed.groupBy("key").agg(F.min("author_id").alias("kept_author_id"), F.bool_or("legacy").alias("legacy"),
                                        F.min_by("author_name", named_id).alias("stored_name"))
               .where("legacy").drop("legacy").checkpoint())

    responses = cat.library_responses.unionByName(cat.library_next_pages)
    heard = named_authors(normalize_library_records(library_records(responses))).withColumnRenamed("author_key", "key")
    heard = (heard.where((F.col("author_name") != "") & (F.col("author_name") != F.col("key")))
             .join(persons.where("stored_name is null").select("key"), "key", "left_semi"))
    heard = first_per_key(heard, "key", ["author_name"], [*ARRIVAL, "slot"]).select("key", "author_name")
    persons = persons.join(heard, "key", "left").select(
        "key", "kept_author_id", F.coalesce("stored_name", "author_name", "key").alias("author_name")).checkpoint()

    rows = keyed.select("author_id", "legacy", "key").join(persons, "key").checkpoint()
    merged = persons.select(F.col("kept_author_id").alias("author_id"), "author_name", F.col("key").alias("author_key"))
    others = cat.author.join(rows.select("author_id"), "author_id", "left_anti")
    others.unionByName(merged).write.parquet(table_path(out, "author"))

    moves = rows.select("author_id", "kept_author_id")
    moved = (cat.book_author.join(moves, "author_id").select("book_id", F.col("kept_author_id").alias("author_id"))
             .distinct().checkpoint())
    cat.book_author.join(moves, "author_id", "left_anti").unionByName(moved).write.parquet(table_path(out, "book_author"))

    books = moved.groupBy(F.col("author_id").alias("kept_author_id")).agg(F.count("book_id").alias("books"))
    return rows.where("legacy").join(books, "kept_author_id", "left").select(
        "author_id", F.col("key").alias("author_key"), "author_name", "kept_author_id",
        F.coalesce("books", F.lit(0)).alias("books"))
