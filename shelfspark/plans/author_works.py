"""Authors' works in the archive, found by searching creators for their names."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.text import duckdb_spark_lower
from shelfspark.operators.title_index import find_phrases
from shelfspark.plans.catalog_queries import linked_pairs
from shelfspark.plans.common import as_catalog
from shelfspark.session import new_output_dir, shared_dir

# Brute force: every name against every creator.
FIND_AUTHOR_WORKS_SQL = (
    "WITH a AS (SELECT author_id, trim(" + duckdb_spark_lower("author_name") + ", ' ') AS name FROM author),"
    " n AS (SELECT name, count(*) AS authors FROM a WHERE name <> '' GROUP BY name),"
    " d AS (SELECT doc_id, downloads, " + duckdb_spark_lower("creator") + " AS creator FROM archive_document),"
    " w AS (SELECT name, authors, doc_id, downloads FROM n JOIN d ON contains(creator, name)),"
    " l AS (SELECT DISTINCT a.name, k.doc_id FROM book_archive_link k JOIN book USING (book_id)"
    " JOIN book_author USING (book_id) JOIN a USING (author_id))"
    " SELECT name, any_value(authors) AS authors, count(*) AS documents, coalesce(sum(downloads), 0)::BIGINT AS downloads,"
    " count(l.doc_id) AS linked_documents FROM w LEFT JOIN l USING (name, doc_id) GROUP BY name"
)


def find_author_works(spark: SparkSession, source: str | Catalog, index: str | None = None) -> DataFrame:
    """Per author name found in some document's creator: its authors, documents and downloads.

    Case does not matter, nor do spaces around a name. ``linked_documents`` are those that
    the catalog links to a book of one of these authors. The creators' pieces are kept below
    ``index`` (by default a folder for each catalog, below the shared folder), where later
    searches for any part of a name find them; new creators are added on the way.
    """
    cat = as_catalog(spark, source)
    if index is None:
        index = (f"{shared_dir(spark)}/shelfspark/kept-creator-index-{sha256(cat.root.encode()).hexdigest()[:12]}"
                 if cat.root else new_output_dir(spark, "kept-creator-index"))
    authors = cat.author.select("author_id", F.trim(F.lower("author_name")).alias("name")).where("name <> ''")
    documents = cat.archive_document.select("doc_id", "downloads", F.lower("creator").alias("text"))
    found = find_phrases(spark, index, authors.select(F.col("name").alias("title")), documents.select(F.col("text").alias("title")))
    works = found.withColumnRenamed("phrase", "name").join(documents, "text").select("name", "doc_id", "downloads")
    written = cat.book_author.select("book_id", "author_id").distinct().join(cat.book.select("book_id").distinct(), "book_id").join(authors, "author_id")
    linked = (linked_pairs(cat).join(written.select("book_id", "name").distinct(), "book_id")
              .select("name", "doc_id").distinct().withColumn("linked", F.lit(True)))
    counted = works.join(linked, ["name", "doc_id"], "left").groupBy("name").agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("downloads"), F.lit(0)).alias("downloads"), F.count("linked").alias("linked_documents"))
    return authors.groupBy("name").agg(F.count(F.lit(1)).alias("authors")).join(counted, "name").select(
        "name", "authors", "documents", "downloads", "linked_documents")
