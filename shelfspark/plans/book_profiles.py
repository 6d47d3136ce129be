"""One complete record per book, from tables arranged by book and by document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.plans.catalog_queries import linked_pairs
from shelfspark.plans.common import as_catalog
from shelfspark.session import new_output_dir
from shelfspark.sources.bucketed import buckets_for, write_bucketed

BOOK_PROFILES_SQL = """
WITH authors AS (
  SELECT book_id, list(author_name ORDER BY author_id) AS names
  FROM (SELECT DISTINCT book_id, author_id, author_name FROM book_author JOIN author USING (author_id)) GROUP BY book_id
), editions AS (
  SELECT book_id, count(*) AS n, list_sort(list(DISTINCT language) FILTER (language IS NOT NULL)) AS languages
  FROM book_edition GROUP BY book_id
), visits AS (
  SELECT doc_id, sum(daily_downloads) AS daily, max(last_access_date) AS last_access
  FROM (SELECT DISTINCT * FROM archive_stats) GROUP BY doc_id
), documents AS (
  SELECT book_id, count(*) AS n, sum(downloads) AS downloads, sum(daily) AS daily, max(last_access) AS last_access
  FROM (SELECT DISTINCT book_id, doc_id FROM book_archive_link)
  JOIN (SELECT DISTINCT doc_id, downloads FROM archive_document) USING (doc_id) LEFT JOIN visits USING (doc_id) GROUP BY book_id
)
SELECT book_id, title, first_publish_year, coalesce(authors.names, []) AS authors, coalesce(editions.n, 0) AS editions,
       coalesce(editions.languages, []) AS languages, coalesce(documents.n, 0) AS documents,
       coalesce(documents.downloads, 0)::BIGINT AS downloads, coalesce(documents.daily, 0)::BIGINT AS daily_downloads,
       documents.last_access
FROM book LEFT JOIN authors USING (book_id) LEFT JOIN editions USING (book_id) LEFT JOIN documents USING (book_id)
"""


def arrange_catalog(cat: Catalog, root: str, buckets: int | None = None) -> Catalog:
    """Write the tables that books and documents are joined with, arranged by these ids.

    Documents are arranged by their own id, all others by book. The result is a catalog over the written tables; queries on it join them in place.
    """
    buckets = buckets or buckets_for(max(cat.table(t).count() for t in ("book_edition", "book_author", "book_archive_link")))
    ids = {"book": "book_id", "book_edition": "book_id", "book_author": "book_id", "archive_document": "doc_id", "book_archive_link": "book_id"}
    return cat.with_tables(**{t: write_bucketed(cat.table(t), root, t, c, buckets) for t, c in ids.items()})


def document_use(cat: Catalog) -> DataFrame:
    """Per document with stats rows: summed daily downloads and last access; repeated rows count once."""
    rows = cat.archive_stats.groupBy("stat_id", "doc_id", "last_access_date", "daily_downloads").agg(F.lit(1))
    return rows.groupBy("doc_id").agg(F.sum("daily_downloads").alias("daily"), F.max("last_access_date").alias("last_access"))


def build_book_profiles(spark: SparkSession, source: str | Catalog, out: str | None = None, buckets: int | None = None) -> DataFrame:
    """Every book with its authors, editions, languages, archive documents and their use.

    Authors are listed by id, languages by code point. References to missing rows add
    nothing, and repeated authorships, links and stats rows count once. The profiles and the
    arranged tables are written below ``out`` (default: a new folder). Stats are summed per
    document before they are arranged, since one document can hold a large share of them.
    """
    root = out or new_output_dir(spark, "book-profiles")
    cat = arrange_catalog(as_catalog(spark, source), root, buckets)
    buckets = buckets or spark.read.parquet(f"{root}/tables").first().buckets
    links = write_bucketed(linked_pairs(cat), root, "links_by_document", "doc_id", buckets)
    use = write_bucketed(document_use(cat), root, "document_use", "doc_id", buckets)

    names = cat.author.select("author_id", "author_name").distinct()
    written = cat.book_author.select("book_id", "author_id").distinct().join(names, "author_id")
    authors = written.groupBy("book_id").agg(F.sort_array(F.collect_list(F.struct("author_id", "author_name"))).alias("by"))
    editions = cat.book_edition.groupBy("book_id").agg(F.count(F.lit(1)).alias("editions"), F.sort_array(F.collect_set("language")).alias("languages"))
    linked = (links.join(cat.archive_document.select("doc_id", "downloads").distinct(), "doc_id").join(use, "doc_id", "left"))
    documents = linked.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("downloads").alias("downloads"), F.sum("daily").alias("daily_downloads"),
        F.max("last_access").alias("last_access"))

    def known(column: str):
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    none = F.array().cast("array<string>")
    profiles = (cat.book.select("book_id", "title", "first_publish_year").join(editions, "book_id", "left")
                .join(authors, "book_id", "left").join(documents, "book_id", "left")
                .select("book_id", "title", "first_publish_year", F.coalesce("by.author_name", none).alias("authors"), known("editions"),
                        F.coalesce("languages", none).alias("languages"), known("documents"), known("downloads"),
                        known("daily_downloads"), "last_access"))
    return write_bucketed(profiles, root, "book_profiles", "book_id", buckets)
