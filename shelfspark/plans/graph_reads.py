"""Reads over a written property graph (see ``graph_queries.migrate_catalog_graph``).

Each read matches labelled nodes, follows at most one edge type with ``expand``,
then filters, groups, sorts and limits. The graph is a folder of Parquet tables, so
filters on node properties reach the scans, and a hop is two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import search
from shelfspark.operators.graph import expand
from shelfspark.operators.relational import top_k
from shelfspark.plans.graph_queries import read_graph

Graph = dict


def _graph(spark: SparkSession, graph: str | Graph) -> Graph:
    return read_graph(spark, graph) if isinstance(graph, str) else graph


def books_in_year(spark: SparkSession, graph: str | Graph, year: int = 1999) -> DataFrame:
    """Title and year of the Book nodes first published in ``year``."""
    g = _graph(spark, graph)
    return g["Book"].where(F.col("first_publish_year") == F.lit(year)).select("title", "first_publish_year")


def count_fulltext_books(spark: SparkSession, graph: str | Graph) -> DataFrame:
    g = _graph(spark, graph)
    return g["Book"].where(F.col("has_fulltext")).agg(F.count(F.lit(1)).alias("num_books_with_fulltext"))


def top_books_by_downloads(spark: SparkSession, graph: str | Graph, after: int = 1950, k: int = 5) -> DataFrame:
    """Book -[LINKED_TO]-> ArchiveDocument: the ``k`` books after ``after`` with most downloads.

    Grouped by book node, unknown downloads count as 0.
    """
    g = _graph(spark, graph)
    books = g["Book"].where(F.col("first_publish_year") > F.lit(after)).select("book_id", "title", "first_publish_year")
    docs = g["ArchiveDocument"].select("doc_id", "downloads")
    hop = expand(books, g["LINKED_TO"], docs, "book_id", "doc_id")
    totals = hop.groupBy("book_id", "title", "first_publish_year").agg(
        F.sum(F.coalesce(F.col("downloads").cast("long"), F.lit(0))).alias("total_downloads"))
    return top_k(totals, [F.col("total_downloads").desc(), F.col("book_id").asc()], k).select(
        "title", F.col("first_publish_year").alias("year"), "total_downloads")


def books_per_language(spark: SparkSession, graph: str | Graph) -> DataFrame:
    """Book -[HAS_EDITION]-> BookEdition: distinct books per edition language, largest first."""
    g = _graph(spark, graph)
    hop = expand(g["Book"].select("book_id"), g["HAS_EDITION"], g["BookEdition"].select("edition_id", "language"),
                 "book_id", "edition_id")
    return (hop.select("language", "book_id").distinct().groupBy("language").agg(F.count(F.lit(1)).alias("num_books"))
            .orderBy(F.col("num_books").desc(), F.col("language").asc_nulls_last()))


def contains_search(spark: SparkSession, graph: str | Graph, title_text: str = "history of ancient civilizations",
                    subject_text: str = "history", k: int = 10) -> DataFrame:
    g = _graph(spark, graph)
    docs = g["ArchiveDocument"]
    hits = docs.where(F.col("title").contains(title_text) | F.col("subject").contains(subject_text))
    return top_k(hits, [F.col("title").asc_nulls_last(), F.col("doc_id").asc()], k).select("title", "subject")


def fulltext_search(spark: SparkSession, graph: str | Graph, query: str = "history", k: int = 10) -> DataFrame:
    """BM25 over the title and subject properties of ArchiveDocument nodes."""
    g = _graph(spark, graph)
    docs = g["ArchiveDocument"]
    index = search.build_index(docs, ("title", "subject"))
    scores = search.score(index, search.query_terms(spark, query))
    best = top_k(scores, [F.col("score").desc(), F.col("doc_id").asc()], k)
    return (best.join(docs.select("doc_id", "title", "subject"), "doc_id")
            .orderBy(F.col("score").desc(), F.col("doc_id").asc()).select("doc_id", "title", "subject", "score"))
