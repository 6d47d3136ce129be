"""The catalog as a property graph, and the questions asked of it.

Five node labels (Author, Book, BookEdition, ArchiveDocument, ArchiveStats) and four
edge types (WROTE, HAS_EDITION, HAS_STATS, LINKED_TO) are lazy projections of the
seven tables. ``migrate_catalog_graph`` writes them, one Parquet table per label and
edge type, merging into an existing graph so a second migration changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog, load_catalog
from shelfspark.operators import graph as g
from shelfspark.operators import relational as rel
from shelfspark.plans.common import as_catalog
from shelfspark.plans.ingest_queries import LIBRARY_TABLES, apply_library_ingest, writable_catalog
from shelfspark.session import ensure_checkpoint_dir, new_output_dir, read_output

NODE_LABELS = ("Author", "Book", "BookEdition", "ArchiveDocument", "ArchiveStats")
EDGE_TYPES = ("WROTE", "HAS_EDITION", "HAS_STATS", "LINKED_TO")
NODE_KEYS = {"Author": "author_id", "Book": "book_id", "BookEdition": "edition_id",
             "ArchiveDocument": "doc_id", "ArchiveStats": "stat_id"}
EDGE_ENDS = {"WROTE": ("author_id", "book_id"), "HAS_EDITION": ("book_id", "edition_id"),
             "HAS_STATS": ("doc_id", "stat_id"), "LINKED_TO": ("book_id", "doc_id")}

AUTHOR_NODES_SQL = "SELECT author_id, author_name AS name FROM author"


def author_nodes(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Author nodes; the name property is the author's name as stored."""
    return as_catalog(spark, source).author.select("author_id", F.col("author_name").alias("name"))


BOOK_NODES_SQL = "SELECT book_id, title, first_publish_year, cover_edition_key, has_fulltext FROM book"


def book_nodes(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Book nodes with title, first publish year, cover edition key and full-text flag."""
    return as_catalog(spark, source).book.select(
        "book_id", "title", "first_publish_year", "cover_edition_key", "has_fulltext")


EDITION_NODES_SQL = "SELECT edition_id, edition_number, edition_year, language FROM book_edition"


def edition_nodes(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """BookEdition nodes, kept even when their book is missing."""
    return as_catalog(spark, source).book_edition.select("edition_id", "edition_number", "edition_year", "language")


DOCUMENT_NODES_SQL = (
    "SELECT doc_id, identifier, title, creator, year, language, downloads, subject FROM archive_document"
)


def document_nodes(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """ArchiveDocument nodes with their seven properties."""
    return as_catalog(spark, source).archive_document.select(
        "doc_id", "identifier", "title", "creator", "year", "language", "downloads", "subject")


STATS_NODES_SQL = """
SELECT DISTINCT stat_id, strftime(last_access_date, '%Y-%m-%d') AS last_access_date, daily_downloads
FROM archive_stats
"""


def stats_nodes(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """ArchiveStats nodes: repeated deliveries collapse; the date becomes ISO text."""
    stats = as_catalog(spark, source).archive_stats
    return rel.distinct_by_key(stats.select(
        "stat_id", F.date_format("last_access_date", "yyyy-MM-dd").alias("last_access_date"), "daily_downloads"), "stat_id")


WROTE_EDGES_SQL = """
SELECT DISTINCT ba.author_id, ba.book_id FROM book_author ba
WHERE ba.author_id IN (SELECT author_id FROM author) AND ba.book_id IN (SELECT book_id FROM book)
"""


def wrote_edges(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """WROTE edges: distinct authorships whose author and book both exist."""
    cat = as_catalog(spark, source)
    return g.merge_edges(None, cat.book_author, cat.author, cat.book, "author_id", "book_id")


HAS_EDITION_EDGES_SQL = """
SELECT e.book_id, e.edition_id FROM book_edition e WHERE e.book_id IN (SELECT book_id FROM book)
"""


def has_edition_edges(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """HAS_EDITION edges for editions whose book exists."""
    cat = as_catalog(spark, source)
    return g.merge_edges(None, cat.book_edition, cat.book, None, "book_id", "edition_id")


HAS_STATS_EDGES_SQL = """
SELECT DISTINCT s.doc_id, s.stat_id FROM archive_stats s
WHERE s.doc_id IN (SELECT doc_id FROM archive_document)
"""


def has_stats_edges(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """HAS_STATS edges for stats rows whose document exists (the hot document included)."""
    cat = as_catalog(spark, source)
    return g.merge_edges(None, cat.archive_stats, cat.archive_document, None, "doc_id", "stat_id")


LINKED_TO_EDGES_SQL = """
SELECT DISTINCT l.book_id, l.doc_id FROM book_archive_link l
WHERE l.book_id IN (SELECT book_id FROM book) AND l.doc_id IN (SELECT doc_id FROM archive_document)
"""


def linked_to_edges(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """LINKED_TO edges: link pairs with both ends present, repeats collapsed, ids dropped."""
    cat = as_catalog(spark, source)
    return g.merge_edges(None, cat.book_archive_link, cat.book, cat.archive_document, "book_id", "doc_id")


def project_graph(spark: SparkSession, source: str | Catalog) -> dict[str, DataFrame]:
    """All node and edge DataFrames of the catalog, keyed by label or edge type."""
    cat = as_catalog(spark, source)
    return {
        "Author": author_nodes(spark, cat),
        "Book": book_nodes(spark, cat),
        "BookEdition": edition_nodes(spark, cat),
        "ArchiveDocument": document_nodes(spark, cat),
        "ArchiveStats": stats_nodes(spark, cat),
        "WROTE": wrote_edges(spark, cat),
        "HAS_EDITION": has_edition_edges(spark, cat),
        "HAS_STATS": has_stats_edges(spark, cat),
        "LINKED_TO": linked_to_edges(spark, cat),
    }


def graph_path(root: str, element: str) -> str:
    kind = "nodes" if element in NODE_LABELS else "edges"
    return f"{root.rstrip('/')}/{kind}/{element}"


def read_graph(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {el: spark.read.parquet(graph_path(root, el)) for el in NODE_LABELS + EDGE_TYPES}


def write_graph(spark: SparkSession, graph: dict[str, DataFrame], root: str,
                previous: dict[str, DataFrame] | None = None) -> str:
    """Write nodes and edges under ``root``, merged into ``previous`` (another folder's graph).

    Nodes upsert by key and edges by their end pair, so writing the same catalog over
    its own earlier migration yields the same graph. ``root`` must not be the folder
    ``previous`` was read from: a path being read is never overwritten.
    """
    for el in NODE_LABELS:
        old = previous.get(el) if previous else None
        g.merge_nodes(old, graph[el], NODE_KEYS[el]).write.mode("overwrite").parquet(graph_path(root, el))
    for el in EDGE_TYPES:
        src, dst = EDGE_ENDS[el]
        new = graph[el]
        if previous and el in previous:
            new = previous[el].select(src, dst).unionByName(new.select(src, dst)).distinct()
        new.write.mode("overwrite").parquet(graph_path(root, el))
    return root


def migrate_catalog_graph(spark: SparkSession, source: str | Catalog, out: str | None = None,
                          previous: str | None = None) -> DataFrame:
    """Write the catalog's graph and report, per step, rows read and elements made.

    ``rows_read`` counts the step's source table, repeats included; ``made`` counts
    distinct nodes or edges in the written graph; HAS_EDITION and HAS_STATS counts are
    reported on the BookEdition and ArchiveStats rows.
    """
    cat = as_catalog(spark, source)
    out = out or new_output_dir(spark, "graph")
    prev = read_graph(spark, previous) if previous else None
    write_graph(spark, project_graph(spark, cat), out, prev)
    written = read_graph(spark, out)
    steps = [
        ("Author", "author", written["Author"], ["author_id"], None, None),
        ("Book", "book", written["Book"], ["book_id"], None, None),
        ("WROTE", "book_author", written["WROTE"], ["author_id", "book_id"], None, None),
        ("BookEdition", "book_edition", written["BookEdition"], ["edition_id"], written["HAS_EDITION"], None),
        ("ArchiveDocument", "archive_document", written["ArchiveDocument"], ["doc_id"], None, None),
        ("ArchiveStats", "archive_stats", written["ArchiveStats"], ["stat_id"], None, written["HAS_STATS"]),
        ("LINKED_TO", "book_archive_link", written["LINKED_TO"], ["book_id", "doc_id"], None, None),
    ]
    rows = []
    for element, table, made_df, keys, has_edition, has_stats in steps:
        read_n = cat.table(table).select(F.count(F.lit(1))).scalar()
        he = has_edition.select(F.count(F.lit(1))).scalar() if has_edition is not None else F.lit(None).cast("long")
        hs = has_stats.select(F.count(F.lit(1))).scalar() if has_stats is not None else F.lit(None).cast("long")
        rows.append(
            made_df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("made"))
            .select(F.lit(element).alias("element"), read_n.alias("rows_read"), "made",
                    he.alias("has_edition"), hs.alias("has_stats"))
        )
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df


GRAPH_DOWNLOAD_SUMMARY_SQL = """
SELECT year, count(*) AS num_docs, CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads
FROM archive_document GROUP BY year
"""


def graph_download_summary(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Documents and downloads per year over document nodes; all-unknown groups total 0."""
    nodes = document_nodes(spark, source)
    return nodes.groupBy("year").agg(
        F.count(F.lit(1)).alias("num_docs"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("long").alias("total_downloads"))


def author_components(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Co-authorship groups: authors connected through shared existing books.

    Each author of a book is connected to the book's lowest author, so a book with
    thousands of authors costs as many edges, not their square. A component is named by
    its smallest author id.
    """
    cat = as_catalog(spark, source)
    wrote = (cat.book_author.select("author_id", "book_id")
             .where(F.col("author_id").isNotNull())
             .join(cat.book.select("book_id"), "book_id", "left_semi"))
    first = wrote.groupBy("book_id").agg(F.min("author_id").alias("first"))
    labels = g.connected_components(wrote.join(first, "book_id"), "first", "author_id")
    return labels.select(F.col("v").alias("author_id"), F.col("label").alias("component"))


def _lowest_id_per_key(table: DataFrame, id_col: str, key: str) -> DataFrame:
    """``table`` with ``key`` left to the lowest id of the rows that share it."""
    first = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias(id_col))
    return table.drop(key).join(first, id_col, "left").select(*table.columns)


def update_author_components(spark: SparkSession, source: str | Catalog, target: str | None = None) -> DataFrame:
    """Ingest library responses and report the earlier authors whose co-authorship group changed.

    ``component`` is the group after the load; ``old_component`` the one before, null for an
    author without a book until then. A key that several rows hold means the lowest id.

    Rows are appended to the catalog folder ``target`` (default: a copy of the tables in a fresh
    folder), and so are the changed groups, to its ``author_components``. Groups only merge, under
    the lowest id, so an author's group is the lowest one written. A later load starts from
    these and also takes in authorships that a failed or different job has left there.
    """
    ensure_checkpoint_dir(spark)
    cat = as_catalog(spark, source)
    root = writable_catalog(spark, cat, target, LIBRARY_TABLES)
    written, schema = f"{root}/author_components", "author_id long, component long"
    state = load_catalog(spark, root)
    if read_output(spark, written, schema).isEmpty():
        author_components(spark, state).write.mode("append").parquet(written)
    held = read_output(spark, written, schema).groupBy(F.col("author_id").alias("v")).agg(F.min("component").alias("label"))

    before = state.with_tables(
        book=_lowest_id_per_key(state.book, "book_id", "cover_edition_key"),
        author=_lowest_id_per_key(state.author, "author_id", "author_key"),
        library_responses=cat.library_responses.unionByName(cat.library_next_pages))
    added = apply_library_ingest(spark, before, root)

    state = load_catalog(spark, root)
    members = (state.book_author.where(F.col("author_id").isNotNull()).join(state.book.select("book_id"), "book_id", "left_semi")
               .select(F.col("book_id").alias("group"), F.col("author_id").alias("v")))
    changed = g.grow_components(held, members).select(
        F.col("v").alias("author_id"), F.col("old").alias("old_component"), F.col("label").alias("component")).checkpoint()
    changed.select("author_id", "component").write.mode("append").parquet(written)
    return changed.join(added["author"].select("author_id"), "author_id", "left_anti")


def link_clusters(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Clusters of books and documents joined by links whose two ends exist.

    Books sort before documents, so each cluster is named by its smallest book id.
    """
    cat = as_catalog(spark, source)
    edges = (g.merge_edges(None, cat.book_archive_link, cat.book, cat.archive_document, "book_id", "doc_id")
             .select(g.tagged(0, "book_id").alias("a"), g.tagged(1, "doc_id").alias("b")))
    labels = g.connected_components(edges)
    return labels.select(
        F.when(F.col("v.side") == 0, F.lit("book")).otherwise(F.lit("doc")).alias("kind"),
        F.col("v.id").alias("id"), F.col("label.id").alias("component"))
