"""Search over archive documents: literal substring search, an inverted index over
titles and subjects, BM25-ranked term search, and books reached through the best
matching documents.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.text import duckdb_spark_lower, tokens
from shelfspark.operators import search, segments
from shelfspark.operators.relational import top_k
from shelfspark.plans.common import as_catalog
from shelfspark.plans.catalog_queries import linked_pairs
from shelfspark.session import new_output_dir, shared_dir

SEARCH_FIELDS = ("title", "subject")

CONTAINS_SEARCH_SQL = """
SELECT title, subject FROM archive_document
WHERE contains(title, 'history of ancient civilizations') OR contains(subject, 'history')
ORDER BY title ASC NULLS LAST, doc_id ASC
LIMIT 10
"""


def contains_search(spark: SparkSession, source: str | Catalog,
                    title_text: str = "history of ancient civilizations", subject_text: str = "history",
                    k: int = 10) -> DataFrame:
    """Documents whose title or subject contains a phrase, case-sensitive; first ``k`` by title.

    Both ``contains`` predicates reach the Parquet scan; the ordered limit keeps only
    ``k`` rows per task before the final merge.
    """
    doc = as_catalog(spark, source).archive_document
    hits = doc.where(F.col("title").contains(title_text) | F.col("subject").contains(subject_text))
    return top_k(hits, [F.col("title").asc_nulls_last(), F.col("doc_id").asc()], k).select("title", "subject")


def _duckdb_tokens(col: str) -> str:
    return "regexp_extract_all(" + duckdb_spark_lower(col) + ", '[\\p{L}\\p{N}]+')"


_FIELD_TOKENS_SQL = (
    "WITH toks AS ("
    " SELECT doc_id, 'title' AS field, " + _duckdb_tokens("title") + " AS t FROM archive_document"
    " WHERE title IS NOT NULL"
    " UNION ALL"
    " SELECT doc_id, 'subject' AS field, " + _duckdb_tokens("subject") + " AS t FROM archive_document"
    " WHERE subject IS NOT NULL),"
    " f AS (SELECT doc_id, field, t, len(t) AS dl FROM toks WHERE len(t) > 0)"
)

BUILD_TEXT_INDEX_SQL = (
    _FIELD_TOKENS_SQL
    + " SELECT field, term, doc_id, CAST(count(*) AS INT) AS tf, CAST(any_value(dl) AS INT) AS dl"
    " FROM (SELECT field, doc_id, dl, unnest(t) AS term FROM f) GROUP BY field, term, doc_id"
)

_SCORES_SQL = (
    _FIELD_TOKENS_SQL
    + ", st AS (SELECT field, count(*) AS n, avg(dl) AS avgdl FROM f GROUP BY field),"
    " m AS (SELECT field, doc_id, dl, len(list_filter(t, lambda x: x = 'history')) AS tf FROM f),"
    " hit AS (SELECT * FROM m WHERE tf > 0),"
    " dfs AS (SELECT field, count(*) AS df FROM hit GROUP BY field),"
    " scores AS (SELECT hit.doc_id, round(sum(ln(1 + (st.n - dfs.df + 0.5) / (dfs.df + 0.5)) * hit.tf"
    " / (hit.tf + 1.2 * (1 - 0.75 + 0.75 * hit.dl / st.avgdl))), 6) AS score"
    " FROM hit JOIN st ON st.field = hit.field JOIN dfs ON dfs.field = hit.field GROUP BY hit.doc_id)"
)

FULLTEXT_SEARCH_SQL = (
    _SCORES_SQL
    + " SELECT d.doc_id, d.title, d.subject, s.score FROM scores s JOIN archive_document d ON d.doc_id = s.doc_id"
    " WHERE s.score > 0 ORDER BY s.score DESC, d.doc_id ASC LIMIT 10"
)

SEARCH_LINKED_BOOKS_SQL = (
    _SCORES_SQL
    + ", pairs AS (SELECT DISTINCT l.book_id, l.doc_id FROM book_archive_link l"
    " WHERE l.book_id IS NOT NULL AND l.doc_id IS NOT NULL)"
    " SELECT b.book_id, b.title, max(s.score) AS best_score, count(DISTINCT s.doc_id) AS matched_docs"
    " FROM book b JOIN pairs p ON p.book_id = b.book_id JOIN scores s ON s.doc_id = p.doc_id"
    " WHERE s.score > 0 GROUP BY b.book_id, b.title"
)

SEARCH_TEXT_INDEX_SQL = (
    _FIELD_TOKENS_SQL
    + ", st AS (SELECT field, count(*) AS n, avg(dl) AS avgdl FROM f GROUP BY field),"
    " q AS (SELECT query, unnest(list_distinct(" + _duckdb_tokens("query") + ")) AS term"
    " FROM (SELECT DISTINCT subject AS query FROM archive_responses)),"
    " p AS (SELECT field, doc_id, dl, term, count(*) AS tf"
    " FROM (SELECT field, doc_id, dl, unnest(t) AS term FROM f) GROUP BY ALL),"
    " dfs AS (SELECT field, term, count(*) AS df FROM p GROUP BY ALL),"
    " scores AS (SELECT q.query, p.doc_id, round(sum(ln(1 + (st.n - dfs.df + 0.5) / (dfs.df + 0.5)) * p.tf"
    " / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / st.avgdl))), 6) AS score"
    " FROM q JOIN p USING (term) JOIN dfs USING (field, term) JOIN st USING (field) GROUP BY ALL),"
    " ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank"
    " FROM scores WHERE score > 0)"
    " SELECT r.query, CAST(r.rank AS INT) AS rank, d.doc_id, d.title, d.subject, r.score"
    " FROM ranked r JOIN archive_document d USING (doc_id) WHERE r.rank <= 10"
)


def text_index(spark: SparkSession, source: str | Catalog, terms: list[str] | None = None) -> search.TextIndex:
    """The index of document titles and subjects as lazy DataFrames, for all terms or those given."""
    doc = as_catalog(spark, source).archive_document
    return search.build_index(doc, SEARCH_FIELDS, terms=terms)


def build_text_index(spark: SparkSession, source: str | Catalog, out: str | None = None) -> DataFrame:
    """Build and write the inverted index over document titles and subjects.

    Postings are written partitioned by field and term bucket, with a per-field
    statistics table beside them. Returns the postings read back from the files.
    """
    out = out or new_output_dir(spark, "text-index")
    docs = as_catalog(spark, source).archive_document
    search.write_index(search.postings(docs, SEARCH_FIELDS), search.distinct_field_stats(docs, SEARCH_FIELDS), out,
                       search.buckets_for(docs.count()))
    return search.read_index(spark, out).postings.select("field", "term", "doc_id", "tf", "dl")


def kept_index(spark: SparkSession, cat: Catalog, root: str | None = None) -> segments.SegmentedIndex:
    """The index of ``cat``'s documents kept below ``root``, up to date with them.

    By default each catalog folder has its index below the shared folder.
    """
    if root is None:
        root = (f"{shared_dir(spark)}/shelfspark/kept-text-index-{sha256(cat.root.encode()).hexdigest()[:12]}"
                if cat.root else new_output_dir(spark, "kept-text-index"))
    return segments.refresh_segments(cat.archive_document, SEARCH_FIELDS, root)


def document_scores(spark: SparkSession, source: str | Catalog, query: str = "history",
                    index: search.TextIndex | segments.SegmentedIndex | str | None = None, k: int | None = None) -> DataFrame:
    """(doc_id, score) for every document matching ``query``, or at least for the best ``k``.

    ``index`` is a written index folder, a ``TextIndex`` or an opened ``kept_index``. Without one,
    postings for the query's terms are computed from the documents in the same job.
    """
    if isinstance(index, str):
        index = search.read_index(spark, index)
    terms = search.query_terms(spark, query)
    if isinstance(index, segments.SegmentedIndex):
        asked = spark.createDataFrame([(query, t) for t in terms], "query string, term string")
        return index.scores(asked, k).select("doc_id", "score")
    return search.score(index or text_index(spark, source, terms), terms)


def fulltext_search(spark: SparkSession, source: str | Catalog, query: str = "history", k: int = 10,
                    index: search.TextIndex | segments.SegmentedIndex | str | None = None) -> DataFrame:
    """The ``k`` documents ranking highest for ``query`` by BM25 over titles and subjects.

    ``index`` is as in ``document_scores``.
    """
    scores = document_scores(spark, source, query, index, k)
    best = top_k(scores, [F.col("score").desc(), F.col("doc_id").asc()], k)
    doc = as_catalog(spark, source).archive_document.select("doc_id", "title", "subject")
    return (best.join(doc, "doc_id")
            .orderBy(F.col("score").desc(), F.col("doc_id").asc())
            .select("doc_id", "title", "subject", "score"))


def search_linked_books(spark: SparkSession, source: str | Catalog, query: str = "history",
                        index: search.TextIndex | segments.SegmentedIndex | str | None = None) -> DataFrame:
    """Books linked to documents matching ``query``: best score and number of matched documents."""
    cat = as_catalog(spark, source)
    scores = document_scores(spark, cat, query, index)
    per_book = (linked_pairs(cat).join(scores, "doc_id")
                .groupBy("book_id").agg(F.max("score").alias("best_score"),
                                        F.count(F.lit(1)).alias("matched_docs")))
    return cat.book.select("book_id", "title").join(per_book, "book_id").select(
        "book_id", "title", "best_score", "matched_docs")


def search_text_index(spark: SparkSession, source: str | Catalog, index: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each subject that the archive was searched by, from a kept index.

    The first search writes the index below ``index``, later ones reuse it after indexing the
    documents that changed since. Subjects without a matching document have no rows.
    """
    cat = as_catalog(spark, source)
    kept = kept_index(spark, cat, index)
    subjects = cat.archive_responses.select(F.col("subject").alias("query")).distinct()
    queries = subjects.select("query", F.explode(F.array_distinct(tokens("query"))).alias("term")).checkpoint()
    return kept.best(queries, k).join(cat.archive_document.select("doc_id", "title", "subject"), "doc_id").select(
        "query", "rank", "doc_id", "title", "subject", "score")
