"""Integrity checks of the seven catalog tables, and deletes that keep them consistent.

Checks return violations, never fix them. Deletes return the next state of the
affected tables, written to new folders, and report how many rows each table lost.
A guarded delete refuses, as a whole, to delete books that archive links still hold.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog, table_path
from shelfspark.operators import integrity as ic
from shelfspark.plans.common import as_catalog
from shelfspark.session import new_output_dir

log = logging.getLogger(__name__)

# Required (NOT NULL) columns beyond each table's own id column.
REQUIRED_COLUMNS = {
    "author": ["author_id", "author_name"],
    "book": ["book_id", "title", "has_fulltext"],
    "book_edition": ["edition_id"],
    "book_author": ["book_id", "author_id"],
    "archive_document": ["doc_id", "identifier", "title"],
    "archive_stats": ["stat_id", "last_access_date"],
    "book_archive_link": ["link_id"],
}

# Value domains: (table, id column, column, rule as SQL).
DOMAIN_RULES = [
    ("book", "book_id", "first_publish_year", "first_publish_year > 0"),
    ("book_edition", "edition_id", "edition_number", "edition_number > 0"),
    ("book_edition", "edition_id", "edition_year", "edition_year > 0"),
    ("archive_document", "doc_id", "year", "year > 0"),
    ("archive_document", "doc_id", "downloads", "downloads >= 0"),
    ("archive_stats", "stat_id", "daily_downloads", "daily_downloads >= 0"),
]

# Primary, composite and unique keys.
UNIQUE_KEYS = [
    ("author", ["author_id"]),
    ("book", ["book_id"]),
    ("book", ["cover_edition_key"]),
    ("book_edition", ["edition_id"]),
    ("book_author", ["book_id", "author_id"]),
    ("archive_document", ["doc_id"]),
    ("archive_document", ["identifier"]),
    ("archive_stats", ["stat_id"]),
    ("book_archive_link", ["link_id"]),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("book_edition", "book_id", "book", "book_id"),
    ("book_author", "book_id", "book", "book_id"),
    ("book_author", "author_id", "author", "author_id"),
    ("archive_stats", "doc_id", "archive_document", "doc_id"),
    ("book_archive_link", "book_id", "book", "book_id"),
    ("book_archive_link", "doc_id", "archive_document", "doc_id"),
]

ROW_ID = {
    "author": "author_id", "book": "book_id", "book_edition": "edition_id",
    "archive_document": "doc_id", "archive_stats": "stat_id", "book_archive_link": "link_id",
}


def _row_id(table: str, column: str) -> Column:
    if table == "book_author":
        other = "author_id" if column == "book_id" else "book_id"
        return F.col(other)
    return F.col(ROW_ID[table])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _required_ids() -> dict[str, dict[str, Column]]:
    """Required columns of each table, with the id reported for a row that lacks them."""
    return {t: {c: _row_id(t, c) for c in cols} for t, cols in REQUIRED_COLUMNS.items()}


def _domains() -> dict[str, tuple[str, dict[str, Column]]]:
    """Id column and rules by column of each table that has domains."""
    by_table: dict[str, tuple[str, dict[str, Column]]] = {}
    for t, rid, c, rule in DOMAIN_RULES:
        by_table.setdefault(t, (rid, {}))[1][c] = F.expr(rule)
    return by_table


def check_not_null(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Rows breaking a NOT NULL rule: (table_name, row_id, column_name), each once."""
    cat = as_catalog(spark, source)
    return _union([ic.not_null_violations(cat.table(t), t, ids) for t, ids in _required_ids().items()])


def _not_null_sql() -> str:
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            rid = ("CASE WHEN '%s' = 'book_id' THEN author_id ELSE book_id END" % c) if table == "book_author" else ROW_ID[table]
            parts.append(f"SELECT DISTINCT '{table}' AS table_name, CAST({rid} AS BIGINT) AS row_id, "
                         f"'{c}' AS column_name FROM {table} WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def check_domain(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Values outside their domain: (table_name, row_id, column_name, value), each once."""
    cat = as_catalog(spark, source)
    return _union([ic.domain_violations(cat.table(t), t, rules, rid) for t, (rid, rules) in _domains().items()])


CHECK_DOMAIN_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, CAST({rid} AS BIGINT) AS row_id, '{c}' AS column_name, "
    f"CAST({c} AS INT) AS value FROM {t} WHERE NOT ({rule})"
    for t, rid, c, rule in DOMAIN_RULES
)


def check_unique(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Key values held by two or more rows, per key; rows with a NULL key part are ignored."""
    cat = as_catalog(spark, source)
    return _union([ic.unique_violations(cat.table(t), t, keys) for t, keys in UNIQUE_KEYS])


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, "
    f"concat_ws(',', {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for t, keys in UNIQUE_KEYS
)


def check_foreign_keys(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Orphan references: (child_table, child_column, missing_id, rows)."""
    cat = as_catalog(spark, source)
    return _union([
        ic.foreign_key_violations(cat.table(ct), ct, cc, cat.table(pt), pc) for ct, cc, pt, pc in FOREIGN_KEYS
    ])


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, CAST({cc} AS BIGINT) AS missing_id, count(*) AS rows "
    f"FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in FOREIGN_KEYS
)


def catalog_integrity_report(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Violation counts per (table, check, column) over all four kinds of checks, from one
    scan of each table."""
    cat = as_catalog(spark, source)
    return ic.violation_counts({t: cat.table(t) for t in REQUIRED_COLUMNS}, _required_ids(), _domains(), UNIQUE_KEYS, FOREIGN_KEYS)


CATALOG_INTEGRITY_REPORT_SQL = f"""
SELECT table_name, 'not_null' AS "check", column_name, count(*) AS violations
FROM ({CHECK_NOT_NULL_SQL}) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'domain', column_name, count(*) FROM ({CHECK_DOMAIN_SQL}) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'unique', key_columns, count(*) FROM ({CHECK_UNIQUE_SQL}) GROUP BY table_name, key_columns
UNION ALL
SELECT child_table, 'foreign_key', child_column, count(*) FROM ({CHECK_FOREIGN_KEYS_SQL})
GROUP BY child_table, child_column
"""


# ---------------------------------------------------------------------------
# Deletes
# ---------------------------------------------------------------------------

# Tables that lose rows when a parent is deleted, with the referencing column.
CASCADES = {
    "book": [("book_edition", "book_id"), ("book_author", "book_id"), ("book_archive_link", "book_id")],
    "author": [("book_author", "author_id")],
    "archive_document": [("archive_stats", "doc_id"), ("book_archive_link", "doc_id")],
}


def cascade_delete(cat: Catalog, table: str, ids: DataFrame, id_col: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Next state of ``table`` and its children without the rows naming ``ids``, and the
    number of rows removed per table (zero included).

    ``ids`` is a DataFrame of any size with one column ``id_col``; it is joined, never
    collected. With a document or author id that ``table`` does not hold, orphan rows that
    name it go too; a book id that no book has removes nothing.
    """
    if table == "book":
        ids = cat.book.join(ids.select(id_col), id_col, "left_semi")
    d = ids.select(F.col(id_col).alias("_del")).where(F.col("_del").isNotNull()).distinct()
    targets = [(table, id_col)] + CASCADES[table]
    state, counts = {}, []
    for t, col in targets:
        df = cat.table(t)
        state[t] = df.join(d, df[col] == d["_del"], "left_anti")
        counts.append(df.join(d, df[col] == d["_del"], "left_semi")
                      .agg(F.count(F.lit(1)).alias("rows_removed"))
                      .select(F.lit(t).alias("table_name"), "rows_removed"))
    return state, _union(counts)


def write_state(state: dict[str, DataFrame], root: str) -> str:
    """Write each table of a next state to ``root``; the source folders are never touched."""
    for t, df in state.items():
        df.write.mode("overwrite").parquet(table_path(root, t))
    return root


def invalid_books(cat: Catalog) -> DataFrame:
    """Books whose first publish year breaks its domain (0 or negative)."""
    return cat.book.where(F.col("first_publish_year") <= 0).select("book_id")


def invalid_documents(cat: Catalog) -> DataFrame:
    """Documents whose year or download count breaks its domain."""
    return cat.archive_document.where((F.col("year") <= 0) | (F.col("downloads") < 0)).select("doc_id")


def legacy_authors(cat: Catalog) -> DataFrame:
    """Legacy author rows: no author key, and a name that is itself a library author key."""
    return cat.author.where(F.col("author_key").isNull() & F.col("author_name").rlike(r"^OL[0-9]+A$")).select(
        "author_id")


def _delete(spark: SparkSession, cat: Catalog, table: str, ids: DataFrame, id_col: str, out: str | None) -> DataFrame:
    state, counts = cascade_delete(cat, table, ids, id_col)
    write_state(state, out or new_output_dir(spark, f"delete-{table}"))
    return counts


def cascade_delete_books(spark: SparkSession, source: str | Catalog, book_ids: DataFrame | None = None,
                         out: str | None = None) -> DataFrame:
    """Delete books and, by cascade, their editions, authorships and archive links.

    Without ``book_ids``, the books breaking the year domain are deleted. The next
    state of the four tables is written to ``out`` (default: a new folder); the result
    counts removed rows per table.
    """
    cat = as_catalog(spark, source)
    ids = invalid_books(cat) if book_ids is None else book_ids
    return _delete(spark, cat, "book", ids, "book_id", out)


CASCADE_DELETE_BOOKS_SQL = """
WITH d AS (SELECT book_id FROM book WHERE first_publish_year <= 0)
SELECT 'book' AS table_name, count(*) AS rows_removed FROM book WHERE book_id IN (SELECT book_id FROM d)
UNION ALL SELECT 'book_edition', count(*) FROM book_edition WHERE book_id IN (SELECT book_id FROM d)
UNION ALL SELECT 'book_author', count(*) FROM book_author WHERE book_id IN (SELECT book_id FROM d)
UNION ALL SELECT 'book_archive_link', count(*) FROM book_archive_link WHERE book_id IN (SELECT book_id FROM d)
"""


def cascade_delete_documents(spark: SparkSession, source: str | Catalog, doc_ids: DataFrame | None = None,
                             out: str | None = None) -> DataFrame:
    """Delete documents and, by cascade, their stats rows and book links.

    Without ``doc_ids``, the documents breaking a domain rule are deleted.
    """
    cat = as_catalog(spark, source)
    ids = invalid_documents(cat) if doc_ids is None else doc_ids
    return _delete(spark, cat, "archive_document", ids, "doc_id", out)


CASCADE_DELETE_DOCUMENTS_SQL = """
WITH d AS (SELECT doc_id FROM archive_document WHERE year <= 0 OR downloads < 0)
SELECT 'archive_document' AS table_name, count(*) AS rows_removed FROM archive_document
WHERE doc_id IN (SELECT doc_id FROM d)
UNION ALL SELECT 'archive_stats', count(*) FROM archive_stats WHERE doc_id IN (SELECT doc_id FROM d)
UNION ALL SELECT 'book_archive_link', count(*) FROM book_archive_link WHERE doc_id IN (SELECT doc_id FROM d)
"""


def cascade_delete_authors(spark: SparkSession, source: str | Catalog, author_ids: DataFrame | None = None,
                           out: str | None = None) -> DataFrame:
    """Delete authors and, by cascade, their authorships; books stay.

    Without ``author_ids``, the legacy key-named author rows are deleted.
    """
    cat = as_catalog(spark, source)
    ids = legacy_authors(cat) if author_ids is None else author_ids
    return _delete(spark, cat, "author", ids, "author_id", out)


CASCADE_DELETE_AUTHORS_SQL = """
WITH d AS (SELECT author_id FROM author WHERE author_key IS NULL AND regexp_full_match(author_name, 'OL[0-9]+A'))
SELECT 'author' AS table_name, count(*) AS rows_removed FROM author WHERE author_id IN (SELECT author_id FROM d)
UNION ALL SELECT 'book_author', count(*) FROM book_author WHERE author_id IN (SELECT author_id FROM d)
"""


class DeleteRefused(RuntimeError):
    """A guarded delete met books still held by archive links; nothing was changed."""


def guarded_delete_books(spark: SparkSession, source: str | Catalog, book_ids: DataFrame | None = None,
                         out: str | None = None, raise_on_refusal: bool = False) -> DataFrame:
    """Delete books only if no archive link holds any of them; otherwise change nothing.

    Returns one row per distinct requested id: whether it is blocked, and whether it
    was deleted. On refusal an error is logged (or raised with ``raise_on_refusal``)
    and no table is written. Without ``book_ids``, the books breaking the year domain
    are requested.
    """
    cat = as_catalog(spark, source)
    ids = invalid_books(cat) if book_ids is None else book_ids
    req = ids.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    held = cat.book_archive_link.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    flagged = (req.join(held.withColumn("_held", F.lit(True)), "book_id", "left")
               .select("book_id", F.coalesce("_held", F.lit(False)).alias("blocked"))
               .checkpoint())
    refused = flagged.where("blocked").limit(1).count() > 0
    if refused:
        msg = "guarded delete refused: some requested books are linked to archive documents"
        if raise_on_refusal:
            raise DeleteRefused(msg)
        log.error(msg)
        return flagged.select("book_id", "blocked", F.lit(False).alias("deleted"))
    state, _ = cascade_delete(cat, "book", flagged, "book_id")
    write_state(state, out or new_output_dir(spark, "delete-book"))
    existing = cat.book.select("book_id").withColumn("_exists", F.lit(True))
    return (flagged.join(existing, "book_id", "left")
            .select("book_id", "blocked", F.coalesce("_exists", F.lit(False)).alias("deleted")))


GUARDED_DELETE_BOOKS_SQL = """
WITH d AS (SELECT DISTINCT book_id FROM book WHERE first_publish_year <= 0),
     f AS (SELECT book_id, book_id IN (SELECT book_id FROM book_archive_link WHERE book_id IS NOT NULL) AS blocked
           FROM d)
SELECT book_id, blocked,
       (NOT (SELECT bool_or(blocked) FROM f)) AND book_id IN (SELECT book_id FROM book) AS deleted
FROM f
"""
