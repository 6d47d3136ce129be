import re

import pytest
from pyspark.sql import functions as F

from shelfspark.catalog import from_frames, load_catalog
from shelfspark.plans import integrity_queries as iq
from tests.oracle import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql

CASES = [
    (iq.check_not_null, iq.CHECK_NOT_NULL_SQL),
    (iq.check_domain, iq.CHECK_DOMAIN_SQL),
    (iq.check_unique, iq.CHECK_UNIQUE_SQL),
    (iq.check_foreign_keys, iq.CHECK_FOREIGN_KEYS_SQL),
    (iq.catalog_integrity_report, iq.CATALOG_INTEGRITY_REPORT_SQL),
    (iq.cascade_delete_books, iq.CASCADE_DELETE_BOOKS_SQL),
    (iq.cascade_delete_documents, iq.CASCADE_DELETE_DOCUMENTS_SQL),
    (iq.cascade_delete_authors, iq.CASCADE_DELETE_AUTHORS_SQL),
    (iq.guarded_delete_books, iq.GUARDED_DELETE_BOOKS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder_name, fn, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_sql(duckdb_over(folder), sql), fn.__name__)


def small_catalog(spark):
    book = spark.createDataFrame(
        [(1, "Dune", 1999, "K1", True), (2, "Dune", 2000, "K2", False), (3, "Art", 2000, "K3", None),
         (4, "Atlas", None, "K4", False), (5, None, 0, "K4", False)],
        "book_id long, title string, first_publish_year int, cover_edition_key string, has_fulltext boolean")
    author = spark.createDataFrame([(1, "Ann", "A1"), (2, "Bo", None)], "author_id long, author_name string, author_key string")
    ba = spark.createDataFrame([(1, 1), (4, 1), (4, 2), (4, 2), (9, 2), (None, 1)], "book_id long, author_id long")
    ed = spark.createDataFrame([(1, 1, 1, 2015, "eng"), (2, 4, 0, 2011, None), (3, None, 2, 2011, None)],
                               "edition_id long, book_id long, edition_number int, edition_year int, language string")
    link = spark.createDataFrame([(1, 3, 1), (2, 3, 1), (3, 7, 2)], "link_id long, book_id long, doc_id long")
    doc = spark.createDataFrame([(1, "ia-1", "Art book", None, 1999, None, 5, "history")],
                                "doc_id long, identifier string, title string, creator string, year int, "
                                "language string, downloads int, subject string")
    return from_frames(spark, book=book, author=author, book_author=ba, book_edition=ed,
                       book_archive_link=link, archive_document=doc)


def test_hand_checks(spark):
    cat = small_catalog(spark)
    nn = set(rows_of_spark(iq.check_not_null(spark, cat)))
    assert ("book", 3, "has_fulltext") in nn and ("book", 5, "title") in nn
    assert ("book_author", 1, "book_id") in nn
    dom = set(rows_of_spark(iq.check_domain(spark, cat)))
    assert dom == {("book", 5, "first_publish_year", 0), ("book_edition", 2, "edition_number", 0)}
    uq = set(rows_of_spark(iq.check_unique(spark, cat)))
    assert uq == {("book", "cover_edition_key", "K4", 2), ("book_author", "book_id,author_id", "4,2", 2)}
    fk = set(rows_of_spark(iq.check_foreign_keys(spark, cat)))
    assert fk == {("book_author", "book_id", 9, 1), ("book_archive_link", "book_id", 7, 1),
                  ("book_archive_link", "doc_id", 2, 1)}


def test_report_scans_each_table_once(spark, sf001):
    plan = iq.catalog_integrity_report(spark, sf001)._jdf.queryExecution().optimizedPlan()
    scans = re.findall(r"Relation \[", plan.toString())
    assert len(scans) == len(iq.REQUIRED_COLUMNS)


def test_report_counts_what_the_checks_list(spark):
    report = set(rows_of_spark(iq.catalog_integrity_report(spark, small_catalog(spark))))
    assert report == {
        ("book", "not_null", "title", 1), ("book", "not_null", "has_fulltext", 1), ("book_author", "not_null", "book_id", 1),
        ("book", "domain", "first_publish_year", 1), ("book_edition", "domain", "edition_number", 1),
        ("book", "unique", "cover_edition_key", 1), ("book_author", "unique", "book_id,author_id", 1),
        ("book_author", "foreign_key", "book_id", 1), ("book_archive_link", "foreign_key", "book_id", 1),
        ("book_archive_link", "foreign_key", "doc_id", 1)}


def test_cascade_delete_leaves_no_orphans(spark, tmp_path):
    cat = small_catalog(spark)
    out = str(tmp_path / "next")
    ids = spark.createDataFrame([(4,), (99,)], "book_id long")
    counts = dict(rows_of_spark(iq.cascade_delete_books(spark, cat, ids, out=out)))
    assert counts == {"book": 1, "book_edition": 1, "book_author": 3, "book_archive_link": 0}
    nxt = load_catalog(spark, out)
    assert nxt.book.where("book_id = 4").count() == 0
    assert nxt.book_author.where("book_id = 4").count() == 0
    assert nxt.book_author.count() == 3  # the NULL and orphan authorships stay


def test_guarded_delete_is_all_or_nothing(spark, tmp_path):
    cat = small_catalog(spark)
    ids = spark.createDataFrame([(3,), (4,)], "book_id long")
    out = str(tmp_path / "refused")
    rows = set(rows_of_spark(iq.guarded_delete_books(spark, cat, ids, out=out)))
    assert rows == {(3, True, False), (4, False, False)}
    import os
    assert not os.path.exists(out)
    with pytest.raises(iq.DeleteRefused):
        iq.guarded_delete_books(spark, cat, ids, out=out, raise_on_refusal=True)
    ok = set(rows_of_spark(iq.guarded_delete_books(spark, cat, spark.createDataFrame([(4,), (50,)], "book_id long"),
                                                   out=str(tmp_path / "done"))))
    assert ok == {(4, False, True), (50, False, False)}


def test_deleting_an_absent_book_keeps_its_orphans(spark, tmp_path):
    from shelfspark.catalog import from_frames
    from shelfspark.plans import integrity_queries
    book = spark.createDataFrame([(1, "Dune")], "book_id long, title string")
    wrote = spark.createDataFrame([(1, 1), (9, 1)], "book_id long, author_id long")
    editions = spark.createDataFrame([(1, 9)], "edition_id long, book_id long")
    cat = from_frames(spark, book=book, book_author=wrote, book_edition=editions)
    ids = spark.createDataFrame([(9,), (None,)], "book_id long")
    for delete in (integrity_queries.cascade_delete_books, integrity_queries.guarded_delete_books):
        out = str(tmp_path / delete.__name__)
        delete(spark, cat, ids, out=out)
        assert spark.read.parquet(f"{out}/book_author.parquet").count() == 2
        assert spark.read.parquet(f"{out}/book_edition.parquet").count() == 1


def test_deleting_absent_documents_and_authors_removes_their_orphans(spark, tmp_path):
    from shelfspark.catalog import from_frames
    documents = spark.createDataFrame([(1, "Dune")], "doc_id long, title string")
    authors = spark.createDataFrame([(1, "Ann")], "author_id long, author_name string")
    stats = spark.createDataFrame([(1, 9), (2, 9), (3, 1), (4, None)], "stat_id long, doc_id long")
    links = spark.createDataFrame([(1, 5, 9), (2, 5, 1)], "link_id long, book_id long, doc_id long")
    wrote = spark.createDataFrame([(5, 8), (5, 1), (5, None)], "book_id long, author_id long")
    cat = from_frames(spark, archive_document=documents, author=authors, archive_stats=stats, book_archive_link=links, book_author=wrote)
    doc_ids, author_ids = (spark.createDataFrame([(9,), (8,), (None,)], f"{c} long") for c in ("doc_id", "author_id"))
    removed = dict(rows_of_spark(iq.cascade_delete_documents(spark, cat, doc_ids, out=str(tmp_path / "documents"))))
    assert removed == {"archive_document": 0, "archive_stats": 2, "book_archive_link": 1}
    assert dict(rows_of_spark(iq.cascade_delete_authors(spark, cat, author_ids, out=str(tmp_path / "authors")))) == {"author": 0, "book_author": 1}


def test_keys_are_not_combined_before_the_shuffle(spark):
    from shelfspark.operators import integrity
    from tests.oracle import exchanges

    rows = spark.range(10).selectExpr("id div 2 as id", "id as other")
    found = integrity.unique_violations(rows, "t", ["id"])
    counted = integrity.violation_counts({"t": rows}, {"t": {"id": F.col("other")}}, {}, [("t", ["id"])], [("t", "other", "t", "id")])
    assert found.count() == 5
    assert {tuple(r) for r in counted.collect()} == {("t", "unique", "id", 5), ("t", "foreign_key", "other", 5)}
    for df in (found, counted):
        assert "Aggregate" not in exchanges(df)[-1]
