import datetime

import pytest

from shelfspark.catalog import from_frames, load_catalog
from shelfspark.plans import activity_queries as aq
from shelfspark.plans import author_works
from tests.oracle import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql

EXACT_ACTIVE_SQL = " UNION ALL ".join(
    f"SELECT '{p}', date_trunc('{p}', last_access_date)::DATE, count(DISTINCT doc_id) FROM archive_stats"
    " WHERE doc_id IS NOT NULL AND last_access_date IS NOT NULL GROUP BY ALL" for p in ("month", "quarter", "year"))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [(aq.find_download_spikes, aq.FIND_DOWNLOAD_SPIKES_SQL),
                                    (author_works.find_author_works, author_works.FIND_AUTHOR_WORKS_SQL)], ids=["spikes", "works"])
def test_matches_sql(spark, request, folder_name, fn, sql):
    folder = request.getfixturevalue(folder_name)
    rows = rows_of_spark(fn(spark, folder))
    assert rows
    assert_same_rows(rows, rows_of_sql(duckdb_over(folder), sql), fn.__name__)


def test_summaries_grow_and_stay_close(spark, sf001, tmp_path):
    stats, root = load_catalog(spark, sf001).archive_stats, str(tmp_path / "months")
    half = stats.agg({"stat_id": "avg"}).first()[0]
    aq.active_documents_by_period(spark, from_frames(spark, archive_stats=stats.where(stats.stat_id <= half)), root)
    grown = {r[:2]: r[2] for r in rows_of_spark(aq.active_documents_by_period(spark, sf001, root))}
    exact = {r[:2]: r[2] for r in rows_of_sql(duckdb_over(sf001), EXACT_ACTIVE_SQL)}
    assert grown.keys() == exact.keys()
    assert all(abs(grown[p] - n) <= max(1, 0.05 * n) for p, n in exact.items())
    assert {r[:2]: r[2] for r in rows_of_spark(aq.active_documents_by_period(spark, sf001, root))} == grown


def test_a_spike_needs_enough_days_and_more_than_the_factor(spark):
    first = datetime.date(2024, 1, 1)
    rows = [(i, 1, first + datetime.timedelta(i), 2) for i in range(5)] + [(5, 1, first + datetime.timedelta(5), 10), (6, 1, first + datetime.timedelta(6), 17)]
    rows += [(7, 2, first, 1), (8, 2, first + datetime.timedelta(1), 99), (6, 1, first + datetime.timedelta(6), 17)]
    stats = spark.createDataFrame(rows, "stat_id long, doc_id long, last_access_date date, daily_downloads int")
    # Ten is exactly five times the mean of two; 17 is more than five times 20 / 6.
    assert rows_of_spark(aq.find_download_spikes(spark, from_frames(spark, archive_stats=stats))) == [(1, first + datetime.timedelta(6), 17, 6, 3.333333)]


def test_a_kept_creator_index_follows_its_documents(spark, tmp_path):
    def search(creators, names):
        authors = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "author_id long, author_name string, author_key string")
        documents = spark.createDataFrame([(i, c, 2) for i, c in enumerate(creators)], "doc_id long, creator string, downloads int")
        found = author_works.find_author_works(spark, from_frames(spark, author=authors, archive_document=documents), str(tmp_path / "creators"))
        return {r.name: (r.authors, r.documents, r.downloads) for r in found.collect()}

    assert search(["Ann Lee; Bo_", None, "BO%"], [" ann lee", "Bo_", "Bo%", "Cy", " "]) == {"ann lee": (1, 1, 2), "bo_": (1, 1, 2), "bo%": (1, 1, 2)}
    # One creator is gone, one is new, and the names are others.
    assert search(["Ann Lee; Bo_", "Cy Ann"], ["Ann", "ANN", "bo%"]) == {"ann": (2, 2, 4)}
