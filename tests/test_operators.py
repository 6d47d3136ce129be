import math

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfspark.catalog import load_catalog
from shelfspark.operators.relational import distinct_by_key, top_k_per_group
from shelfspark.plans import search_queries as sq
from shelfspark.plans import sketch_queries as kq
from shelfspark.sources import catalog_store as cs
from tests.oracle import duckdb_over, rows_of_spark


def _brute_links(books, docs):
    keys = {}
    for d, t in docs:
        if t is None:
            continue
        k = t.lower()
        keys[k] = max(keys.get(k, d), d)
    return {(b, d) for b, t in books if t is not None for k, d in keys.items() if t.lower() in k}


def test_top_k_per_group_equals_window(spark):
    rows = [(g, i, (i * 37) % 11) for g in range(3) for i in range(200)] + [(9, 1, 5)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 4, spread="id", buckets=8)
    expected = []
    for g in {r[0] for r in rows}:
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        expected += [(g, r[1], r[2], i + 1) for i, r in enumerate(grp)]
    assert sorted(rows_of_spark(got.select("g", "id", "v", "rank"))) == sorted(expected)


def test_approx_distinct_within_bound(spark, sf001):
    got = dict(rows_of_spark(kq.approx_distinct_books_per_language(spark, sf001)))
    exact = dict(duckdb_over(sf001).sql(
        "SELECT language, count(DISTINCT book_id) FROM book_edition WHERE book_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n)


def test_approx_quantiles_rank_bound(spark, sf001):
    con = duckdb_over(sf001)
    groups = {}
    for y, v in con.sql("SELECT year, downloads FROM archive_document WHERE downloads IS NOT NULL").fetchall():
        groups.setdefault(y, []).append(v)
    for r in kq.approx_download_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.year])
        n = len(vals)
        assert r.docs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_rate_per_year(spark, sf001):
    fraction = 0.2
    got = kq.sample_documents_by_year(spark, sf001, fraction=fraction).collect()
    con = duckdb_over(sf001)
    sizes = dict(con.sql("SELECT year, count(*) FROM archive_document GROUP BY year").fetchall())
    ids = {r[0] for r in con.sql("SELECT doc_id FROM archive_document").fetchall()}
    assert len({r.doc_id for r in got}) == len(got) and {r.doc_id for r in got} <= ids
    kept = {}
    for r in got:
        kept[r.year] = kept.get(r.year, 0) + 1
    for y, n in sizes.items():
        bound = 3 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert abs(kept.get(y, 0) - n * fraction) <= bound


def test_write_catalog_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "cat")
    counts = dict(rows_of_spark(cs.write_catalog_tables(spark, sf0001, out=out)))
    src, dst = load_catalog(spark, sf0001), load_catalog(spark, out)
    for name, n in counts.items():
        assert n == src.table(name).count()
        assert dst.table(name).exceptAll(src.table(name)).count() == 0
        assert src.table(name).exceptAll(dst.table(name)).count() == 0
    with pytest.raises(ValueError):
        cs.write_catalog_tables(spark, out, out=out)


def test_fulltext_plan_reads_one_bucket_per_field(spark, sf001, tmp_path):
    out = str(tmp_path / "idx")
    sq.build_text_index(spark, sf001, out=out)
    df = sq.document_scores(spark, sf001, index=out)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "term_bucket" in plan and "PartitionFilters" in plan


def test_distinct_by_key_deals_a_large_table_to_more_tasks(spark):
    copies = spark.range(1000).selectExpr("id div 2 as id", "id div 4 as value")
    for task_rows, tasks in ((100, 11), (5000, 1)):
        found = distinct_by_key(copies, "id", task_rows)
        assert found.rdd.getNumPartitions() == tasks
        assert sorted(map(tuple, found.collect())) == [(i, i // 2) for i in range(500)]
