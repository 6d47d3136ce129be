import pytest

from shelfspark.catalog import load_catalog
from shelfspark.plans import graph_queries as gq
from tests.oracle import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql

CASES = [
    (gq.author_nodes, gq.AUTHOR_NODES_SQL),
    (gq.book_nodes, gq.BOOK_NODES_SQL),
    (gq.edition_nodes, gq.EDITION_NODES_SQL),
    (gq.document_nodes, gq.DOCUMENT_NODES_SQL),
    (gq.stats_nodes, gq.STATS_NODES_SQL),
    (gq.wrote_edges, gq.WROTE_EDGES_SQL),
    (gq.has_edition_edges, gq.HAS_EDITION_EDGES_SQL),
    (gq.has_stats_edges, gq.HAS_STATS_EDGES_SQL),
    (gq.linked_to_edges, gq.LINKED_TO_EDGES_SQL),
    (gq.graph_download_summary, gq.GRAPH_DOWNLOAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder_name, fn, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_sql(duckdb_over(folder), sql), fn.__name__)


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_author_components_match_union_find(spark, odd):
    con = duckdb_over(odd)
    pairs = con.sql("SELECT DISTINCT author_id, book_id FROM book_author "
                    "WHERE book_id IN (SELECT book_id FROM book) AND author_id IS NOT NULL").fetchall()
    comp = _components_by_union_find([((0, a), (1, b)) for a, b in pairs])
    expected = [(v[1], comp[v][1]) for v in comp if v[0] == 0]
    assert_same_rows(rows_of_spark(gq.author_components(spark, odd)), expected, "author_components")


def test_link_clusters_match_union_find(spark, sf001):
    con = duckdb_over(sf001)
    pairs = con.sql(gq.LINKED_TO_EDGES_SQL).fetchall()
    comp = _components_by_union_find([((0, b), (1, d)) for b, d in pairs])
    expected = [("book" if v[0] == 0 else "doc", v[1], comp[v][1]) for v in comp]
    assert_same_rows(rows_of_spark(gq.link_clusters(spark, sf001)), expected, "link_clusters")


def test_components_on_a_long_chain(spark):
    # a path 1-2-3-...-60 plus a separate pair, to exercise many propagation rounds
    from shelfspark.operators.graph import connected_components
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.v: r.label for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 61))
    assert got[100] == 100 and got[101] == 100


def test_migration_counts_and_rerun_is_idempotent(spark, sf0001, tmp_path):
    out1 = str(tmp_path / "g1")
    report = {r.element: r for r in gq.migrate_catalog_graph(spark, sf0001, out=out1).collect()}
    cat = load_catalog(spark, sf0001)
    assert report["Author"].rows_read == cat.author.count()
    assert report["ArchiveStats"].made == cat.archive_stats.select("stat_id").distinct().count()
    assert report["WROTE"].made == gq.wrote_edges(spark, sf0001).count()
    assert report["BookEdition"].has_edition == gq.has_edition_edges(spark, sf0001).count()
    assert report["ArchiveStats"].has_stats == gq.has_stats_edges(spark, sf0001).count()
    assert report["Book"].has_edition is None
    out2 = str(tmp_path / "g2")
    report2 = {r.element: r for r in gq.migrate_catalog_graph(spark, sf0001, out=out2, previous=out1).collect()}
    assert {k: v.made for k, v in report.items()} == {k: v.made for k, v in report2.items()}
    g1, g2 = gq.read_graph(spark, out1), gq.read_graph(spark, out2)
    for el in g1:
        assert g1[el].exceptAll(g2[el]).count() == 0 and g2[el].exceptAll(g1[el]).count() == 0


def test_components_on_a_shuffled_chain(spark):
    import random

    from shelfspark.operators.graph import connected_components
    order = list(range(1500))
    random.Random(3).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(9000, 9001), (9500, 9500)], "a long, b long")
    got = {r.v: r.label for r in connected_components(chain).collect()}
    assert got == {v: 0 for v in order} | {9000: 9000, 9001: 9000, 9500: 9500}
