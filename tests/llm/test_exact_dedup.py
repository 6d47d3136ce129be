"""Exact duplicates against a plain grouping of the texts, also when files arrive in turn."""

from pyspark.sql import functions as F

from shelfspark.llm import exact_dedup
from shelfspark.session import new_output_dir

SCHEMA = "doc_id long, text string, digest string"
LONG = "word " * 200_000


def _plain(rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    return {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t, _ in rows}


def _found(frame):
    return {(r.id, r.keep_id, r.copies, r.kept) for r in frame.collect()}


def _rows(start, n):
    texts = ["a", "b", "A", " a", None, "", "é", LONG, LONG + "x"]
    return [(i, "a" if i % 3 == 0 else texts[i % len(texts)] if i % 2 else f"text {i}", "clashing name") for i in range(start, start + n)]


def test_stream_finds_copies_of_texts_from_earlier_runs(spark):
    source, state = new_output_dir(spark, "texts"), new_output_dir(spark, "texts-state")
    rows = []
    for start in (0, 60, 100):
        new = _rows(start, 40)
        rows += new
        spark.createDataFrame(new, SCHEMA).repartition(3).write.mode("append").parquet(source)
        assert _found(exact_dedup.duplicate_groups(spark, source, state, files_per_batch=2)) == _plain(rows)


def test_texts_with_equal_digests_stay_apart(spark):
    source, rows = new_output_dir(spark, "texts"), _rows(0, 60)
    spark.createDataFrame(rows, SCHEMA).write.parquet(source)
    assert _found(exact_dedup.duplicate_groups(spark, source, digest=lambda text: F.length(text) % 3)) == _plain(rows)


def test_one_of_repeated_and_null_ids_stays(spark):
    source = new_output_dir(spark, "texts")
    rows = [(7, "x", None), (7, "x", None), (None, "x", None), (None, "y", None), (None, "y", None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(source)
    got = exact_dedup.duplicate_groups(spark, source).collect()
    assert sorted((r.keep_id or 0, r.copies, r.kept) for r in got) == [(0, 2, False), (0, 2, True), (7, 3, False), (7, 3, False), (7, 3, True)]
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", None) is None


def test_empty_table(spark):
    source = new_output_dir(spark, "texts")
    spark.createDataFrame([], SCHEMA).write.parquet(source)
    assert exact_dedup.duplicate_groups(spark, source).count() == 0
