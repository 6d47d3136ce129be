from shelfspark.functions.ids import assign_ids, next_id
from shelfspark.session import new_output_dir, shared_dir


def test_outputs_go_below_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a.startswith(base.rstrip("/") + "/") and a != b


def test_assign_ids_are_dense_and_ordered(spark):
    keys = [(k,) for k in [5, 3, 9, 1, 7, 2, 8, 6, 4, 10] * 3]
    df = spark.createDataFrame(keys, "k long").distinct()
    for parts in (None, 3):
        got = sorted((r.k, r.id) for r in assign_ids(df, ["k"], 100, "id", partitions=parts).collect())
        assert got == [(k, 99 + k) for k in range(1, 11)]


def test_next_id_starts_after_the_largest(spark):
    df = spark.createDataFrame([(4,), (None,), (11,)], "id long")
    assert spark.range(1).select(next_id(df, "id").alias("n")).first().n == 12
    empty = spark.createDataFrame([], "id long")
    assert spark.range(1).select(next_id(empty, "id").alias("n")).first().n == 1
