"""Exact duplicates of whole texts, found by a stream that remembers every text it has read.

The stream reads document files as they land. For each digest of a text its state keeps the
row that stays (its id, and the file and row where its text lies) and the number of copies.
State is kept on the executors' disks, saved with the stream's checkpoint, and never expires,
so a copy is found however long after the first it arrives. A later run reads new files only.

Equal digests are not trusted: the text of the row that stays is read again from its place and
compared in full with each of its copies. Should texts with one digest ever differ, that
digest's rows are grouped by their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import ensure_checkpoint_dir, new_output_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Space reserved ahead for logs would add up to megabytes for each partition of the state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for as long as a stream takes to start; it keeps those it started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rows(source: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """(row, content, digest); ``row`` is a document's id and the place of its text.

    Rows compare by id first, so the largest row has the largest id.
    """
    content, place = F.coalesce(F.col(text_col), F.lit("")), source.metadataColumn("_metadata")
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    return source.select(row.alias("row"), content.alias("content"), digest(content).alias("digest"))


def remember_texts(spark: SparkSession, source: str, state: str, id_col: str = "doc_id", text_col: str = "text",
                   digest: Callable[[Column], Column] = sha256, files_per_batch: int = 10_000) -> DataFrame:
    """Read the files of ``source`` that the stream kept in ``state`` has not read; returns its state.

    The result has a row for each digest read so far: ``digest``, ``keep`` (the row that
    stays) and ``copies``. ``source`` is a Parquet folder or file.
    """
    # As a pattern, the path may also name a single file, which streams refuse otherwise.
    files = (spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch)
             .option("maxFileAge", "36500d").parquet(f"{source[:-1]}[{source[-1]}]"))
    groups = (_rows(files, id_col, text_col, digest).groupBy("digest")
              .agg(F.max("row").alias("keep"), F.count(F.lit(1)).alias("copies")))
    with _settings(spark, STATE_SETTINGS):
        # Results are read from the state itself, so the stream's own output goes nowhere.
        query = (groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    kept = spark.read.format("statestore").load(state)
    return kept.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("copies"))


def duplicate_groups(spark: SparkSession, source: str, state: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, files_per_batch: int = 10_000) -> DataFrame:
    """``id``, ``digest``, ``keep_id``, ``copies`` and ``kept`` for every row of the Parquet table ``source``.

    Of rows with equal texts, that with the largest id stays, the last one if ids repeat.
    A null text counts as empty, and a null id as smaller than any other. Other columns are
    ignored. An empty table gives an empty result. ``state`` is the folder of an earlier run
    to go on from; without it, the stream starts anew below the shared folder.
    """
    ensure_checkpoint_dir(spark)
    out = new_output_dir(spark, "duplicates")
    groups = remember_texts(spark, source, state or f"{out}/state", id_col, text_col, digest, files_per_batch)
    rows = _rows(spark.read.parquet(source), id_col, text_col, digest)
    # Written, so that the join of their copies has shuffles of its own and splits large groups.
    repeated = groups.where("copies > 1").withColumnRenamed("keep", "row")
    rows.join(repeated, ["digest", "row"]).select("digest", F.col("row").alias("keep"), "copies", F.col("content").alias("original")).write.parquet(f"{out}/originals")
    originals = spark.read.parquet(f"{out}/originals")
    checked = rows.join(originals, "digest", "left").select(
        "row", "digest", F.coalesce("keep", "row").alias("keep"), F.coalesce("copies", F.lit(1)).alias("copies"),
        (F.col("content") != F.col("original")).alias("differs")).checkpoint()
    mixed = checked.where("differs").select("digest").distinct()
    result = checked.drop("differs")
    if not mixed.isEmpty():
        own = rows.join(mixed, "digest", "left_semi")
        texts = own.groupBy("digest", "content").agg(F.max("row").alias("keep"), F.count(F.lit(1)).alias("copies")).checkpoint()
        result = result.join(mixed, "digest", "left_anti").unionByName(
            own.join(texts, ["digest", "content"]).select("row", "digest", "keep", "copies"))
    return result.select("row.id", "digest", F.col("keep.id").alias("keep_id"), "copies", (F.col("row") == F.col("keep")).alias("kept"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with its text, and how many there are."""
    groups = duplicate_groups(spark, f"{folder}/documents.parquet")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
