"""Assign rows to shards by jump consistent hashing.

The shard follows from a stable key and the number of shards alone; there is no ring table.
When a shard is appended, only the rows that it takes over move, which is the smallest share
that keeps the shards even.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from shelfspark.session import ensure_checkpoint_dir

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, for at least one shard."""
    state = keys.astype(np.uint64)
    shard, jump = np.zeros(len(state), dtype=np.int64), np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = jump[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        jump[active] = ((shard[active] + 1) * (2.0**31 / draw)).astype(np.int64)
        active = active[jump[active] < shards]
    return shard


def assign_shards(rows: DataFrame, shards: int, *keys: str) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (its shard if there were one more) and ``slot``.

    Slots number the rows of a shard from 0 without gaps, in no particular order. Rows with
    equal keys, null included, share a shard. Columns of these names are replaced. Slots are
    counted within tasks and moved by the counts of earlier tasks, so no shard has to meet
    in one task.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c.lower() not in ("shard", "grown_shard", "slot")]
    keyed = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.xxhash64(*keys).alias("key"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, counts = TaskContext.get().partitionId(), np.zeros(shards, dtype=np.int64)
        for batch in batches:
            hashed = batch.column(1).to_numpy().view(np.uint64)
            shard, grown = jump_hash(hashed, shards), jump_hash(hashed, shards + 1)
            at = pd.Series(shard).groupby(shard).cumcount().to_numpy() + counts[shard]
            counts += np.bincount(shard, minlength=shards)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shard, pa.int32()), pa.array(grown, pa.int32()), pa.array(np.full(len(shard), task, np.int32)), pa.array(at)],
                names=["row", "shard", "grown_shard", "task", "at"])

    schema = StructType([keyed.schema["row"]]).add("shard", "integer").add("grown_shard", "integer").add("task", "integer").add("at", "long")
    placed = keyed.mapInArrow(place, schema).checkpoint()
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "task").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.join(offsets, ["shard", "task"]).select(
        "row.*", "shard", "grown_shard", (F.col("offset") + F.col("at")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(docs, SHARDS, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
