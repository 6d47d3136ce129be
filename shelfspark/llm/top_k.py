"""Exact top-k search by inner product over integer vectors.

Vectors are kept in blocks by descending length. An orthogonal rotation, from the singular
vectors of the data, moves most of every product into the first coordinates. A partial sum
over these plus the product of the remaining lengths bounds the full product by
Cauchy-Schwarz. Blocks and vectors whose bound stays below a query's k-th best score so far
are skipped; the others are scored exactly on the integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.session import ensure_checkpoint_dir

TOP = 10
SCALE = 1024
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 512
LEADING_SHARE = 4
_EXACT = 2.0**52


def scaled(vector: Column | str, scale: int = SCALE) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(v, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of integers as rows; missing last components count as zero."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ends), size), dtype=np.int64)
    out[np.arange(size)[None, :] < ends[:, None]] = flat
    return out


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from the sums of their products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            v = _matrix(batch.column(0), size).astype(np.float64)
            total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["at", "value"])

    summed = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value"))
    gram = np.zeros(size * size)
    for at, value in summed.collect():
        gram[at] = value
    return np.linalg.svd(gram.reshape(size, size))[2].T


def _blocks(rows: DataFrame, size: int, most: int) -> DataFrame:
    """(ids, vectors, longest): consecutive rows (id, vector) of each partition, as bytes."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, size), np.int64)

        def block(i: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            longest = float(np.sqrt((v.astype(np.float64)**2).sum(axis=1)).max())
            return pa.RecordBatch.from_pydict({"ids": [i.tobytes()], "vectors": [v.tobytes()], "longest": [longest]})

        for batch in batches:
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            vectors = np.concatenate([vectors, _matrix(batch.column(1), size)])
            while len(ids) >= most:
                yield block(ids[:most], vectors[:most])
                ids, vectors = ids[most:], vectors[most:]
        if len(ids):
            yield block(ids, vectors)

    return rows.mapInArrow(build, "ids binary, vectors binary, longest double")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _search(size: int, rotation: np.ndarray, k: int):
    lead = max(1, size // LEADING_SHARE)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, v_ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("query_ids", "ids"))
                q, v = (np.frombuffer(row[c], dtype=np.int64).reshape(-1, size) for c in ("query_vectors", "vectors"))
                floor = floors.setdefault(row["query_ids"], np.frombuffer(row["floors"]).copy())
                qr, vr = q @ rotation, v @ rotation
                bound = qr[:, :lead] @ vr[:, :lead].T
                bound += np.linalg.norm(qr[:, lead:], axis=1)[:, None] * np.linalg.norm(vr[:, lead:], axis=1)
                # Rounding in the rotation must not lose a tie.
                slack = 1 + 1e-9 * row["longest"] * np.linalg.norm(qr, axis=1)
                may = (bound >= (floor - slack)[:, None]) & (q_ids[:, None] != v_ids)
                exact = np.float64 if row["longest"] * np.linalg.norm(qr, axis=1).max() < _EXACT else np.int64
                out = []
                for i in np.nonzero(may.any(axis=1))[0]:
                    near = np.nonzero(may[i])[0]
                    score = (v[near].astype(exact) @ q[i].astype(exact)).astype(np.int64)
                    top = _best(score, v_ids[near], k)
                    top = top[score[top] >= floor[i]]
                    if len(top) == k:
                        floor[i] = max(floor[i], score[top[-1]])
                    out.append((np.full(len(top), q_ids[i]), v_ids[near[top]], score[top]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's k highest products.

    Both tables hold ``id`` and ``vector``, lists of integers. Ties go to the smaller id, and
    a query never finds its own id. Null ids or vectors take no part. A shorter vector counts
    as ending in zeros. Of rows with equal ids each takes part; each query id is answered
    once, for the vector that sorts first.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    vectors = vectors.where(usable).select("id", "vector")
    queries = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    size = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rotation = _rotation(vectors, size)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    by_length = [F.col("length").desc(), F.col("id")]
    sorted_rows = vectors.withColumn("length", length).repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    blocks = _blocks(sorted_rows.select("id", "vector"), size, BLOCK_ROWS).checkpoint()
    # Full query blocks: each partition of them meets each partition of vectors in a task.
    asked = queries.coalesce(1 + queries.count() // QUERY_BLOCK_ROWS)
    asked = _blocks(asked, size, QUERY_BLOCK_ROWS).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")).checkpoint()

    # The block with the longest vectors gives each query a first k-th best score.
    head = blocks.orderBy(F.col("longest").desc(), "ids").limit(1).collect()
    head_ids, head_vectors = ((np.frombuffer(head[0][c], dtype=np.int64) for c in ("ids", "vectors")) if head else (np.zeros(0, np.int64),) * 2)

    def first_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = head_vectors.reshape(-1, size).astype(np.float64)
        for batch in batches:
            floors = []
            for ids, q in zip(*(batch.column(c).to_pylist() for c in (0, 1))):
                i = np.frombuffer(ids, dtype=np.int64)
                score = np.frombuffer(q, dtype=np.int64).reshape(-1, size).astype(np.float64) @ v.T
                score[i[:, None] == head_ids] = -np.inf
                enough = score.shape[1] >= k
                kth = np.partition(score, -k, axis=1)[:, -k] if enough else np.full(len(i), -np.inf)
                floors.append((kth - 1 - 1e-9 * np.abs(np.nan_to_num(kth, neginf=0))).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(floors, pa.binary())], names=["query_ids", "query_vectors", "floors"])

    asked = asked.mapInArrow(first_floors, "query_ids binary, query_vectors binary, floors binary")
    found = asked.crossJoin(blocks).mapInArrow(_search(size, rotation, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), scaled("embedding").alias("vector"))
    return top_inner_products(rows, rows.where(F.col("id") % 100 == 0))
