"""Cluster vectors around centroids, with distances found coarse to fine.

A Walsh-Hadamard transform of 64 components is exact on integers and multiplies every squared
distance by 64. Its first coefficients describe the coarse shape of a vector. Differences to
all centroids are summed over these first. The centroid that leads there gets its whole
distance, and every centroid whose partial sum is already larger is out. The others go on to
finer coefficients, and those left after all 64 are compared exactly.

Vectors are transformed once. Sums of coefficients are transformed back on the way to new
centroids, so that these are exact means of the original components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.top_k import scaled
from shelfspark.session import ensure_checkpoint_dir

SIZE = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Numbers of coefficients after which centroids are eliminated.
LEVELS = (0, 4, 16, SIZE)
# Below this, sums over squared differences of coefficients fit 64 bits.
_SMALL = 2**28
_LARGEST_COMPONENT = 2**40
_LARGEST_LONG = 2**63 - 1


def walsh_hadamard() -> np.ndarray:
    """The transform as a matrix of 1 and -1, rows by rising number of sign changes."""
    at = np.arange(SIZE)
    signs = 1 - 2 * (np.bitwise_count(at[:, None] & at).astype(np.int64) % 2)
    return signs[np.argsort(np.count_nonzero(np.diff(signs), axis=1))]


def nearest(coefs: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centre, the smaller one in a tie, and the squared distance.

    Both arguments hold transformed vectors; the distance is that of the original ones.
    """
    if max(np.abs(coefs).max(initial=0), np.abs(centres).max(initial=0)) >= _SMALL:
        coefs, centres = coefs.astype(object), centres.astype(object)
    first = LEVELS[1]
    partial = ((coefs[:, None, :first] - centres[None, :, :first])**2).sum(axis=2)
    whole = ((coefs - centres[partial.argmin(axis=1)])**2).sum(axis=1)
    row, centre = np.nonzero(partial <= whole[:, None])
    partial = partial[row, centre]
    for start, end in pairwise(LEVELS[1:]):
        partial = partial + ((coefs[row, start:end] - centres[centre, start:end])**2).sum(axis=1)
        left = partial <= whole[row]
        row, centre, partial = row[left], centre[left], partial[left]
    # Pairs are in order of row, then centre, so a row's first best pair has the smaller number.
    rows = np.arange(len(coefs))
    least = np.minimum.reduceat(partial, np.searchsorted(row, rows)) if len(rows) else partial
    best = np.flatnonzero(partial == least[row])
    at = best[np.searchsorted(row[best], rows)]
    return centre[at], partial[at] // SIZE


def _coefficients(column: pa.Array) -> np.ndarray:
    packed = b"".join(column.to_pylist())
    return np.frombuffer(packed, dtype=np.int64).reshape(-1, SIZE)


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrix = walsh_hadamard().T
    for batch in batches:
        vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
        coefs = np.clip(vectors, -_LARGEST_COMPONENT, _LARGEST_COMPONENT) @ matrix
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in coefs], pa.binary())], names=["id", "coefs"])


def _totals(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each centre: the summed coefficients of its vectors, their distances and their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), SIZE + 2), dtype=object)
        for batch in batches:
            coefs = _coefficients(batch.column(0))
            centre, distance = nearest(coefs, centres)
            wide = coefs if np.abs(coefs).max(initial=0) < _SMALL else coefs.astype(object)
            for c in np.unique(centre):
                own = centre == c
                total[c] += np.array([*wide[own].sum(axis=0).tolist(), sum(distance[own].tolist()), int(own.sum())], dtype=object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().tolist(), pa.decimal128(38, 0))], names=["at", "value"])

    summed = rows.select("coefs").mapInArrow(add, "at long, value decimal(38,0)").groupBy("at").agg(F.sum("value"))
    out = np.zeros(len(centres) * (SIZE + 2), dtype=object)
    for at, value in summed.collect():
        out[at] = int(value)
    return out.reshape(len(centres), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` per vector.

    ``vectors`` holds ``id`` and ``vector``, lists of integers; only lists of exactly 64
    without nulls take part. The first centroids are the vectors whose ids hash lowest with
    ``seed``. Each round assigns every vector to its nearest centroid and moves that to the
    floor of its vectors' mean; a centroid without vectors stays. ``distance`` is squared, its
    sums over the cluster and over all vectors are the inertias, and ``centroid`` is the
    centroid that the last assignment used.

    Ties go to the smaller cluster number. Rows with equal ids each take part. Null ids do
    too, but start a centroid last. Fewer vectors than ``clusters`` give fewer clusters, and an
    empty table an empty result. Components beyond 2^40 count as 2^40, and sums beyond 64 bits
    as the largest number of 64 bits.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = (F.size("vector") == SIZE) & F.forall("vector", lambda x: x.isNotNull())
    usable = vectors.select("id", F.col("vector").cast("array<long>").alias("vector")).where(whole)
    id_type = vectors.schema["id"].dataType.simpleString()
    rows = usable.mapInArrow(_transform, f"id {id_type}, coefs binary").checkpoint()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    firsts = rows.orderBy(draw.asc_nulls_last(), "coefs").limit(clusters).select("coefs").collect()
    matrix = walsh_hadamard()
    centres = np.array([np.frombuffer(r.coefs, dtype=np.int64) for r in firsts], dtype=np.int64).reshape(-1, SIZE)
    for _ in range(rounds if firsts else 0):
        total = _totals(rows, centres)
        filled = total[:, -1] > 0
        components = (total[filled, :SIZE] @ matrix.astype(object)) // SIZE
        centres[filled] = (components // total[filled, -1:]).astype(np.int64) @ matrix.T
    final = _totals(rows, centres) if firsts else np.zeros((0, SIZE + 2), dtype=object)
    components = (centres @ matrix) // SIZE
    of_cluster = [min(int(d), _LARGEST_LONG) for d in final[:, SIZE]]
    of_all = min(int(final[:, SIZE].sum()), _LARGEST_LONG)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums = pa.array(components.tolist(), pa.list_(pa.int64())), pa.array(of_cluster, pa.int64())
        for batch in batches:
            centre, distance = nearest(_coefficients(batch.column(1)), centres)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(centre, pa.int32()), pa.array(np.minimum(distance, _LARGEST_LONG).astype(np.int64)),
                 sums.take(pa.array(centre)), pa.array(np.full(len(centre), of_all)), lists.take(pa.array(centre))],
                names=["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with distances and a checksum of the cluster's centroid."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), scaled("embedding").alias("vector"))
    centroid = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return cluster_vectors(rows).select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                                        centroid.alias("centroid_sha256"))
