"""Centroid clustering against plain loops over Python integers."""

import hashlib
import random

import numpy as np

from shelfspark.llm import centroid_clustering as cc
from shelfspark.llm.top_k import scaled


def _plain(rows, clusters, rounds, seed):
    rows = [(i, v) for i, v in rows if v is not None and len(v) == 64]
    order = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centres = [list(v) for _, v in order[:clusters]]

    def assign():
        return [min((sum((x - y)**2 for x, y in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in rows]

    for _ in range(rounds):
        at = assign()
        for k in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(rows, at) if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own)]
    at = assign()
    inertia = [sum(d for d, c in at if c == k) for k in range(len(centres))]
    return {(i, c, d, inertia[c], sum(inertia), tuple(centres[c])) for (i, _), (d, c) in zip(rows, at)}


def _clustered(frame, **options):
    return {(r.id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in cc.cluster_vectors(frame, **options).collect()}


def test_clusters_equal_plain_loops(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-1024, 1024) // (1 + i % 3) + 900 * (i % 4) for _ in range(64)]) for i in range(300)]
    # Repeated vectors tie; the others take no part.
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, None), (401, []), (402, [1] * 63), (403, [1] * 65)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    assert _clustered(frame, clusters=6, rounds=4, seed=3) == _plain(rows, 6, 4, 3)
    assert _clustered(frame.where("id < 3"), clusters=6, rounds=2) == _plain(rows[:3], 6, 2, 3)
    assert cc.cluster_vectors(frame.limit(0)).count() == 0


def test_large_components_and_null_ids(spark):
    rows = [(1, [2**39] * 64), (2, [-2**38] * 64), (3, [5] * 64), (None, [6] * 64)]
    got = {r.id: r for r in cc.cluster_vectors(spark.createDataFrame(rows, "id long, vector array<long>"), clusters=3, rounds=2).collect()}
    assert got[3].cluster == got[None].cluster and got[1].distance == got[2].distance == 0
    assert got[3].centroid == [5] * 64 and (got[3].distance, got[None].distance) == (0, 64)


def test_transform_is_exact_and_orders_by_sign_changes():
    h = cc.walsh_hadamard()
    assert np.array_equal(h @ h.T, 64 * np.eye(64, dtype=int))
    assert np.count_nonzero(np.diff(h), axis=1).tolist() == list(range(64))


def test_vectors_with_unusable_components_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 64), (2, [nan] * 64), (3, [0.5] * 63 + [inf]), (4, [0.5] * 63 + [None]), (5, [-0.0001] * 64)]
    frame = spark.createDataFrame(rows, "id long, embedding array<float>").select("id", scaled("embedding").alias("vector"))
    assert {(r.id, r.centroid[0]) for r in cc.cluster_vectors(frame).collect()} == {(1, 512), (5, -1)}
