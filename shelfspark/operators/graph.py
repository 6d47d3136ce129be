"""Property-graph operators over DataFrames: one DataFrame per node label, one
(src, dst) DataFrame per edge type.

A hop is a pair of joins, an upsert of nodes is an anti join plus a union, and
connected components are an iterated aggregate, so all of it runs as ordinary
shuffles and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import ensure_checkpoint_dir


def merge_nodes(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """Upsert: nodes of ``new`` replace those of ``old`` with the same key, values and
    NULLs alike; nodes only in ``old`` stay. Running it twice changes nothing."""
    if old is None:
        return new
    return old.join(new.select(key), key, "left_anti").unionByName(new)


def merge_edges(old: DataFrame | None, pairs: DataFrame, src_nodes: DataFrame | None, dst_nodes: DataFrame | None,
                src: str, dst: str, src_key: str | None = None, dst_key: str | None = None) -> DataFrame:
    """Add edges for ``pairs`` whose two end nodes exist; dangling pairs are dropped.

    Repeated pairs collapse into one edge, so the merge is idempotent. They do so before
    the joins: no grouping follows these, and adaptive execution can split the edges of a
    node that has very many. Pass ``None`` for an end whose nodes are the pair rows
    themselves (an edition's own id).
    """
    src_key = src_key or src
    dst_key = dst_key or dst
    p = pairs.select(src, dst).where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct()
    if old is not None:
        p = p.join(old.select(src, dst), [src, dst], "left_anti")
    if src_nodes is not None:
        p = p.join(src_nodes.select(F.col(src_key).alias(src)), src, "left_semi")
    if dst_nodes is not None:
        p = p.join(dst_nodes.select(F.col(dst_key).alias(dst)), dst, "left_semi")
    p = p.select(src, dst)
    return p if old is None else old.select(src, dst).unionByName(p)


def expand(src_nodes: DataFrame, edges: DataFrame, dst_nodes: DataFrame, src_key: str, dst_key: str,
           edge_src: str | None = None, edge_dst: str | None = None) -> DataFrame:
    """One directed hop: source node columns, then destination node columns.

    Node tables must not share column names other than the keys.
    """
    edge_src = edge_src or src_key
    edge_dst = edge_dst or dst_key
    e = edges.select(F.col(edge_src).alias(src_key), F.col(edge_dst).alias(dst_key))
    return src_nodes.join(e, src_key).join(dst_nodes, dst_key)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex of its component.

    ``edges`` holds (a, b) vertex pairs of any orderable type (numbers, strings, structs);
    a pair of equal ends adds a lone vertex, pairs with a null end are left out. Returns
    (v, label).

    Each vertex points at a smaller vertex of its component. In a round it looks at the
    vertices its neighbours' labels point at and passes the smallest on to itself and to
    the vertex its own label names. Whole trees hook onto each other this way, so the
    number of rounds grows with the logarithm of the longest path. The loop ends when a
    round changes nothing. A vertex with very many edges is split by the skew handling of
    adaptive execution, since every grouping follows a shuffle of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    both = both.select("e.a", "e.b").distinct().checkpoint()
    labels = (both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
              .select("v", F.least("v", "m").alias("label")).checkpoint())
    links = both.where(F.col("a") != F.col("b"))
    while True:
        parents = labels.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        grand = labels.join(parents, "label").select("v", "label", "grand")
        near = (links.join(grand.select(F.col("v").alias("b"), "grand"), "b")
                .groupBy(F.col("a").alias("v")).agg(F.min("grand").alias("near")))
        best = F.least("grand", F.coalesce("near", "grand"))
        offers = grand.join(near, "v", "left").select(F.explode(F.array(
            F.struct("v", best.alias("offer"), F.col("label").alias("old")),
            F.struct(F.col("label").alias("v"), best.alias("offer"), F.lit(None).alias("old")))).alias("o"))
        stepped = (offers.groupBy("o.v").agg(F.min("o.offer").alias("label"), F.max("o.old").alias("old"))
                   .checkpoint())
        labels = stepped.select("v", "label")
        if stepped.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def grow_components(labels: DataFrame, members: DataFrame) -> DataFrame:
    """What ``members`` change in components labelled before: (v, old, label) of each vertex.

    ``labels`` holds (v, label), ``members`` (group, v) rows; the vertices of a group belong to one
    component. ``old`` is null for a vertex without a label. The result with ``labels`` is that
    of labelling everything again, as long as no group has lost a member. Only labels
    that meet in a group enter the rounds, one vertex for each component; the others are left alone.
    """
    held = labels.select("v", F.col("label").alias("old"))
    placed = members.join(held, "v", "left").select("group", "v", "old", F.coalesce("old", "v").alias("root"))
    roots = placed.select("group", "root").distinct()
    met = roots.groupBy("group").agg(F.min("root").alias("first"), F.max("root").alias("last")).where(F.col("first") < F.col("last"))
    merged = connected_components(roots.join(met, "group").select("first", "root"), "first", "root").withColumnRenamed("v", "root")
    new = placed.where(F.col("old").isNull()).select("v", "old").distinct()
    vertices = held.unionByName(new).withColumn("root", F.coalesce("old", "v")).join(merged, "root", "left")
    return (vertices.where(F.col("old").isNull() | (F.col("label") < F.col("old")))
            .select("v", "old", F.coalesce("label", "root").alias("label")))


def tagged(kind: int, col: str | Column) -> Column:
    """A vertex of a two-sided graph as (side, id), so sides sort before one another."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(F.lit(kind).alias("side"), c.alias("id"))
