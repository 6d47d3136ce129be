"""A full-text index that is kept, follows its documents, and reads little for a ranked search.

The index is a list of segments. The first holds all documents; a later one only those that
were added, changed or removed since, and supersedes what earlier segments say of them. A new
segment takes in those before it that are not larger, so there are only about as many as the
document count has binary digits.

A term's BM25 score in a document follows from its *shape* there: how often the term occurs
in each field and how long the fields are. Each segment counts its documents by term and shape,
negatively where it supersedes others. From these few counts a search knows every score that
occurs and how many documents have it, and so which shapes can reach the best ``k``. It reads
the postings of these shapes only. Postings are sorted by term and shape for that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.functions.text import tokens
from shelfspark.operators.relational import top_k_per_group
from shelfspark.operators.search import B, K1, buckets_for, term_bucket
from shelfspark.session import ensure_checkpoint_dir, read_output

STATES = "number long, documents long, content decimal(38,0), segments array<struct<folder:string,documents:long,buckets:int>>"
DOCUMENTS = "doc_id long, texts array<string>"
POSTINGS = "term string, shape long, doc_id long, term_bucket int"
SHAPES = "term string, shape long, tf array<int>, length array<int>, documents long, term_bucket int"
FIELDS = "field int, documents long, length long"
# Rows in a page of postings, the least that is read of them.
PAGE_ROWS = 1000
# Up to so many wanted shapes are named in the filter on postings, as many as Parquet compares one
# by one; more are only joined.
NAMED_SHAPES = 10
# Scores are rounded to six places, so a cut must leave room for that.
_ROUNDING = 1e-6


@dataclass
class SegmentedIndex:
    """An index as it was when opened; ``segments`` are (folder, documents, buckets), oldest first."""

    spark: SparkSession
    segments: list

    def _all(self, name: str, schema: str, terms: DataFrame) -> DataFrame:
        """Rows of all segments' tables ``name`` for ``terms``, with the number of their segment."""
        found = []
        for i, s in enumerate(self.segments):
            # At most as many values as the segment has buckets; as literals they prune its folders.
            buckets = [r[0] for r in terms.select(term_bucket(F.col("term"), s.buckets)).distinct().collect()]
            rows = read_output(self.spark, f"{s.folder}/{name}", schema)
            found.append(rows.where(F.col("term_bucket").isin(buckets)).withColumn("segment", F.lit(i)))
        return reduce(DataFrame.unionByName, found)

    def _scored_shapes(self, queries: DataFrame) -> DataFrame:
        """(query, term, shape, documents, score) for each term of ``queries`` and shape it occurs in."""
        terms = queries.select("term").distinct()
        shapes = (self._all("shapes", SHAPES, terms).join(terms, "term").groupBy("term", "shape")
                  .agg(F.any_value("tf").alias("tf"), F.any_value("length").alias("length"), F.sum("documents").alias("documents"))
                  .where("documents > 0"))
        fields = reduce(DataFrame.unionByName, [read_output(self.spark, f"{s.folder}/fields", FIELDS) for s in self.segments])
        parts = []
        for r in fields.groupBy("field").agg(F.sum("documents").alias("n"), F.sum("length").alias("total")).where("n > 0").collect():
            tf, length = F.get("tf", F.lit(r.field)), F.get("length", F.lit(r.field))
            df = F.sum(F.when(tf > 0, F.col("documents")).otherwise(0)).over(Window.partitionBy("term"))
            idf = F.log(1 + (F.lit(r.n) - df + 0.5) / (df + 0.5))
            parts.append(idf * tf / (tf + K1 * (1 - B + B * length / (r.total / r.n))))
        return shapes.select("term", "shape", "documents", sum(parts, F.lit(0.0)).alias("score")).join(queries, "term")

    def _needed(self, scored: DataFrame, k: int) -> DataFrame:
        """The shapes that a query's best ``k`` documents can have.

        The k-th best score of any one term is reached by k documents. To get there, a document
        needs from each term at least what is missing if all other terms give their most.
        """
        order = Window.partitionBy("query", "term").orderBy(F.col("score").desc(), "shape")
        above = F.coalesce(F.sum("documents").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        term = (scored.withColumn("above", above).groupBy("query", "term")
                .agg(F.max("score").alias("most"), F.min(F.when(F.col("above") < k, F.col("score"))).alias("kth"), F.sum("documents").alias("documents")))
        query = term.groupBy("query").agg(F.sum("most").alias("all_most"), F.max(F.when(F.col("documents") >= k, F.col("kth")).otherwise(0)).alias("kth"))
        least = term.select("query", "term", "most").join(query, "query").select(
            "query", "term", (F.col("kth") - (F.col("all_most") - F.col("most")) - _ROUNDING).alias("least"))
        return scored.join(least, ["query", "term"]).where("score >= least")

    def scores(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        """(query, doc_id, score) of all matching documents, or at least of each query's best ``k``.

        ``queries`` holds a row (query, term) for each distinct term of each query. Scores are
        BM25 summed over terms and fields, rounded to six places, and positive.
        """
        if not self.segments:
            return self.spark.createDataFrame([], "query string, doc_id long, score double")
        wanted = self._scored_shapes(queries)
        if k is not None:
            wanted = self._needed(wanted, k)
        wanted = wanted.select("query", "term", "shape", "score").checkpoint()
        postings = self._all("postings", POSTINGS, queries)
        few = [r[0] for r in wanted.select("shape").distinct().limit(NAMED_SHAPES + 1).collect()]
        if len(few) <= NAMED_SHAPES:
            postings = postings.where(F.col("shape").isin(few))
        found = postings.join(wanted, ["term", "shape"])
        if len(self.segments) > 1:
            later = reduce(DataFrame.unionByName, [read_output(self.spark, f"{s.folder}/documents", DOCUMENTS).select("doc_id", F.lit(i).alias("later"))
                                                   for i, s in enumerate(self.segments) if i])
            found = found.join(later.groupBy("doc_id").agg(F.max("later").alias("later")), "doc_id", "left")
            found = found.where(F.coalesce("later", F.lit(0)) <= F.col("segment"))
        return found.groupBy("query", "doc_id").agg(F.round(F.sum("score"), 6).alias("score")).where("score > 0")

    def best(self, queries: DataFrame, k: int) -> DataFrame:
        """(query, doc_id, score, rank) of each query's first ``k`` documents by score, then id."""
        return top_k_per_group(self.scores(queries, k), ["query"], [F.col("score").desc(), F.col("doc_id")], k, spread="doc_id")


def _entries(texts: DataFrame, column: str, fields: int) -> DataFrame:
    """(doc_id, term, tf, length, shape): a row for each distinct term of each document."""
    words = F.transform(column, lambda t: F.coalesce(tokens(t), F.array().cast("array<string>")))
    split = texts.where(F.col(column).isNotNull()).select("doc_id", words.alias("words"))
    split = split.select("doc_id", F.transform("words", F.size).alias("length"), F.posexplode("words").alias("field", "terms"))
    tf = F.array(*(F.count_if(F.col("field") == i).cast("int") for i in range(fields)))
    found = (split.select("doc_id", "length", "field", F.explode("terms").alias("term"))
             .groupBy("doc_id", "term").agg(tf.alias("tf"), F.any_value("length").alias("length")))
    return found.withColumn("shape", F.xxhash64("tf", "length"))


def _field_lengths(texts: DataFrame, column: str, sign: int) -> DataFrame:
    lengths = texts.where(F.col(column).isNotNull()).select(F.posexplode(F.transform(column, lambda t: F.coalesce(F.size(tokens(t)), F.lit(0)))).alias("field", "length"))
    return lengths.where("length > 0").groupBy("field").agg((F.count(F.lit(1)) * sign).alias("documents"), (F.sum("length") * sign).alias("length"))


def _live(spark: SparkSession, segments: Sequence) -> DataFrame:
    """(doc_id, old): the texts that ``segments`` hold of each document, without removed ones."""
    held = [read_output(spark, f"{s.folder}/documents", DOCUMENTS).withColumn("segment", F.lit(i)) for i, s in enumerate(segments)]
    if len(held) == 1:
        return held[0].select("doc_id", F.col("texts").alias("old"))
    last = reduce(DataFrame.unionByName, held).groupBy("doc_id").agg(F.max_by("texts", "segment").alias("old"))
    return last.where("old is not null")


def _write_segment(changes: DataFrame, folder: str, fields: int, buckets: int) -> None:
    """Index ``changes`` (doc_id, new, old): texts now and as earlier segments have them, null for none."""
    bucket = term_bucket(F.col("term"), buckets).alias("term_bucket")
    order = ["term_bucket", "term", "shape", "doc_id"]
    new, old = _entries(changes, "new", fields), _entries(changes, "old", fields)
    (new.select("term", "shape", "doc_id", bucket).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy("term_bucket").parquet(f"{folder}/postings"))
    counted = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1))).groupBy("term", "shape").agg(
        F.any_value("tf").alias("tf"), F.any_value("length").alias("length"), F.sum("n").alias("documents"))
    (counted.where("documents <> 0").select("*", bucket).repartition("term_bucket").sortWithinPartitions("term_bucket", "term")
     .write.partitionBy("term_bucket").parquet(f"{folder}/shapes"))
    _field_lengths(changes, "new", 1).unionByName(_field_lengths(changes, "old", -1)).coalesce(1).write.parquet(f"{folder}/fields")
    changes.select("doc_id", F.col("new").alias("texts")).write.parquet(f"{folder}/documents")


def refresh_segments(docs: DataFrame, fields: Sequence[str], root: str, id_col: str = "doc_id") -> SegmentedIndex:
    """Open the index kept below ``root`` after bringing it up to date with ``docs``.

    Ids are unique. Whether anything changed is told by the number of documents and the sum
    of a hash of each. A state is listed in ``root/states`` once its segments are whole, so a
    failed run leaves the last one in use. Replaced segments stay on disk.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    current = docs.select(F.col(id_col).alias("doc_id"), F.array(*fields).alias("new"))
    # Nulls count too: a text that moves to another field is a change.
    content = F.xxhash64("doc_id", F.transform("new", F.isnull), "new").cast("decimal(38,0)")
    now = current.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum(content), F.lit(0)).cast("decimal(38,0)").alias("content")).first()
    last = read_output(spark, f"{root}/states", STATES).orderBy(F.col("number").desc()).first()
    if last and (last.documents, last.content) == tuple(now):
        return SegmentedIndex(spark, last.segments)

    def changes(kept: Sequence) -> DataFrame:
        if not kept:
            return current.withColumn("old", F.lit(None).cast("array<string>"))
        both = current.join(_live(spark, kept), "doc_id", "full")
        return both.where(~F.col("new").eqNullSafe(F.col("old"))).checkpoint()

    kept = list(last.segments) if last else []
    found = changes(kept)
    size = found.count()
    whole = len(kept)
    while kept and kept[-1].documents <= size:
        size += kept.pop().documents
    if len(kept) < whole:
        found = changes(kept)
        size = found.count()
    folder, buckets = f"{root}/segment-{uuid4().hex[:12]}", buckets_for(size)
    _write_segment(found, folder, len(fields), buckets)
    segments = [tuple(s) for s in kept] + [(folder, size, buckets)]
    state = spark.createDataFrame([(last.number + 1 if last else 1, *now, segments)], STATES)
    state.coalesce(1).write.mode("append").parquet(f"{root}/states")
    return SegmentedIndex(spark, state.first().segments)
