"""Full-text search over text fields: an inverted index and BM25 ranking.

Tokens are maximal runs of Unicode letters or digits in lower-cased text, with no
stemming and no stop words. The index has one posting per (field, term, document)
with the term frequency ``tf`` and the field length ``dl``, and one statistics row per
field with the number of documents having a token in it and their mean length.

Written indexes are partitioned by field and by a hash bucket of the term, so a search
for a few terms reads only their buckets: the bucket of a literal term is constant
folded and prunes partitions at planning time.

``segments`` keeps an index that follows its documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import tokens
from shelfspark.operators.relational import deal_by_key

# BM25 parameters: term-frequency saturation and length normalization.
K1 = 1.2
B = 0.75
# Hash buckets the written postings are partitioned into, per field: one per this many
# documents, rounded up to a power of two, within the bounds below. They bound the number
# of folders, not of files: a bucket's rows are split over files by their number.
DOCS_PER_BUCKET = 20_000
MIN_BUCKETS, MAX_BUCKETS = 8, 4096
TERM_BUCKETS = MIN_BUCKETS
# Documents whose terms are counted by one task, about.
TASK_DOCS = 20_000
POSTING_COLUMNS = ["field", "term", "doc_id", "tf", "dl"]
WRITTEN_POSTINGS = "term string, doc_id long, tf int, dl int, field string, term_bucket int"
WRITTEN_TERMS = "term string, df long, field string, term_bucket int"


def buckets_for(n_docs: int) -> int:
    """Bucket count for an index over ``n_docs`` documents."""
    want = max(1, -(-n_docs // DOCS_PER_BUCKET))
    return min(MAX_BUCKETS, max(MIN_BUCKETS, 1 << (want - 1).bit_length()))


def term_bucket(term, buckets: int = TERM_BUCKETS):
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def postings(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", terms: Sequence[str] | None = None) -> DataFrame:
    """(field, term, doc_id, tf, dl) for every term occurring in every field, or for ``terms`` only.

    For all terms, the tokens of a document are shuffled as one row, and each task counts the
    terms of its own documents.
    """
    cut = docs.select(F.col(id_col).alias("doc_id"), *[tokens(f).alias(f) for f in fields])
    if terms is None:
        cut = deal_by_key(cut, "doc_id", rows=docs.count(), task_rows=TASK_DOCS)
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("toks")) for f in fields])
    per_field = cut.select("doc_id", F.inline(texts)).where(F.size("toks") > 0).withColumn("dl", F.size("toks"))
    if terms is not None:
        per_field = per_field.withColumn("toks", F.filter("toks", lambda t: t.isin(list(terms))))
    exploded = per_field.select("field", "doc_id", "dl", F.explode("toks").alias("term"))
    return (exploded.groupBy("field", "term", "doc_id")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"), F.max("dl").cast("int").alias("dl"))
            .select(*POSTING_COLUMNS))


def field_stats(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """Per field: documents with at least one token (``n_docs``) and their mean length."""
    per_field = None
    for f in fields:
        lens = (docs.select(F.lit(f).alias("field"), F.size(tokens(f)).alias("dl"))
                .where(F.col("dl") > 0))
        per_field = lens if per_field is None else per_field.unionByName(lens)
    return per_field.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def distinct_field_stats(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """The same statistics with repeated documents counted once, as their postings are."""
    lengths = docs.select(id_col, *[F.size(tokens(f)).alias(f) for f in fields])
    per_doc = deal_by_key(lengths, id_col).groupBy(id_col).agg(*[F.max(f).alias(f) for f in fields])
    per_field = per_doc.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("dl")) for f in fields])))
    return per_field.where("dl > 0").groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


@dataclass
class TextIndex:
    """An inverted index, either lazy DataFrames or folders written by ``write_index``."""

    postings: DataFrame
    stats: DataFrame
    bucketed: bool = False
    terms: DataFrame | None = None
    buckets: int = TERM_BUCKETS


def build_index(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", terms: Sequence[str] | None = None) -> TextIndex:
    """An index computed on use; with ``terms``, one that answers only queries for these."""
    return TextIndex(postings(docs, fields, id_col, terms), field_stats(docs, fields, id_col))


def write_index(postings: DataFrame, stats: DataFrame, root: str, buckets: int = TERM_BUCKETS) -> str:
    """Write postings partitioned by (field, term bucket), sorted by term, plus the ``stats`` of each field.

    Tasks take ranges of (field, bucket, term, document), so a hot term's postings are
    split over as many files as their number needs.
    """
    spark = postings.sparkSession
    order = ["field", "term_bucket", "term", "doc_id"]
    (postings.withColumn("term_bucket", term_bucket(F.col("term"), buckets))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("field", "term_bucket").parquet(f"{root}/postings"))
    stats.withColumn("buckets", F.lit(buckets)).write.mode("overwrite").parquet(f"{root}/stats")
    written = spark.read.schema(WRITTEN_POSTINGS).parquet(f"{root}/postings")
    # Document frequency per term, laid out like the postings, so a search reads one row.
    (written.groupBy("field", "term_bucket", "term").agg(F.count(F.lit(1)).alias("df"))
     .repartition("field", "term_bucket").sortWithinPartitions("term")
     .write.mode("overwrite").partitionBy("field", "term_bucket").parquet(f"{root}/terms"))
    return root


def read_index(spark: SparkSession, root: str) -> TextIndex:
    """Open a written index; its bucket count (one value per field row) is read with it."""
    stats = spark.read.parquet(f"{root}/stats")
    buckets = stats.agg(F.max("buckets")).first()[0] or TERM_BUCKETS
    return TextIndex(spark.read.schema(WRITTEN_POSTINGS).parquet(f"{root}/postings"), stats.drop("buckets"), bucketed=True,
                     terms=spark.read.schema(WRITTEN_TERMS).parquet(f"{root}/terms"), buckets=int(buckets))


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """Distinct tokens of the query text, tokenized by the same Spark expression as the index."""
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(query))).alias("t")).first()
    return list(row["t"] or [])


def _relevance() -> Column:
    """BM25 of one term in one field, from columns tf, dl, df, n_docs and avgdl."""
    idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + F.lit(K1) * (1 - F.lit(B) + F.lit(B) * F.col("dl") / F.col("avgdl"))
    return idf * F.col("tf") / norm


def score(index: TextIndex, terms: Sequence[str]) -> DataFrame:
    """(doc_id, score): BM25 summed over query terms and fields, rounded to six places.

    Only documents with a matching posting appear, so every score is positive.
    """
    p = index.postings.where(F.col("term").isin(list(terms)))
    wanted = F.col("term_bucket").isin(*[term_bucket(F.lit(t), index.buckets) for t in terms])
    if index.bucketed:
        # Literal buckets fold to constants, so only their partitions are listed and read.
        p = p.where(wanted)
    p = p.select(*POSTING_COLUMNS)
    if index.terms is not None:
        df = index.terms.where(wanted & F.col("term").isin(list(terms))).select("field", "term", "df")
    else:
        df = p.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    s = index.stats.select("field", "n_docs", "avgdl")
    # Both broadcast sides are bounded by the query: a row per (field, query term), a row per field.
    contrib = p.join(F.broadcast(df), ["field", "term"]).join(F.broadcast(s), "field")
    return (contrib.select("doc_id", _relevance().alias("part"))
            .groupBy("doc_id").agg(F.round(F.sum("part"), 6).alias("score"))
            .where(F.col("score") > 0))
