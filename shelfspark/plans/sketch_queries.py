"""Approximate and sampled views of the catalog for very large tables.

Sketches bound their memory per group (HyperLogLog for distinct counts, a quantile
summary for percentiles) and merge map-side, so hot groups cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.plans.common import as_catalog


def approx_distinct_books_per_language(spark: SparkSession, source: str | Catalog, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct books per edition language (NULL a group), editions with a book id.

    HyperLogLog++ with relative standard deviation ``rsd``: 2% keeps the error under
    5% in about 98% of groups.
    """
    e = as_catalog(spark, source).book_edition
    return (e.where(F.col("book_id").isNotNull())
            .groupBy("language").agg(F.approx_count_distinct("book_id", rsd).alias("num_books")))


def approx_download_quantiles(spark: SparkSession, source: str | Catalog, accuracy: int = 10000) -> DataFrame:
    """Per publication year: documents with known downloads, and the 50th, 90th and 99th
    percentiles of downloads, each within 1/accuracy of the group size in rank."""
    doc = as_catalog(spark, source).archive_document
    q = F.percentile_approx("downloads", [0.5, 0.9, 0.99], accuracy)
    return (doc.where(F.col("downloads").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("docs"), q.alias("q"))
            .select("year", "docs", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def sample_documents_by_year(spark: SparkSession, source: str | Catalog, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """A stratified sample: each document kept independently with probability ``fraction``.

    The draw is a hash of the document id and the seed, so the sample is the same on a
    recomputed partition, and every year group is sampled at the same rate.
    """
    doc = as_catalog(spark, source).archive_document
    u = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    return doc.where(u < F.lit(fraction)).select("doc_id", "year")
