"""How archive documents are used over time: active documents per period, and sudden peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.catalog import Catalog
from shelfspark.plans.common import as_catalog
from shelfspark.session import new_output_dir, read_output

# Base-2 logarithm of the registers in a sketch: estimates deviate by about 0.8%.
SKETCH_SIZE = 14
SUMMARIES = "month date, documents binary, last_stat_id long"


def summarise_months(stats: DataFrame, root: str) -> DataFrame:
    """Add the rows of ``stats`` that ``root`` does not cover yet to its monthly summaries; returns all.

    A summary is a sketch of the month's distinct documents. Stats ids rise as rows arrive, so
    rows up to the highest id covered are not read again. Each load appends small rows, and
    sketches merge when they are read; adding a row twice changes nothing.
    """
    spark = stats.sparkSession
    reached = read_output(spark, root, SUMMARIES).agg(F.max("last_stat_id")).first()[0]
    new = stats if reached is None else stats.where(F.col("stat_id") > reached)
    month = F.trunc("last_access_date", "month").alias("month")
    used = F.when(F.col("last_access_date").isNotNull(), F.col("doc_id"))
    # Months without a document stay in as well: their ids are covered.
    (new.groupBy(month).agg(F.hll_sketch_agg(used, SKETCH_SIZE).alias("documents"), F.max("stat_id").alias("last_stat_id"), F.count(used).alias("n"))
     .select("month", F.when(F.col("n") > 0, F.col("documents")).alias("documents"), "last_stat_id")
     .coalesce(1).write.mode("append").parquet(root))
    return read_output(spark, root, SUMMARIES)


def active_documents_by_period(spark: SparkSession, source: str | Catalog, summaries: str | None = None) -> DataFrame:
    """Estimated number of different documents used in each month, quarter and year.

    All periods are answered from the monthly summaries below ``summaries`` (default: a new
    folder), after rows that arrived since are added to them. Rows without a document or a
    date are left out.
    """
    kept = summarise_months(as_catalog(spark, source).archive_stats, summaries or new_output_dir(spark, "monthly-documents"))
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("start")) for p in ("month", "quarter", "year"))))
    return (kept.where("documents is not null").select("documents", periods.alias("p"))
            .groupBy("p.period", "p.start").agg(F.hll_sketch_estimate(F.hll_union_agg("documents")).alias("documents")))


FIND_DOWNLOAD_SPIKES_SQL = """
WITH daily AS (
  SELECT doc_id, last_access_date, coalesce(sum(daily_downloads), 0)::BIGINT AS downloads
  FROM (SELECT DISTINCT * FROM archive_stats) WHERE doc_id IS NOT NULL AND last_access_date IS NOT NULL GROUP BY ALL
), past AS (
  SELECT *, count(*) OVER earlier AS earlier_days, sum(downloads) OVER earlier AS total FROM daily
  WINDOW earlier AS (PARTITION BY doc_id ORDER BY last_access_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT doc_id, last_access_date, downloads, earlier_days, total / earlier_days AS baseline FROM past
WHERE earlier_days >= 5 AND downloads * earlier_days > 5 * total
"""


def find_download_spikes(spark: SparkSession, source: str | Catalog, window: int = 90, factor: int = 5, min_days: int = 5) -> DataFrame:
    """Days on which a document had more than ``factor`` times its mean downloads of the days before.

    The days before are those with stats rows in the last ``window`` calendar days, at least
    ``min_days`` of them. Stats are summed per day first, so even a document with a large share
    of the rows has no more than one row a day when its days are compared.
    """
    rows = as_catalog(spark, source).archive_stats.where(F.col("doc_id").isNotNull() & F.col("last_access_date").isNotNull()).distinct()
    daily = rows.groupBy("doc_id", "last_access_date").agg(F.coalesce(F.sum("daily_downloads"), F.lit(0)).alias("downloads"))
    earlier = Window.partitionBy("doc_id").orderBy(F.unix_date("last_access_date")).rangeBetween(-window, -1)
    past = daily.select("*", F.count(F.lit(1)).over(earlier).alias("earlier_days"), F.sum("downloads").over(earlier).alias("total"))
    # Multiplied out, the comparison is exact.
    spikes = past.where((F.col("earlier_days") >= min_days) & (F.col("downloads") * F.col("earlier_days") > factor * F.col("total")))
    return spikes.select("doc_id", "last_access_date", "downloads", "earlier_days", (F.col("total") / F.col("earlier_days")).alias("baseline"))
