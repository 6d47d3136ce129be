"""Download statistics as a stream: daily totals per document and weekly leaders.

Stats rows land as files in arrival order. Rows can be months late, and some are delivered
again at any later time, so:

* Accepted rows are stored by month of access. Copies of a row are equal, so a micro-batch
  finds earlier copies in the months and the range of ids it touches, however long ago they
  arrived, and the stream itself keeps no state that could expire.
* Each micro-batch writes ``accepted/batch_id=<n>``, overwriting on replay, and leaves its
  own folder out of that comparison. A restart neither loses nor repeats rows.
* Totals are taken from the stored rows on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfspark.catalog import SCHEMAS
from shelfspark.operators.relational import deal_by_key, top_k_per_group
from shelfspark.session import read_output

STATS_COLUMNS = SCHEMAS["archive_stats"].fieldNames()
ACCEPTED_SCHEMA = T.StructType([*SCHEMAS["archive_stats"].fields, T.StructField("batch_id", T.LongType()),
                                T.StructField("month", T.DateType())])
# Rows that one task compares with earlier ones, about.
TASK_ROWS = 500_000


def stats_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed stats files as a stream, whatever their modification times."""
    return (spark.readStream.schema(SCHEMAS["archive_stats"]).option("maxFileAge", "36500d")
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stats row with a document and a date that has arrived so far, once."""
    return read_output(spark, f"{root}/accepted", ACCEPTED_SCHEMA)


def accept_batch(root: str):
    """Writer of micro-batches that stores the rows not stored by an earlier one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("doc_id").isNotNull() & F.col("last_access_date").isNotNull())
                .withColumn("month", F.trunc("last_access_date", "month")))
        spans = rows.groupBy("month").agg(F.min("stat_id").alias("low"), F.max("stat_id").alias("high"), F.count("*").alias("rows")).collect()
        ids = [i for r in spans for i in (r.low, r.high) if i is not None] or [0]
        earlier = accepted_rows(batch.sparkSession, root).where(
            (F.col("batch_id") != batch_id) & F.col("month").isin([r.month for r in spans])
            & (F.col("stat_id").between(min(ids), max(ids)) | F.col("stat_id").isNull()))
        size = sum(r.rows for r in spans) + earlier.count()
        columns = [*STATS_COLUMNS, "month"]
        both = rows.select(*columns, F.lit(False).alias("held")).unionByName(earlier.select(*columns, F.lit(True).alias("held")))
        # One shuffle brings copies together and leaves each task with few months to write.
        new = (both.repartitionByRange(size // TASK_ROWS + 1, "month", "stat_id").groupBy(*columns)
               .agg(F.bool_or("held").alias("held")).where("not held").drop("held"))
        new.write.mode("overwrite").partitionBy("month").parquet(f"{root}/accepted/batch_id={batch_id}")
    return write


def start_stats_ingest(spark: SparkSession, landing: str, root: str, available_now: bool = True,
                       files_per_trigger: int = 1) -> StreamingQuery:
    """Start the stream that stores new stats rows below ``root``."""
    writer = (stats_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(accept_batch(root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Totals per (doc_id, last_access_date) over the rows stored so far."""
    key = ["doc_id", "last_access_date"]
    return deal_by_key(accepted_rows(spark, root).select(*key, "daily_downloads"), *key).groupBy(*key).agg(
        F.coalesce(F.sum("daily_downloads"), F.lit(0)).cast("long").alias("downloads"),
        F.count(F.lit(1)).alias("snapshots"))


def run_daily_downloads(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Consume everything landed so far, then return the daily totals."""
    start_stats_ingest(spark, landing, root, files_per_trigger=files_per_trigger).awaitTermination()
    return daily_downloads(spark, root)


STREAM_DAILY_DOWNLOADS_SQL = """
WITH s AS (SELECT DISTINCT * FROM archive_stats WHERE doc_id IS NOT NULL AND last_access_date IS NOT NULL)
SELECT doc_id, last_access_date, CAST(coalesce(sum(daily_downloads), 0) AS BIGINT) AS downloads,
       count(DISTINCT stat_id) AS snapshots
FROM s GROUP BY doc_id, last_access_date
"""


def weekly_top_documents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with the most downloads in each ISO week, ranked 1..k."""
    week = F.date_trunc("week", "last_access_date").cast("date").alias("week")
    rows = accepted_rows(spark, root).select(week, "doc_id", "daily_downloads")
    totals = (deal_by_key(rows, "week", "doc_id").groupBy("week", "doc_id")
              .agg(F.sum("daily_downloads").cast("long").alias("downloads")))
    ranked = top_k_per_group(totals, ["week"], [F.col("downloads").desc_nulls_last(), F.col("doc_id").asc()], k,
                             spread="doc_id")
    return ranked.select("week", F.col("rank").cast("int").alias("rank"), "doc_id", "downloads")


def run_weekly_top_documents(spark: SparkSession, landing: str, root: str, k: int = 10,
                             files_per_trigger: int = 1) -> DataFrame:
    """Consume everything landed so far, then return the weekly leaders."""
    start_stats_ingest(spark, landing, root, files_per_trigger=files_per_trigger).awaitTermination()
    return weekly_top_documents(spark, root, k)


STREAM_WEEKLY_TOP_DOCUMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM archive_stats WHERE doc_id IS NOT NULL AND last_access_date IS NOT NULL),
w AS (SELECT CAST(date_trunc('week', last_access_date) AS DATE) AS week, doc_id,
             CAST(sum(daily_downloads) AS BIGINT) AS downloads
      FROM s GROUP BY 1, 2),
r AS (SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY downloads DESC NULLS LAST, doc_id ASC) AS INT)
             AS rank, doc_id, downloads FROM w)
SELECT week, rank, doc_id, downloads FROM r WHERE rank <= 10
"""
