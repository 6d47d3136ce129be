"""Delete later copies of line runs that repeat across or within documents.

The corpus is a sequence of line ids. Prefix doubling ranks the suffixes that begin at each
line: round 0 by their first line, round k + 1 by their first 2^(k+1) lines, from the pair of
ranks 2^k lines apart. Ranks follow the order of the suffix array. A suffix that no other
equals so far is settled and leaves, so later rounds only carry repeated text.

Suffixes that agree in their first m lines form an interval of the suffix array whose
longest common prefix is at least m. The two ranks that cover these m lines name that
interval. Every run of lines with at least ``min_words`` words is looked up this way, from
each first line and from each last line in its shortest form. These shortest runs together
cover each maximal repeated run exactly. All but the first copy, by document id and line, go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.functions.ids import assign_ids
from shelfspark.llm.rows import free_name, row_key
from shelfspark.session import ensure_checkpoint_dir

MIN_WORDS = 50


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, line, a, b, words): each document's lines with a 128-bit line id (a, b)."""
    parts = F.transform(F.split(F.col(text_col), "\n"), lambda t: F.struct(
        F.xxhash64(t).alias("a"), F.xxhash64(F.lit(1), t).alias("b"), F.regexp_count(t, F.lit(r"\S+")).alias("words")))
    whole = docs.where(F.col(text_col).isNotNull()).select(row_key(id_col, text_col).alias("doc"), parts.alias("parts"))
    return whole.groupBy("doc").agg(F.any_value("parts").alias("parts")).select(
        "doc", F.posexplode("parts").alias("line", "part")).select("doc", "line", "part.*")


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc, start, length): for each line, the shortest run of ``min_words`` words that starts
    there and the shortest that ends there."""
    doc = Window.partitionBy("doc")
    counted = lines.select("doc", "line", F.sum("words").over(doc.orderBy("line")).alias("after"), "words",
                           F.sum("words").over(doc).alias("total"))
    counted = counted.withColumn("before", F.col("after") - F.col("words"))
    last = F.max("line").over(doc.orderBy("before").rangeBetween(0, min_words - 1))
    first = F.max("line").over(doc.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words))
    ends = counted.select("doc", "line", F.when(F.col("total") - F.col("before") >= min_words, last).alias("last"),
                          F.when(F.col("after") >= min_words, F.coalesce(first + 1, F.lit(0))).alias("first"))
    runs = F.array(F.struct(F.col("line").alias("start"), (F.col("last") - F.col("line") + 1).alias("length")),
                   F.struct(F.col("first").alias("start"), (F.col("line") - F.col("first") + 1).alias("length")))
    return (ends.select("doc", F.explode(runs).alias("run")).select("doc", "run.start", "run.length")
            .where(F.col("start").isNotNull() & F.col("length").isNotNull()))


def _ranked(suffixes: DataFrame, names: list[str]) -> DataFrame:
    """Rank suffixes by the columns ``names``; those equal to no other are left out."""
    repeated = suffixes.groupBy(*names).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranks = assign_ids(repeated, names, 0, "position")
    return suffixes.join(ranks, names).select("doc", "line", F.col("position").alias("rank")).checkpoint()


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, start, length) of lines to cut: runs of at least ``min_words`` words that copy an
    earlier run, without what they share with it."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id_col, text_col).checkpoint()
    runs = _shortest_runs(lines, min_words).distinct()
    rank = _ranked(lines, ["a", "b"])
    # A run can only repeat if its first line does, which bounds the rounds by repeated text.
    runs = runs.join(rank.select("doc", F.col("line").alias("start")), ["doc", "start"], "left_semi").checkpoint()
    longest = runs.agg(F.max("length")).first()[0] or 0
    levels, width = [rank.withColumn("width", F.lit(1))], 1
    while 2 * width <= longest and not rank.isEmpty():
        ahead = rank.select("doc", (F.col("line") - width).alias("line"), F.col("rank").alias("next_rank"))
        rank = _ranked(rank.join(ahead, ["doc", "line"]), ["rank", "next_rank"])
        width *= 2
        levels.append(rank.withColumn("width", F.lit(width)))
    ranks = levels[0]
    for level in levels[1:]:
        ranks = ranks.unionByName(level)
    widths = F.array(*(F.lit(2**i) for i in range(len(levels))))
    widest = F.array_max(F.filter(widths, lambda w: w <= F.col("length")))
    # Runs longer than twice the last level hold a part that no other suffix repeats.
    spans = runs.where(F.col("length") < 2 ** len(levels)).withColumn("width", widest)
    head = ranks.select("doc", F.col("line").alias("start"), "width", F.col("rank").alias("head"))
    tail = ranks.select("doc", F.col("line").alias("tail_line"), "width", F.col("rank").alias("tail"))
    named = (spans.join(head, ["doc", "start", "width"])
             .withColumn("tail_line", F.col("start") + F.col("length") - F.col("width"))
             .join(tail, ["doc", "tail_line", "width"])
             .select("doc", "start", "length", "head", "tail")).checkpoint()
    interval = ["length", "head", "tail"]
    first = named.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
    # Cut off from its grouping, so that the join has shuffles of its own and splits common runs.
    first = first.where("n > 1").drop("n").checkpoint()
    copies = named.join(first, interval).where(F.struct("doc", "start") != F.col("first"))
    # Where a run overlaps its own first copy, that copy stays whole.
    after_first = F.greatest("start", F.when(F.col("doc") == F.col("first.doc"), F.col("first.start") + F.col("length")))
    return copies.select("doc", after_first.alias("start"), (F.col("start") + F.col("length") - after_first).alias("length"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the text.

    A run is deleted if it has at least ``min_words`` words and an earlier copy, by id and
    line; shorter repeated lines stay. Of a passage that repeats back to back, one copy stays. All input columns are kept, and ``removed_lines``
    lists the deleted line numbers from 0 (empty for untouched rows). Null texts stay null
    and empty texts stay empty. Rows that repeat both id and text are one document and are
    cut alike. Null ids sort first. A ``removed_lines`` column of the input is replaced.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    cuts = (runs.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("line"))
            .groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("removed_lines")))
    doc, parts = free_name(docs, "doc"), free_name(docs, "parts")
    rows = docs.withColumn(doc, row_key(id_col, text_col)).drop("removed_lines")
    joined = (rows.join(cuts.withColumnRenamed("doc", doc), doc, "left")
              .withColumn(parts, F.when(F.col("removed_lines").isNotNull(), F.split(F.col(text_col), "\n"))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("removed_lines"))
    text = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    return (joined.withColumn(text_col, F.when(F.col("removed_lines").isNull(), F.col(text_col)).otherwise(text))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
            .drop(doc, parts))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated passages, and the lines cut."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "removed_lines")
