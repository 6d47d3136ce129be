"""Find benchmark passages in documents by winnowed fingerprints.

Words are hashed in k-grams, and of every window of neighbouring k-grams the smallest hash is
kept with its position. Two texts that share a passage of k + window - 1 words keep the same
hash inside it, so a join on kept hashes misses no shared passage of that length. Each match
is then extended over the words around it: a hit is a passage equal word by word.

Items shorter than the passage length have to occur whole. They get k-grams of their own
length and windows of one, the same guarantee for shorter spans. One pass over the documents
makes the fingerprints for all lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.rows import free_name, row_key
from shelfspark.session import ensure_checkpoint_dir

PASSAGE_WORDS = 10
GRAM_WORDS = 4
# Everything in ASCII but digits and letters separates words; beyond ASCII all is text.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A hash and its word position share one long, so that the smallest hash brings its place.
POSITION_BITS = 28
BROADCAST_BYTES = 32 << 20


def words(text: Column | str) -> Column:
    """Words of a text in their own case; an empty array for a null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.array_remove(F.split(t, SEPARATORS), ""), F.array().cast("array<string>"))


def _shape(span: int) -> tuple[int, int]:
    """Words in a k-gram, and k-grams in a window, for shared passages of ``span`` words."""
    return (GRAM_WORDS, span - GRAM_WORDS + 1) if span == PASSAGE_WORDS else (span, 1)


def _prints(texts: DataFrame, spans: Sequence[int], *keep: str) -> DataFrame:
    """One row for each window of ``texts`` (column ``words``) and passage length in ``spans``.

    ``print`` identifies the words of the window's kept k-gram and the passage length, ``at``
    is the k-gram's position, and ``again`` marks what the window before has kept already.
    ``start`` counts the windows; each text also has rows with start -1 and no print, however
    short it is.
    """
    # Full lower-casing folds more than A-Z, so it loses no match; words are compared later.
    hashed = texts.select(*keep, "words", F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("codes"))
    each, windows = len(spans), F.greatest(F.size("codes") - min(spans) + 1, F.lit(0))
    rows = hashed.select(*keep, "words", "codes", F.explode(F.sequence(F.lit(-each), windows * each - 1)).alias("row"))
    spread = rows.select(*keep, "words", "codes", F.floor(F.col("row") / each).cast("int").alias("start"), F.pmod("row", F.lit(each)).alias("which"))

    def kept(span: int, back: int = 0) -> Column:
        gram, window = _shape(span)

        def packed(i: Column) -> Column:
            h = F.xxhash64(*(F.get("codes", i + j) for j in range(gram)))
            return F.shiftleft(F.shiftrightunsigned(h, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(F.greatest(i, F.lit(0)).cast("long"))

        options = [packed(F.col("start") - back + j) for j in range(window)]
        least = F.least(*options) if window > 1 else options[0]
        return F.when((F.col("start") >= back) & (F.col("start") <= F.size("codes") - span), least)

    def of_length(column: Callable[[int], Column]) -> Column:
        return reduce(lambda rest, i: F.when(F.col("which") == i, column(spans[i])).otherwise(rest), range(each - 1), column(spans[-1]))

    found = spread.select(*keep, "words", "start", of_length(kept).alias("least"), of_length(F.lit).alias("length"),
                          of_length(lambda span: kept(span, back=1)).alias("before"))
    return found.select(*keep, "words", "start", F.col("least").eqNullSafe(F.col("before")).alias("again"), (F.shiftright("least", POSITION_BITS) * (PASSAGE_WORDS + 1) + F.col("length")).alias("print"),
                        F.col("least").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("at"))


def _reach() -> tuple[Column, Column]:
    """Passage length of column ``print``, and how many words before its k-gram a passage can start."""
    span = F.pmod("print", F.lit(PASSAGE_WORDS + 1)).cast("int")
    return span, F.when(span == PASSAGE_WORDS, _shape(PASSAGE_WORDS)[1] - 1).otherwise(0)


def _near() -> Column:
    """The words that a passage holding the k-gram at ``at`` can cover."""
    span, before = _reach()
    first = F.greatest(F.col("at") - before, F.lit(0))
    return F.slice("words", first + 1, F.col("at") + span - first)


def _hits(docs: DataFrame, items: DataFrame, spans: Sequence[int]) -> DataFrame:
    """One row per document and matching k-gram, and more for each document. The item is
    null in rows without a shared passage.

    ``docs`` holds doc, n_words and words, ``items`` item, span and words; ``spans`` lists the
    passage lengths of all items. ``hit_words`` lists the positions of shared words in the
    document.
    """
    known = _prints(items, spans, "item", "span").where(_reach()[0] == F.col("span")).select(
        "item", "print", F.col("at").alias("item_at"), _near().alias("item_near")).distinct().checkpoint()
    size = known.agg(F.sum(64 + F.octet_length(F.array_join("item_near", "")) + 24 * F.size("item_near"))).first()[0] or 0
    prints = _prints(docs, spans, "doc", "n_words")
    if size <= BROADCAST_BYTES:
        known = F.broadcast(known)
    else:
        # Only prints are shuffled to find the matches; these then fetch their words.
        shared = prints.where(~F.col("again")).select("doc", "print", "at").join(known.select("print").distinct(), "print", "left_semi")
        shared = shared.groupBy("doc").agg(F.collect_set(F.struct("print", "at")).alias("shared"))
        prints = docs.join(shared, "doc", "left").select("doc", "n_words", "words", F.explode_outer("shared").alias("entry")).select(
            "doc", "n_words", "words", F.lit(-1).alias("start"), "entry.print", "entry.at")
    found = (prints.select("doc", "n_words", "start", "print", "at", _near().alias("near")).join(known, "print", "left")
             .where(F.col("item").isNotNull() | (F.col("start") < 0)))

    # Compare every alignment of a passage that holds the k-gram, word by word.
    lowered = [F.transform(c, lambda w: F.translate(w, ascii_uppercase, ascii_lowercase)) for c in ("near", "item_near")]
    found = found.select("doc", "n_words", "item", "print", "at", "item_at", lowered[0].alias("near"), lowered[1].alias("item_near"))
    span, before = _reach()
    back, item_back = (F.least(F.col(c), before) for c in ("at", "item_at"))

    def same(i: Column) -> Column:
        ours, theirs = F.slice("near", back - i + 1, span), F.slice("item_near", item_back - i + 1, span)
        return (F.size(ours) == span) & (ours == theirs)

    offsets = F.filter(F.sequence(F.lit(0), F.least(back, item_back)), same)
    passages = F.transform(offsets, lambda i: F.sequence(F.col("at") - i, F.col("at") - i + span - 1))
    hit = F.when(F.col("item").isNotNull(), F.array_distinct(F.flatten(passages)))
    # Not a filter: Spark would move it into the one above and compare words for every row.
    return found.select("doc", "n_words", "item", hit.alias("hit_words")).select(
        "doc", "n_words", F.when(F.size("hit_words") > 0, F.col("item")).alias("item"), "hit_words")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``PASSAGE_WORDS`` consecutive words of an item, or the whole of a shorter
    item. One row per distinct (id, text) of ``docs``: ``doc`` (its key), ``n_words``,
    ``hit_words`` (sorted positions from 0) and ``items`` (sorted ids of items with an
    occurring passage). Null and empty texts have no words and no hits, and an item without
    words matches nothing. Items that share an id count as one; those without an id mark
    words but are not listed. An empty benchmark gives rows without hits.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tests = items.select(F.struct(F.col(item_id_col).alias("id")).alias("item"), words(F.col(item_text_col)).alias("words"))
    tests = tests.where(F.size("words") > 0).checkpoint()
    texts = docs.select(row_key(id_col, text_col).alias("doc"), words(F.col(text_col)).alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    tests = tests.withColumn("span", F.least(F.size("words"), F.lit(PASSAGE_WORDS)))
    spans = sorted({PASSAGE_WORDS} | {r[0] for r in tests.select("span").distinct().collect()})
    hits = _hits(texts, tests, spans)
    return hits.groupBy("doc").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_compact(F.collect_set("item.id"))).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark ``items``."""
    overlap = benchmark_overlap(docs, items, id_col, text_col)
    doc = free_name(docs, "doc")
    leaked = overlap.where(F.size("hit_words") > 0).select(F.col("doc").alias(doc))
    return docs.withColumn(doc, row_key(id_col, text_col)).join(leaked, doc, "left_anti").drop(doc)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: word counts, and the items found as a digest.
    Rows that repeat a document each get their row."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    report = found.select(
        "doc", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
    rows = docs.select(row_key("doc_id", "text").alias("doc")).join(report, "doc")
    return rows.select(F.col("doc.id").alias("doc_id"), *report.columns[1:])
