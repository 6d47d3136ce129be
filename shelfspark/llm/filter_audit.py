"""How document filters interact: what each removes, and what others would have removed anyway.

Texts are measured in one pass over their UTF-8 bytes by a finite-state transducer. Its table
gives, for each state (between words, in a word) and byte, what happens there: a word begins
or ends, a capital, a symbol, a new code point. The next state depends on the byte alone, so
the pass runs over all texts of a batch at once. The word spans it finds are put into a hash
table, which compares the bytes of words with equal hashes, and so counts distinct words.

Which filters a document fails is one small number. Documents are counted by it, and every
order of the filters is worked out from these counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import ensure_checkpoint_dir

BEGIN, END, CAPITAL, SYMBOL, POINT = 1, 2, 4, 8, 16
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
# Bytes that are measured at once, if a single text is not longer.
CHUNK_BYTES = 1 << 22
MEASURES = "words long, distinct_words long, capitals long, symbols long, code_points long"


def _table() -> tuple[np.ndarray, np.ndarray]:
    """Next state by byte, and events by state and byte."""
    byte = np.arange(256)
    in_word = ~np.isin(byte, list(WHITE_SPACE))
    always = (CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) + SYMBOL * np.isin(byte, list(SYMBOLS))
              + POINT * (byte & 0xC0 != 0x80))
    return in_word.astype(np.uint8), np.stack([always + BEGIN * in_word, always + END * ~in_word]).astype(np.uint8)


NEXT_STATE, EVENTS = _table()


def _measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The measures of the texts between neighbouring ``bounds`` of ``data``, a row for each."""
    starts, ends = bounds[:-1], bounds[1:]
    state = np.zeros(len(data) + 1, dtype=np.uint8)
    state[1:] = NEXT_STATE[data]
    open_end = ends[(ends > starts) & (state[ends] == 1)]
    state[starts] = 0
    events = EVENTS[state[:-1], data]
    # A text that ends in a word closes it there.
    first, last = np.flatnonzero(events & BEGIN), np.sort(np.concatenate([np.flatnonzero(events & END), open_end]))
    word = np.searchsorted(first, bounds)

    def count(event: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(events & event), bounds))

    raw, first, last = data.tobytes(), first.tolist(), last.tolist()
    distinct = [len({raw[a:b] for a, b in zip(first[i:j], last[i:j])}) for i, j in zip(word[:-1].tolist(), word[1:].tolist())]
    return np.stack([np.diff(word), np.array(distinct, dtype=np.int64), count(CAPITAL), count(SYMBOL), count(POINT)], axis=1)


def _measured(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    parts, at = [np.zeros((0, 5), dtype=np.int64)], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        parts.append(_measure(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]))
        at = to
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts).T.copy()], names=names)


def measures(text: Column | str) -> Column:
    """Struct of a text's words, distinct words, capitals A-Z, symbols and code points.

    Words are runs of anything but ASCII white space, and differ by case. A null text is empty.
    """
    return F.arrow_udf(_measured, MEASURES)(text)


def audit_filters(docs: DataFrame, filters: Mapping[str, Column], part: Column, losses: Mapping[str, Column]) -> DataFrame:
    """Effect of every filter at every place in every order of ``filters``, for each value of ``part``.

    ``filters`` maps one-letter names to conditions under which a document goes, ``losses``
    maps column names to conditions on documents whose removal is counted apart. A null
    condition does not hold. Columns: ``part`` (empty for null), ``filter_order``, ``step``
    from 1, and numbers of documents for the filter at that step: ``kept`` after it,
    ``removed`` by it, ``redundant`` (it would remove them, but they are gone),
    ``unique_fails`` (no other filter removes them), one column for each loss, and
    ``shapley``, what the filter removes summed over all orders. Each ``part`` has a row for
    every order and step. An empty table gives an empty result.
    """
    fails = sum((F.when(bad, 1 << i).otherwise(0) for i, bad in enumerate(filters.values())), F.lit(0))
    counted = [F.count(F.lit(1)).alias("n")] + [F.count_if(lost).alias(name) for name, lost in losses.items()]
    by_fails = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails")).agg(*counted)
    bit = {name: 1 << i for i, name in enumerate(filters)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name], "before": sum(bit[b] for b in order[:i])}
             for order in permutations(filters) for i, name in enumerate(order)]
    # One literal value: as columns, hundreds of steps would take longer to plan than to run.
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    spread = by_fails.withColumn("at", F.explode(steps)).select("*", "at.*")
    failed, gone = (F.col("fails").bitwiseAND(F.col(c)) != 0 for c in ("own", "before"))

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.col("n") * (F.lit(factorial(len(filters))) / F.bit_count("fails")).cast("long")
    return spread.groupBy("part", "filter_order", "step").agg(
        total(~failed & ~gone).alias("kept"), total(failed & ~gone).alias("removed"), total(failed & gone).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"), *(total(failed & ~gone, name).alias(name) for name in losses),
        F.sum(F.when(failed, share).otherwise(0)).alias("shapley"))


def with_first_copy(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``digest`` of each row's text and ``first_id``, the smallest id that has this text, added."""
    marked = docs.withColumn("digest", F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))).drop(text_col).checkpoint()
    # Cut off from its grouping, so that the join has shuffles of its own and splits common texts.
    firsts = marked.groupBy("digest").agg(F.min(id_col).alias("first_id")).checkpoint()
    return marked.join(firsts, "digest")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of five filters over all documents, by language, with good and toxic documents lost.

    A: fewer than 100 words. B: under 80% distinct words. C: over 10% capitals. D: any symbol
    of ``SYMBOLS``. E: a document with a smaller id has the same text. A label holds for a
    document if any of its rows in ``labels`` says so.
    """
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text", measures("text").alias("m"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = with_first_copy(docs, "doc_id", "text").join(labels, "doc_id", "left")
    filters = {
        "A": F.col("m.words") < 100,
        "B": 100 * F.col("m.distinct_words") < 80 * F.col("m.words"),
        "C": 100 * F.col("m.capitals") > 10 * F.col("m.code_points"),
        "D": F.col("m.symbols") > 0,
        "E": F.col("first_id") < F.col("doc_id"),
    }
    return audit_filters(rows, filters, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
