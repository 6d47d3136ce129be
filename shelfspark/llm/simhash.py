"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint keeps, for each of 64 bits, whether most word shingles of a text have it set
in their hash, so texts that share most shingles get fingerprints that differ in few bits.

Distinct fingerprints are gathered into tiles that share the population counts of their
four 16-bit quarters. Two fingerprints differ in at least as many bits as these counts
differ in total, so only tiles whose counts lie within the radius are compared, and those
exactly: exclusive-or and bit counts over whole tiles. A tile pair returns a spanning forest
of the links it finds, which keeps every connection without listing all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.rows import free_name, row_key
from shelfspark.operators.graph import connected_components
from shelfspark.session import ensure_checkpoint_dir

HASH_SEED = 42
QUARTERS = 4
TILE_ROWS = 1024
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a text, as a signed integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Repeated
    shingles count each time. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(g), HASH_SEED) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column form of :func:`simhash`."""
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


def _tiles(prints: DataFrame) -> DataFrame:
    """(cell, part, prints): distinct fingerprints in arrays of about TILE_ROWS.

    A cell is one combination of quarter counts, so there are at most 17^4 cells and their
    sizes can be broadcast.
    """
    quarter = 64 // QUARTERS
    mask = F.lit((1 << quarter) - 1)
    counts = [F.bit_count(F.shiftrightunsigned("print", quarter * i).bitwiseAND(mask)) for i in range(QUARTERS)]
    cell = sum((c * 32**i for i, c in enumerate(counts)), F.lit(0)).cast("int")
    celled = prints.select("print", cell.alias("cell"))
    parts = celled.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return (celled.join(F.broadcast(parts), "cell")
            .groupBy("cell", F.pmod(F.xxhash64("print"), "parts").cast("int").alias("part"))
            .agg(F.collect_list("print").alias("prints")))


def _steps(radius: int) -> list[int]:
    """Differences between the cells of tiles to compare, each unordered pair once."""
    reach = range(-radius, radius + 1)
    steps = [s for s in product(reach, repeat=QUARTERS) if sum(map(abs, s)) <= radius and s[::-1] >= (0,) * QUARTERS]
    return [sum(d * 32**i for i, d in enumerate(s)) for s in steps]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For links (i, j) between n nodes, the smallest node each node is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        step = root.copy()
        np.minimum.at(step, root[i], low)
        np.minimum.at(step, root[j], low)
        step = step[step]
        if np.array_equal(step, root):
            return root
        root = step


def _links(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            a, b = (c.values.to_numpy(zero_copy_only=False).view("u8") for c in (left, right))
            at, to = left.offsets.to_numpy(), right.offsets.to_numpy()
            ends: list[np.ndarray] = []
            for k in range(batch.num_rows):
                x, y = a[at[k]:at[k + 1]], b[to[k]:to[k + 1]]
                i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
                if not len(i) or (len(i) == len(x) == len(y) and np.array_equal(x[i], y[j])):
                    continue
                nodes, at_node = np.unique(np.concatenate([x[i], y[j]]), return_inverse=True)
                root = _forest(at_node[:len(i)], at_node[len(i):], len(nodes))
                child = np.nonzero(root != np.arange(len(nodes)))[0]
                ends.append(np.stack([nodes[child], nodes[root[child]]]).view("i8"))
            if ends:
                both = np.concatenate(ends, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    return compare


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of column ``print`` exactly as all
    pairs within ``radius`` bits do."""
    tiles = _tiles(prints).checkpoint()
    near = tiles.select(F.explode(F.array(*map(F.lit, _steps(radius)))).alias("step"), "cell", "part", "prints")
    near = near.select((F.col("cell") + F.col("step")).alias("cell"), F.col("step"), F.col("part").alias("near_part"),
                       F.col("prints").alias("right"))
    pairs = (tiles.withColumnRenamed("prints", "left").join(near, "cell")
             .where((F.col("step") != 0) | (F.col("part") <= F.col("near_part")))
             .select("left", "right"))
    return pairs.mapInArrow(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``print`` (signed 64-bit) and ``component_id``, the
    smallest id of the documents connected through fingerprints within ``radius`` bits.

    A null text counts as empty, and texts without words share fingerprint zero. Rows that
    repeat an id each get their row. Null ids are skipped when the smallest id is taken.
    Other columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("print"))
    marked = marked.checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(fingerprint_links(prints, radius)).select(F.col("v").alias("print"), "label")
    joined = prints.join(labels, "print", "left").select("print", F.coalesce("label", "print").alias("label"), "first_id")
    least = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return marked.join(joined.join(least, "label").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest known id.

    Groups depend on texts alone, so unrelated texts stay even if they share an id or have none.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).isNull().alias("no_id"), row_key(id_col, text_col).alias("row")))
    groups = near_duplicates(keyed, key, text_col, shingle_words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprint in hex and the group's smallest id."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
