"""Identity of document rows, free column names and bounded samples, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """Key of a document row: its id and a hash of its text.

    It is never null and sorts by id. Rows that repeat both id and text share it, so every
    decision taken for one of them holds for all.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def free_name(rows: DataFrame, name: str) -> str:
    """``name`` for a column to add to ``rows``, with underscores before it while it is taken."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = "_" + name
    return name


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those whose hashed key is lowest."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
