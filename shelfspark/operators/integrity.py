"""Integrity rules of the catalog as DataFrame jobs that return violations.

Parquet tables carry no constraints, so each rule is a query: NOT NULL columns,
value domains (NULL satisfies a domain), unique keys (rows with a NULL key never
collide) and foreign keys (a NULL reference passes). ``violation_counts`` counts what
breaks all of these rules in one scan of each table. ``quarantine`` splits incoming rows
into those that pass every rule and those that fail, with all failed rule names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.relational import deal_by_key


def not_null_violations(df: DataFrame, table: str, row_ids: Mapping[str, Column]) -> DataFrame:
    """(table_name, row_id, column_name) for each row with a NULL in a required column.

    ``row_ids`` maps each required column to the id reported for its violations. All
    columns are checked in one pass over the table: each row yields the list of its
    violations, which is then flattened.
    """
    hits = F.array(*[
        F.when(F.col(c).isNull(), F.struct(rid.cast("long").alias("row_id"), F.lit(c).alias("column_name")))
        for c, rid in row_ids.items()])
    return (df.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select(F.lit(table).alias("table_name"), "h.row_id", "h.column_name").distinct())


def domain_violations(df: DataFrame, table: str, rules: Mapping[str, Column], row_id: str) -> DataFrame:
    """(table_name, row_id, column_name, value) for each value that breaks its column's rule.

    A rule is a boolean column that must hold; a NULL outcome (a NULL value) passes.
    All rules of a table are checked in one pass.
    """
    hits = F.array(*[
        F.when(~F.coalesce(rule, F.lit(True)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")))
        for c, rule in rules.items()])
    return (df.select(F.col(row_id).cast("long").alias("row_id"),
                      F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select(F.lit(table).alias("table_name"), "row_id", "h.column_name", "h.value").distinct())


def unique_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """(table_name, key_columns, key_value, occurrences) for key values held by several rows."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    value = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return (deal_by_key(nonnull.select(*keys), *keys, rows=df.count()).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                    value.alias("key_value"), "occurrences"))


def foreign_key_violations(child: DataFrame, child_table: str, child_col: str,
                           parent: DataFrame, parent_col: str) -> DataFrame:
    """(child_table, child_column, missing_id, rows): references that name no parent row.

    Child rows are counted per referenced id before the anti join, so a hot id costs
    one row in the join, not one per referencing row.
    """
    refs = (child.where(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("missing_id"))
    return (refs.join(parents, "missing_id", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                    F.col("missing_id").cast("long").alias("missing_id"), "rows"))


def _key_entry(df: DataFrame, keys: Sequence[str | Column], group: int, holds: int, refs: int) -> Column:
    """An entry of ``violation_counts``: a key in its group, held by a row or referred to by it."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    is_text = [df.select(c).schema[0].dataType.typeName() == "string" for c in cols]
    numbers, texts = ([c for c, t in zip(cols, is_text) if t == want] for want in (False, True))
    if len(numbers) > 2 or len(texts) > 1:
        raise ValueError(f"a key can have two numbers and one text, not {keys}")
    first, second = (numbers + [F.lit(None)] * 2)[:2]
    return F.struct(
        F.lit(group).alias("group"), first.cast("long").alias("first"), second.cast("long").alias("second"),
        (texts or [F.lit(None)])[0].cast("string").alias("text"), F.lit(holds).alias("holds"), F.lit(refs).alias("refs"))


def violation_counts(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Mapping[str, Column]],
    domains: Mapping[str, tuple[str, Mapping[str, Column]]],
    unique_keys: Sequence[tuple[str, Sequence[str]]],
    foreign_keys: Sequence[tuple[str, str, str, str]],
) -> DataFrame:
    """(table_name, check, column_name, violations) of every rule that is broken.

    Counts the rows that ``not_null_violations``, ``domain_violations``,
    ``unique_violations`` and ``foreign_key_violations`` return, but scans each table once
    and groups once. Every row gives an entry for each key it holds or refers to. Where a
    key is held twice, it is not unique; where it is referred to and never held, the
    reference is an orphan. A row that breaks a rule of its own refers to a key that nothing
    holds. Most keys have few entries, so these are dealt by key without combining them first.

    ``required`` maps tables to the arguments of ``not_null_violations``, ``domains`` to an
    id column and rules. Each foreign key (child table, column, parent table, column) must
    refer to one of ``unique_keys``.
    """
    entries: dict[str, list[Column]] = {t: [] for t in tables}
    # Rules by group of keys: first the one broken by a key held twice, then one for each kind of reference.
    rules: list[list[tuple[str, str, str] | None]] = []
    group_of = {}
    for table, keys in unique_keys:
        group_of[table, *keys] = len(rules)
        present = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        entries[table].append(F.when(present, _key_entry(tables[table], keys, len(rules), 1, 0)))
        rules.append([(table, "unique", ",".join(keys))])
    for table, column, parent, parent_column in foreign_keys:
        group = group_of[parent, parent_column]
        entry = _key_entry(tables[table], [column], group, 0, 1 << len(rules[group]))
        entries[table].append(F.when(F.col(column).isNotNull(), entry))
        rules[group].append((table, "foreign_key", column))
    own = [(t, "not_null", c, F.col(c).isNull(), [row_id]) for t, ids in required.items() for c, row_id in ids.items()]
    own += [(t, "domain", c, ~rule, [row_id, F.col(c).cast("int")]) for t, (row_id, by_column) in domains.items() for c, rule in by_column.items()]
    for table, check, column, broken, found in own:
        entries[table].append(F.when(broken, _key_entry(tables[table], found, len(rules), 0, 2)))
        rules.append([None, (table, check, column)])

    given = [tables[t].select(F.inline(F.filter(F.array(*e), lambda x: x.isNotNull()))) for t, e in entries.items() if e]
    key = ["group", "first", "second", "text"]
    held = [t for t, *_ in (*unique_keys, *foreign_keys)]
    size = sum(tables[t].count() * held.count(t) for t in set(held))
    keys = deal_by_key(reduce(DataFrame.unionAll, given), *key, rows=size).groupBy(*key).agg(
        F.sum("holds").alias("holds"), F.bit_or("refs").alias("refs"))
    most = max(map(len, rules))
    orphans = F.filter(F.array(*map(F.lit, range(1, most))), lambda i: F.getbit("refs", i) == 1)
    broken = F.when(F.col("holds") > 1, F.array(F.lit(0))).when(F.col("holds") == 0, orphans)
    counts = keys.select("group", F.explode(broken).alias("rule")).groupBy("group", "rule").agg(F.count(F.lit(1)).alias("violations"))
    names = counts.sparkSession.createDataFrame(
        [(g, i, *rule) for g, of_group in enumerate(rules) for i, rule in enumerate(of_group) if rule],
        "group int, rule int, table_name string, check string, column_name string")
    return counts.join(F.broadcast(names), ["group", "rule"]).select("table_name", "check", "column_name", "violations")


def quarantine(df: DataFrame, rules: Mapping[str, Column], reasons_col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing, failing); failing rows carry the sorted names of failed rules.

    A rule column is true when the row is bad; NULL counts as not bad.
    """
    failed = F.array_sort(F.filter(
        F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in rules.items()]),
        lambda x: x.isNotNull()))
    tagged = df.withColumn(reasons_col, failed)
    good = tagged.where(F.size(reasons_col) == 0).drop(reasons_col)
    bad = tagged.where(F.size(reasons_col) > 0)
    return good, bad
