"""Text measures against regular expressions, and the audit against filters applied one by one."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from shelfspark.llm import filter_audit


def _measures(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(re.findall("[#$%&*|]", text or "")), len(text or ""))


def test_measures_equal_regular_expressions(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", " a", "a ", "É x Ab ab", "\x1c\x85 ", "𝒳 é#$", "x" * 70_000, "Ab cd " * 900_000]
    texts += ["".join(rng.choices("aAB b\t\n\x0b\x0c\r#|é漢𝒳 \x1f", k=rng.randrange(60))) for _ in range(2000)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: tuple(r.m) for r in frame.select("id", filter_audit.measures("text").alias("m")).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "de", "", None]), rng.randrange(8), rng.choice([True, False, None])) for _ in range(400)] + [("xx", 0, None)]
    frame = spark.createDataFrame(rows, "lang string, bits int, good boolean")
    filters = {n: F.col("bits").bitwiseAND(1 << i) != 0 for i, n in enumerate("PQR")}
    want = set()
    for part in {lang or "" for lang, _, _ in rows}:
        docs = [({n for i, n in enumerate("PQR") if bits >> i & 1}, good) for lang, bits, good in rows if (lang or "") == part]
        removed_in, steps = dict.fromkeys("PQR", 0), []
        for order in permutations("PQR"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removed_in[name] += len(gone)
                fails = [d for d in docs if name in d[0]]
                steps.append((name, ("".join(order), step, len(left), len(gone), len(fails) - len(gone),
                                     sum(d[0] == {name} for d in fails), sum(d[1] is True for d in gone))))
        want |= {(part, *row, removed_in[name]) for name, row in steps}
    got = filter_audit.audit_filters(frame, filters, F.col("lang"), {"good_lost": F.col("good")})
    assert {tuple(r) for r in got.collect()} == want
    assert filter_audit.audit_filters(frame.limit(0), filters, F.col("lang"), {}).count() == 0


def test_first_copy_is_the_smallest_id(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (None, "b"), (5, None), (4, ""), (1, "a")]
    got = filter_audit.with_first_copy(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert sorted((r.id or 0, r.first_id) for r in got) == [(0, 2), (1, 1), (1, 1), (2, 2), (3, 1), (4, 4), (5, 4)]
