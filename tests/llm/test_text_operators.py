"""Corpus operators on small made-up texts, compared with brute-force versions."""

import random
import re

import numpy as np
import pytest

from shelfspark.llm import decontamination, line_dedup, simhash

DOC = "doc_id long, text string, print string, line int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOC)


def _passages(seed=1):
    """Made-up lines of made-up words, recombined so that runs repeat within and across texts."""
    rng = random.Random(seed)
    lines = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 8, 20, 60]))) for _ in range(25)] + ["", "A b"]
    texts = []
    for i in range(40):
        start = rng.randrange(20)
        texts.append((i, "\n".join(rng.choices(lines, k=3) + lines[start:start + 5] + rng.choices(lines, k=2))))
    return texts + [(50, None), (51, ""), (52, "\n\n"), (None, texts[0][1]), (53, texts[1][1]), (53, texts[1][1])]


def _cut_by_hand(texts, least):
    seen, cut = {}, {}
    for key in sorted({(i is not None, i or 0, t) for i, t in texts if t is not None}):
        lines, gone = key[2].split("\n"), set()
        for s in range(len(lines)):
            for e in range(s, len(lines)):
                run = tuple(lines[s:e + 1])
                if sum(len(x.split()) for x in run) >= least:
                    doc, end = seen.setdefault(run, (key, e + 1))
                    if (doc, end) != (key, e + 1):
                        gone.update(range(max(s, end) if doc == key else s, e + 1))
        cut[key] = sorted(gone)
    return cut


def test_repeated_lines_match_brute_force(spark):
    texts = _passages()
    expected = _cut_by_hand(texts, 50)
    rows = line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()
    assert len(rows) == len(texts) and any(expected.values())
    by_id = {k[:2]: (k[2].split("\n"), v) for k, v in expected.items()}
    for r in rows:
        assert r["print"] == "x" and r["line"] == 1
        if (r.doc_id is not None, r.doc_id or 0) not in by_id:
            assert r.text is None and r.removed_lines == []
            continue
        lines, gone = by_id[(r.doc_id is not None, r.doc_id or 0)]
        assert r.removed_lines == gone
        assert r.text == "\n".join(x for i, x in enumerate(lines) if i not in gone)


def test_one_copy_of_a_passage_that_repeats_at_once_stays(spark):
    line = " ".join(f"w{i}" for i in range(25))
    texts = [(1, "\n".join([line] * 4)), (2, "\n".join([line] * 3))]
    rows = line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()
    assert {r.doc_id: r.removed_lines for r in rows} == {1: [2, 3], 2: [0, 1, 2]}


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = [[f"v{rng.randrange(3000)}" for _ in range(300)] for _ in range(12)]
    texts = [(100 + i, " ".join(w)) for i, w in enumerate(base)]
    for i in range(60):
        words = list(base[i % 4])
        words[rng.randrange(300)] = f"new{i}"
        texts.append((i, " ".join(words)))
    texts += [(900, None), (901, ""), (902, " \t"), (903, "one"), (904, "ONE"), (905, "É one"), (905, "É one")]
    rows = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    prints = np.array([simhash.simhash(t) for _, t in texts]).view("u8")
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if np.bitwise_count(prints[i] ^ prints[j]) <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g) for g in group}
    assert sorted((r.doc_id, r.component_id) for r in rows) == sorted((texts[i][0], least[group[i]]) for i in range(len(texts)))
    kept = simhash.drop_near_duplicates(_docs(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(least.values()))


def test_near_duplicates_keep_unrelated_texts_without_own_ids(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(f"v{rng.randrange(3000)}" for _ in range(60)) for _ in range(5))
    texts = [(None, a), (None, b), (None, b), (None, c), (3, c), (7, c), (7, d), (8, e), (8, e)]
    kept = simhash.drop_near_duplicates(_docs(spark, texts))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (None, b), (3, c), (7, d), (8, e)}
    assert kept.count() == 5 and kept.columns == ["doc_id", "text", "print", "line"]


def test_simhash_bits_by_majority():
    import xxhash
    grams = [b"a b c", b"b c a", b"c a b", b"a b c"]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.simhash("A b\nc a\tB  c") % 2**64 == expected
    assert simhash.simhash(None) == 0


def _overlap_by_hand(docs, items):
    def words(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    passages = {}
    for i, text in items:
        w = words(text)
        n = min(10, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            passages.setdefault(tuple(w[s:s + n]), set()).add(i)
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for p, ids in passages.items():
            for s in range(len(w) - len(p) + 1):
                if tuple(w[s:s + len(p)]) == p:
                    hit.update(range(s, s + len(p)))
                    found |= ids
        out[i] = (len(w), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize("broadcast", [True, False])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    rng = random.Random(4)
    vocabulary = ["The", "the", "and", "É", "é", "x1", "ΑΣ", "b"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([10, 14, 30])))) for i in range(8)]
    items += [(20, "rare two"), (21, ""), (22, None), (23, "Solo"), (3, "another of three ends here now"), (24, items[0][1])]
    docs = []
    for i in range(30):
        words = rng.choices(vocabulary, k=25)
        part = rng.choice(items)[1] or ""
        docs.append((i, " ".join(words) + ", " + part.upper().replace("É", "É")[:rng.randrange(90)] + "; " + " ".join(words[:3])))
    docs += [(40, None), (41, ""), (42, "Rare, TWO"), (43, "solo"), (44, items[1][1]), (44, items[1][1])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_overlap(_docs(spark, docs), tests).collect()
    assert {r.doc.id: (r.n_words, r.hit_words, r["items"]) for r in rows} == _overlap_by_hand(docs, items)
    assert len(rows) == len({i for i, _ in docs})


def test_items_of_many_lengths_take_one_pass_over_the_documents(spark, tmp_path):
    _docs(spark, [(1, "a b c d")]).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(n, " ".join("abcdefghijklmnop"[:n])) for n in range(1, 13)], "item_id long, text string")
    found = decontamination.benchmark_overlap(spark.read.parquet(f"{tmp_path}/documents.parquet"), items)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert found.first()["items"] == [1, 2, 3, 4]


def test_leaked_documents_go_and_clean_ones_stay(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = _docs(spark, [(1, "so " + passage.upper()), (2, passage[:20]), (3, None), (4, "clean")])
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4] and kept.columns == docs.columns


def test_repeated_documents_each_get_their_row(spark, tmp_path):
    texts = [(1, "rare two"), (1, "rare two"), (None, "clean"), (None, "clean"), (2, None)]
    _docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "rare two")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = decontamination.contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.contaminated) for r in rows) == [(0, False), (0, False), (1, True), (1, True), (2, False)]


def test_empty_tables(spark):
    none = _docs(spark, [(1, "x")]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.benchmark_overlap(none, items).count() == 0
    clean = decontamination.benchmark_overlap(_docs(spark, [(1, "a b")]), items).first()
    assert clean.n_words == 2 and clean.hit_words == [] and clean["items"] == []
