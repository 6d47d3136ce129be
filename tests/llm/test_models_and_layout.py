"""Models by held-out accuracy; packing, sharding, search and url rules by exact checks."""

import os
import random
from collections import defaultdict

import numpy as np

from shelfspark.llm import packing, quality, secret_scan, sharding, top_k, toxicity, url_filter


def _tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ordinal_model_orders_three_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(900, 6))
    latent = x @ np.array([2.0, -1, 0, 0, 0.5, 0]) + rng.logistic(size=900) * 0.3
    grades = np.digitize(latent, [-1.0, 1.5]).astype(float)
    model = quality.fit_ordinal(x[:600], grades[:600], penalty=1e-3)
    tails = model.tails(x[600:])
    assert np.all(np.diff(model.thresholds) > 0) and np.all(tails[:, 0] >= tails[:, 1])
    assert (np.abs(np.round(model.expected(tails)) - grades[600:]) == 0).mean() > 0.85
    assert quality.fit_ordinal(x[:0], grades[:0]).expected(np.zeros((2, 0))).tolist() == [0.0, 0.0]


def test_quality_keeps_prose_and_odd_rows(spark):
    # Made-up prose and made-up junk.
    rng = random.Random(1)
    words = "the river runs past an old mill where people meet to trade bread and stories".split()
    texts = [(i, " ".join(rng.choices(words, k=40)) if i % 3 else " ".join(w.upper() + "!!" for w in rng.choices(words, k=40))) for i in range(240)]
    docs = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.select_by_quality(docs, ratings).collect()}
    assert {i for i in range(120, 240) if i % 3} <= kept
    assert not {i for i in range(120, 240) if i % 3 == 0} & kept
    assert quality.select_by_quality(docs, ratings.limit(0)).count() == 242


def test_toxicity_on_held_out_texts(spark):
    # Made-up remarks; the insults are mild on purpose.
    rng = random.Random(2)
    calm, rude = "we walked home and talked about the weather with friends today".split(), ["dunce", "nitwit", "blockhead"]
    rows = []
    for i in range(400):
        words = rng.choices(calm, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(rude)
            words[rng.randrange(30)] = rng.choice(rude)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows[:300], "id long, text string, label int")
    fresh = spark.createDataFrame(rows[300:] + [(900, None, 0), (901, "", 0)], "id long, text string, label int")
    scored = toxicity.score_toxicity(fresh, *toxicity.train_toxicity(labelled)).collect()
    assert all(0 <= r.score <= 1 and (r.score >= 0.5) == bool(r.label) for r in scored)
    assert toxicity.train_toxicity(labelled.limit(0)) == ([], 0.0)


def test_secret_forest_tells_keys_from_checksums(spark):
    # Made-up credentials and made-up checksums.
    rng = random.Random(3)

    def code():
        return "".join(rng.choices("0123456789abcdef", k=32))

    texts = [(i, f"set password={code()} now" if i % 2 else f"see commit {code()} for more") for i in range(200)]
    docs = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    found = secret_scan.find_candidates(docs)
    labelled = found.where("doc_id < 120").withColumn("label", found.doc_id.cast("int") % 2)
    scored = secret_scan.classify_secrets(docs.where("doc_id >= 120"), labelled).collect()
    assert len(scored) == 80 and all((r.probability >= 0.5) == bool(r.doc_id % 2) for r in scored)
    assert all(dict(texts)[r.doc_id][r.start:].startswith(r.candidate) for r in scored)


def test_short_and_odd_secrets_are_candidates():
    # Made-up credentials.
    texts = {"password=Tr0ub4dor&3 now": "Tr0ub4dor&3", "the password is hunter2.": "hunter2", '{"token": "a b!c", "n": 1}': "a b!c",
             "?token=abcdefgh&user=x": "abcdefgh", "ftp://me:p@ss!@host/x": "p@ss!", "use abcdefghijklmnopqrst here": "abcdefghijklmnopqrst",
             "env:PASSWORD=s3cret": "s3cret", "the key token xyz": "xyz"}
    for text, secret in texts.items():
        assert secret in [text[a:b] for a, b in secret_scan.candidate_spans(text)], text


def test_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_tokenizer())
    odd = ["", None, "a  b   c\n\n  d ", " lead", "<|endoftext|> x", "it's 'll", "漢字 é  x", "word " * 4000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    tokens, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, _tokenizer()).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        tokens[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(odd):
        joined = [t for s in sorted(tokens[i]) for t in tokens[i][s]]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for pieces in sequences.values():
        total = 0
        for offset in sorted(pieces):
            assert offset == total
            total += pieces[offset]
        assert total <= 1024 and total & (total - 1) == 0


def test_pieces_go_whole_into_the_cheapest_sequence_with_room():
    rng = random.Random(8)
    lengths = [rng.choice([rng.randrange(1, 1025), rng.randrange(500, 700)]) for _ in range(1500)]
    pieces = packing.place(lengths, 1024)
    room, cost = defaultdict(int), defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        room[sequence] += length
    for document, start, length, sequence, _ in pieces:
        need = lengths[document] - start
        fits = [cost[s] for s, left in room.items() if left >= need]
        assert (length == need and cost[sequence] == min(fits)) if fits else length == room[sequence] == max(room.values())
        room[sequence] -= length
        cost[sequence] += packing.piece_cost(length)
    assert not any(room.values())


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype("u8")
    for n in (1, 2, 39, 40):
        old, new = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert set(new[old != new]) == {n} and abs((old != new).mean() - 1 / (n + 1)) < 0.02
    rows = spark.createDataFrame([(i % 90 or None, "x") for i in range(300)], "k long, slot string").repartition(5)
    placed = sharding.assign_shards(rows, 7, "k").toPandas()
    assert len(placed) == 300 and placed.groupby(placed.k.fillna(-1)).shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))


def test_top_k_matches_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 40)
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(9)]) for i in range(300)] + [(i, [0.5] * 9) for i in range(300, 500)]
    rows += [(600, None), (601, [None] * 9), (602, [float("nan")] * 9), (603, [float("inf")] + [0.0] * 8), (700, []), (701, [0.9])]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", top_k.scaled("v").alias("vector"))
    got = sorted(tuple(r) for r in top_k.top_inner_products(table, table.where("id % 50 = 0"), 10).collect())
    usable = {i: np.array([np.floor(1024 * x) for x in v] + [0] * (9 - len(v))).astype(int) for i, v in rows if i not in (600, 601, 602, 603)}
    expected = []
    for q in sorted(i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(expected)


def test_url_rules_and_aliases(spark):
    urls = ["https://a.example.com/en/1", "https://www.EXAMPLE.com/en/1?x", "http://b.net/es/2#t", "http://c.org/x/", "https://c.org/x",
            "http://d.org/", None, "no scheme", "http://x.com", "http://notexample.com/en/1"]
    pages = spark.createDataFrame([(i, u, "<link rel='canonical' href='/es/9'>" if i == 5 else None, "v") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, verdict string")
    links = url_filter.page_links(pages)
    assert ("http://d.org/", "https://d.org/es/9") in {tuple(r) for r in links.collect()}
    more = spark.createDataFrame([("https://c.org/x", "http://b.net/fr/9"), ("https://www.EXAMPLE.com/en/1?x", "http://b.net/fr/9")], "src string, dst string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, links.union(more)).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")  # its own rule beats the blocked alias
    assert got[2] == ("b.net", "/es/2", "net/es/", "block")
    assert got[3] == ("c.org", "/x/", None, "block") and got[4] == ("c.org", "/x", None, "block")
    assert got[5] == ("d.org", "/", None, "allow")
    assert got[6] == ("", "", None, "allow") == got[7]
    assert got[8] == ("x.com", "", None, "allow") and got[9][2] == "com/"


def _links(spark, *pages):
    return {tuple(r) for r in url_filter.page_links(spark.createDataFrame(pages, "url string, html string")).collect()}


def test_page_links_in_any_letter_case(spark):
    links = _links(spark, ("https://a.org/1", '<META HTTP-EQUIV="Refresh" CONTENT="0; URL=https://b.org/2">'),
                   ("https://a.org/3", '<LINK REL="CANONICAL" HREF="https://b.org/4">'))
    assert {("https://a.org/1", "https://b.org/2"), ("https://a.org/3", "https://b.org/4")} <= links


def test_page_links_resolve_relative_targets(spark):
    page = "http://x.org/a/b/c.html?q#f"
    expected = {"next.html": "http://x.org/a/b/next.html", "../d": "http://x.org/a/d", "./": "http://x.org/a/b/", "../../../e?u=../f": "http://x.org/e?u=../f",
                "?id=3": "http://x.org/a/b/c.html?id=3", "/g/./h": "http://x.org/g/h", "//other.org/a": "http://other.org/a", "..": "http://x.org/a/",
                "go?to=http://y.org/": "http://x.org/a/b/go?to=http://y.org/", "https://z.org/i": "https://z.org/i"}
    found = {dst for _, dst in _links(spark, *((page, f'<link rel="canonical" href="{t}">') for t in [*expected, "mailto:a"]))}
    assert set(expected.values()) <= found and not any("mailto" in f for f in found)
    assert ("http://y.org", "https://x.org/a") in _links(spark, ("http://y.org", '<link rel="canonical" href="http://x.org/a/">'))
    assert ("http://y.org", "http://y.org/n") in _links(spark, ("http://y.org", '<link rel="canonical" href="n">'))


def test_pages_that_differ_in_their_query_are_judged_apart(spark):
    pages = spark.createDataFrame(
        [(i, f"https://forum.org/view?id={i}", f'<link rel="canonical" href="{"http://b.net/fr/1?a=1&amp;b=2" if i == 1 else ""}">') for i in (1, 2, 3)]
        + [(4, "http://forum.org/view/?id=1", "")], "page_id long, url string, html string")
    links = url_filter.page_links(pages)
    assert ("https://forum.org/view?id=1", "http://b.net/fr/1?a=1&b=2") in {tuple(r) for r in links.collect()}
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, links).collect()} == {1: "block", 2: "allow", 3: "allow", 4: "block"}


def test_secret_candidates_are_whole_and_few():
    # Made-up credentials.
    value = "ab#1" * 500
    text = f"password={value} now"
    assert value in {text[a:b] for a, b in secret_scan.candidate_spans(text)}
    for text in ("=a" * 100_000, "a:a" * 70_000, "k=v&" * 50_000, 'x="' * 70_000, "a:b@" * 50_000):
        assert sum(b - a for a, b in secret_scan.candidate_spans(text)) <= 5 * len(text)
