import json
import re
from collections import defaultdict

import pytest

from shelfspark.catalog import SCHEMAS, from_frames, load_catalog
from shelfspark.plans.author_merge import resolve_legacy_authors

RESPONSE = "response_id long, subject string, page int, fetched_at timestamp, http_status int, body string"


def names_in_responses(cat):
    """Every (key, name) of the library responses in order of arrival, read with plain Python."""
    found = []
    for table in (cat.library_responses, cat.library_next_pages):
        for r in table.where("http_status = 200").collect():
            try:
                docs = json.loads(r.body)["docs"]
            except (TypeError, ValueError):
                continue
            for i, doc in enumerate(docs):
                names = doc.get("author_name") or []
                for j, key in enumerate(doc.get("author_key") or []):
                    found.append(((r.fetched_at, r.response_id, i, j), key, names[j] if j < len(names) else key))
    return [(key, name) for _, key, name in sorted(found, key=lambda f: f[0])]


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_matches_plain_reading(spark, request, folder_name, tmp_path):
    cat, out = load_catalog(spark, request.getfixturevalue(folder_name)), str(tmp_path / "resolved")
    got = {tuple(r) for r in resolve_legacy_authors(spark, cat, out).collect()}

    persons, legacy = defaultdict(list), {}
    authors = sorted(tuple(r) for r in cat.author.select("author_id", "author_name", "author_key").collect())
    for author_id, name, key in authors:
        if key is None and re.fullmatch("OL[0-9]+A", name):
            key = legacy[author_id] = name
        if key is not None:
            persons[key].append((author_id, name))
    heard = {}
    for key, name in names_in_responses(cat):
        if name not in ("", key):
            heard.setdefault(key, name)
    pairs = [tuple(r) for r in cat.book_author.select("book_id", "author_id").collect()]
    books = defaultdict(set)
    for book, author in pairs:
        books[author].add(book)
    want, kept_of = set(), {}
    for author_id, key in legacy.items():
        rows = persons[key]
        name = next((n for _, n in rows if n != key), heard.get(key, key))
        kept_of.update({i: rows[0][0] for i, _ in rows})
        want.add((author_id, key, name, rows[0][0], len(set().union(*(books[i] for i, _ in rows)))))
    assert got == want and want

    after = load_catalog(spark, out)
    ids = sorted(r.author_id for r in after.author.collect())
    assert ids == sorted(i for i, _, _ in authors if kept_of.get(i, i) == i)
    moved = {(b, kept_of[a]) for b, a in pairs if a in kept_of}
    assert sorted(map(tuple, after.book_author.collect())) == sorted([*moved, *(p for p in pairs if p[1] not in kept_of)])
    again = resolve_legacy_authors(spark, cat.with_tables(author=after.author, book_author=after.book_author))
    assert again.isEmpty()


def test_names_come_from_rows_then_responses_then_the_key(spark):
    authors = spark.createDataFrame(
        [(5, "OL1A", None), (3, "Ann", "OL1A"), (4, "Anne", "OL1A"), (6, "OL2A", None), (7, "OL2A", None),
         (8, "OL3A", None), (9, "OL4A\n", None), (10, "Bo", "OL5A"), (11, "Bo", "OL5A")], SCHEMAS["author"])
    wrote = spark.createDataFrame([(1, 5), (1, 3), (2, 4), (1, 6), (1, 7), (1, 10), (1, 10)], SCHEMAS["book_author"])
    body = json.dumps({"docs": [{"author_key": ["OL2A", "OL1A"], "author_name": ["", "Other"]},
                                {"author_key": ["OL3A"]}, {"author_key": ["OL2A"], "author_name": [" Cy "]}]})
    pages = spark.createDataFrame([(1, "art", 2, None, 200, body)], RESPONSE)
    got = resolve_legacy_authors(spark, from_frames(spark, author=authors, book_author=wrote, library_next_pages=pages))
    assert sorted(map(tuple, got.collect())) == [
        (5, "OL1A", "Ann", 3, 2), (6, "OL2A", " Cy ", 6, 1), (7, "OL2A", " Cy ", 6, 1), (8, "OL3A", "OL3A", 8, 0)]
