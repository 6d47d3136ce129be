from collections import defaultdict

import pytest
import regex

from shelfspark.catalog import SCHEMAS, from_frames, load_catalog
from shelfspark.plans.book_merge import merge_duplicate_books


def groups_by_comparison(books, authors):
    """{book: lowest book of its group}, merging groups for every shared sign."""
    signs = defaultdict(set)
    for book, title, _, cover, _ in books:
        if cover:
            signs[cover].add(book)
        key = regex.sub(r"\p{White_Space}+", " ", (title or "").lower()).strip(" ")
        for author in authors[book] if key else ():
            signs[key, author].add(book)
    group = {b[0]: {b[0]} for b in books}
    for sharing in signs.values():
        merged = set().union(*(group[b] for b in sharing))
        group.update(dict.fromkeys(merged, merged))
    return {b: min(g) for b, g in group.items() if len(g) > 1}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_merge_matches_comparison(spark, request, folder_name, tmp_path):
    cat, out = load_catalog(spark, request.getfixturevalue(folder_name)), str(tmp_path / "merged")
    got = sorted(map(tuple, merge_duplicate_books(spark, cat, out).collect()))

    books = sorted(tuple(r) for r in cat.book.collect())
    refers = {t: defaultdict(set) for t in ("book_author", "book_edition", "book_archive_link")}
    for r in cat.book_author.collect():
        refers["book_author"][r.book_id].add((r.author_id,))
    for r in cat.book_edition.collect():
        refers["book_edition"][r.book_id].add((r.edition_number, r.edition_year, r.language))
    for r in cat.book_archive_link.collect():
        refers["book_archive_link"][r.book_id].add((r.doc_id,))
    kept_of = groups_by_comparison(books, {b[0]: refers["book_author"][b[0]] for b in books})
    members, want = defaultdict(list), []
    for b in books:
        if b[0] in kept_of:
            members[kept_of[b[0]]].append(b)
    for kept, rows in members.items():
        row = tuple(next((v for v in column if v is not None), None) for column in zip(*rows))
        all_of = {t: set().union(*(by_book[b[0]] for b in rows)) for t, by_book in refers.items()}
        documents = all_of["book_archive_link"] - {(None,)}
        want.append((*row, len(rows), len(all_of["book_author"]), len(all_of["book_edition"]), len(documents)))
    assert got == sorted(want) and want

    after = load_catalog(spark, out)
    merged = {r[0]: r[:5] for r in want}
    assert sorted(map(tuple, after.book.collect())) == sorted(merged.get(b[0], b) for b in books if kept_of.get(b[0], b[0]) == b[0])
    for table, row_id in (("book_edition", "edition_id"), ("book_archive_link", "link_id"), ("book_author", None)):
        values = [c for c in SCHEMAS[table].names if c not in ("book_id", row_id)]
        found = defaultdict(list)
        for r in after.table(table).collect():
            found[r.book_id].append(tuple(r[c] for c in values))
        assert not (kept_of.keys() - merged.keys()) & found.keys()
        for kept, rows in members.items():
            assert sorted(found[kept], key=repr) == sorted(set().union(*(refers[table][b[0]] for b in rows)), key=repr)
        stay = "book_id is null or book_id not in (%s)" % ",".join(map(str, kept_of))
        assert after.table(table).where(stay).exceptAll(cat.table(table).where(stay)).isEmpty()
        assert after.table(table).where(stay).count() == cat.table(table).where(stay).count()


def test_copies_of_copies_and_white_space(spark):
    books = [(9, " The  Sea\n", 1900, None, None), (4, "the sea", None, "", True), (6, "Other", 1950, "K", False),
             (7, None, None, "K", None), (8, "THE SEA", None, None, None), (3, " ", None, "", None), (2, "", None, "", None),
             (5, "The sea", 1901, "K", None)]
    cat = from_frames(spark, book=spark.createDataFrame(books, SCHEMAS["book"]),
                      book_author=spark.createDataFrame([(9, 1), (4, 1), (5, 1), (4, 1), (8, 2), (3, 1), (2, 1)], SCHEMAS["book_author"]))
    assert list(map(tuple, merge_duplicate_books(spark, cat).collect())) == [(4, "the sea", 1901, "", True, 5, 1, 0, 0)]
    assert merge_duplicate_books(spark, from_frames(spark)).isEmpty()
