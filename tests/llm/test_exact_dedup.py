from collections import defaultdict

from strata.llm.exact_dedup import drop_duplicates, mark_duplicates


def plain(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_groups_match_brute_force(documents, odd_rows):
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[plain(text)].append(i)
    rows = mark_duplicates(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    expected = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep) for i in ids]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in rows)


def test_one_row_of_each_text_stays(documents, odd_rows):
    docs = documents(odd_rows)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [plain(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({plain(t) for _, t in odd_rows})


def test_largest_id_stays_where_ids_are_unique(documents):
    kept = drop_duplicates(documents([(1, "a"), (9, "A"), (5, "a"), (2, "b")])).collect()
    assert {r.doc_id for r in kept} == {9, 2}


def test_empty_table(documents):
    assert mark_duplicates(documents([])).count() == 0
    assert drop_duplicates(documents([])).count() == 0
