import random

import numpy as np
import xxhash

from strata.llm import simhash


def slow_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def components(prints, max_bits=3):
    """Smallest member of each fingerprint's component, by comparing all pairs."""
    name = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and name[a] > name[b]:
                    name[a], changed = name[b], True
    return name


def test_fingerprint_and_groups(documents, odd_rows):
    words = [f"w{i}" for i in range(300)]
    near = [(10 + k, " ".join(words[:150] + [f"changed{k}"] + words[151:])) for k in range(6)]
    rows = odd_rows + near
    found = simhash.near_duplicates(documents(rows)).collect()
    prints = [slow_fingerprint(t) for _, t in rows]
    assert sorted((str(i), f"{p:016x}") for (i, _), p in zip(rows, prints)) == sorted((str(r.doc_id), r.fingerprint) for r in found)
    name = components(set(prints))
    smallest = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            smallest[name[p]] = min(i, smallest.get(name[p], i))
    assert all(r.component_id == smallest[name[int(r.fingerprint, 16)]] for r in found)


def test_position_sets_cover_any_three_bytes():
    assert len(simhash.POSITION_SETS) == 14
    for a in range(8):
        for b in range(a):
            for c in range(b):
                assert any({a, b, c} <= set(range(8)) - set(p) for p in simhash.POSITION_SETS)


def test_index_connects_all_pairs_also_through_divided_entries(spark, monkeypatch):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(25)}
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    expected = components(prints)
    for longest in (20_000, 3):
        monkeypatch.setattr(simhash, "LONG_ENTRY", longest)
        links = {(np.int64(r.a).view(np.uint64).item(), np.int64(r.b).view(np.uint64).item()) for r in simhash.fingerprint_links(table).collect()}
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        name = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                name[a] = name[b] = min(name[a], name[b])
        assert name == expected


def test_one_of_each_group_stays(documents, odd_rows):
    docs = documents(odd_rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(slow_fingerprint(r.text) for r in kept.collect()) == sorted({slow_fingerprint(t) for _, t in odd_rows})


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.drop_near_duplicates(documents([])).count() == 0
