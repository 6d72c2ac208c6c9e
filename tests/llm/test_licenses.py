import re
from re import _constants as c
from re import _parser

from strata.llm.license_rules import gates, signatures
from strata.llm.licenses import PHRASES, find_licenses

TEXTS = {
    1: "Licensed under CC BY-NC 4.0.",
    2: "The Apache License, Version 2.0. MIT license mit LICENSE\nGNU General Public License, cc by",
    3: "see http://www.apache.org/licenses/LICENSE-2.0 or SPDX-License-Identifier: GPL-3.0-or-later",
    4: "the mit is no license here, é apache  licenses",
    5: "GNU General Public License, version 3",
}


def test_short_names_match_brute_force(documents, odd_rows):
    rows = [*TEXTS.items(), *[(i, t) for i, t in odd_rows if i and i > 5]]
    found = {r.doc_id: r for r in find_licenses(documents(rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        places = [(n, label) for n in range(len(words)) for p, label in PHRASES.items() if words[n : n + len(p.split())] == p.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_signatures(documents):
    labels = {r.doc_id: (r.labels, r.score) for r in find_licenses(documents(TEXTS.items())).collect()}
    assert labels == {
        1: ("cc-by,cc-by-nc-4.0", 0.9),
        2: ("apache,apache-2.0,cc-by,gpl,mit", 0.9),
        3: ("apache-2.0,gpl-3.0", 1.0),
        4: ("", 0.0),
        5: ("gpl,gpl-3.0", 0.9),
    }


def samples(pattern):
    """Texts that ``pattern`` matches, with each of its alternatives and optional parts in one at least."""

    def of(tree):
        parts = [one(op, value) for op, value in tree]
        first = [p[0] for p in parts]
        yield "".join(first)
        for i, part in enumerate(parts):
            for other in part[1:]:
                yield "".join([*first[:i], other, *first[i + 1 :]])

    def one(op, value):
        if op is c.LITERAL:
            return [chr(value)]
        if op is c.NOT_LITERAL:
            return ["x"]
        if op is c.IN:
            return [chr(v) if o is c.LITERAL else "x" for o, v in value]
        if op is c.BRANCH:
            return [x for tree in value[1] for x in of(tree)]
        if op is c.SUBPATTERN:
            return list(of(value[3]))
        if op in (c.MAX_REPEAT, c.MIN_REPEAT):
            least, most, tree = value
            return [x * n for n in dict.fromkeys((least, min(most, least + 1))) for x in of(tree)]
        return [""]

    return [x for x in dict.fromkeys(of(_parser.parse(pattern))) if re.fullmatch(pattern, x)]


def test_every_alternative_passes_the_gates(documents):
    rules = signatures()
    assert len(rules) > 200
    texts = {}
    for rule in rules:
        found = samples(rule.pattern)
        assert found, rule
        for text in found:
            assert rule.keyword in text, rule
            assert any(gate in f" {text} " for gate in gates(rules)), (rule, text)
            texts[text] = rule.label
    names = list(texts)
    assert all(r.score > 0 and r.labels for r in find_licenses(documents(enumerate(names))).collect())


def test_notices_without_the_word_licence(documents):
    texts = ["BSD-3-Clause", "BSD 2-Clause", "released under the MIT", "MIT No Attribution", "released under the WTFPL"]
    found = {r.doc_id: r.labels for r in find_licenses(documents(enumerate(texts))).collect()}
    assert found == {0: "bsd-3-clause", 1: "bsd-2-clause", 2: "mit", 3: "mit-0", 4: "wtfpl"}


def test_texts_without_a_name(documents):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
        * Redistributions in binary form must reproduce the above copyright notice in the documentation
        * and/or other materials provided with the distribution.
        """
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
        // of this software and associated documentation files (the "Software"), to deal
        // in the Software without restriction, and to permit persons to whom the Software is
        // furnished to do so"""
    texts = [
        f"{bsd} * Neither the name of the holder nor the names of its contributors", f"{bsd} THIS SOFTWARE IS PROVIDED BY THE AUTHOR",
        f"{mit}, subject to the following conditions:", f"{mit}. THE SOFTWARE IS PROVIDED", mit,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ]
    found = {r.doc_id: (r.labels, r.score) for r in find_licenses(documents(enumerate(texts))).collect()}
    assert found == dict(enumerate((x, 0.6) for x in ("bsd,bsd-3-clause", "bsd,bsd-2-clause", "mit", "mit-0", "mit", "isc")))


def test_odd_rows_and_empty_table(documents, odd_rows):
    rows = find_licenses(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows) and all(r.labels == "" and r.score == 0 for r in rows)
    assert {r.n_words for r in rows if r.doc_id in (3, 4, 5)} == {0}
    assert find_licenses(documents([])).count() == 0


def test_a_long_text_full_of_notices(documents):
    row = find_licenses(documents([(1, "Licensed under the Apache License, Version 2.0.\n" * 5000)])).first()
    assert (row.n_base, row.labels, len(row.finds)) == (5000, "apache,apache-2.0", 5000)
