"""Texts here are made up for the tests; none holds a real credential."""

import random
import re

from strata.llm.credentials import Scanner, compile_patterns, find_secrets

ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}
PARTS = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "x", "AKIA", "Z9Z9Z9Z9Z9",
         "0123456789abcdef", "deadbeef", "\n", "é", "."]


def test_spans_equal_those_of_regular_expressions():
    scanner, rng = Scanner(), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))).encode()
        expected = sorted((*m.span(), i) for i, (p, keep) in enumerate(KINDS.values()) for m in p.finditer(text) if keep(m))
        assert sorted(s for s in scanner.spans(text) if s[2] < 3) == expected


def test_automaton_is_minimal():
    # After any text only "ends in a", "ends in ab" and "neither" differ.
    assert len(compile_patterns(["ab", "ab"], anywhere=True).table) == 3 * 256


def test_issuers_forms(documents):
    samples = {"github": "ghp_" + "a1B2" * 9, "slack": "xoxb-1234567890-abcdef", "jwt": "eyJhbGci.eyJzdWIi.abcdefghijk",
               "private_key": "-----BEGIN RSA PRIVATE KEY-----", "stripe": "sk_live_" + "a1" * 10}
    rows = find_secrets(documents([(i, f"é {s} .") for i, s in enumerate(samples.values())])).collect()
    for (kind, text), row in zip(samples.items(), sorted(rows, key=lambda r: r.doc_id)):
        assert [tuple(s) for s in row.secrets if s.kind == kind] == [(kind, 2, 2 + len(text))]


def test_private_keys_end_with_their_last_line():
    """The keys are made up; one has no last line."""
    whole = ["-----BEGIN {0}PRIVATE KEY{1}-----\nProc-Type: 4,ENCRYPTED\n\nMIIabc+/=\n9x==\n-----END {0}PRIVATE KEY{1}-----".format(*names)
             for names in (("", ""), ("RSA ", ""), ("PGP ", " BLOCK"))]
    begun = "-----BEGIN EC PRIVATE KEY-----"
    text = f"{whole[0]} a-b {whole[1]}\n{begun} more text - {whole[2]} -----END PRIVATE KEY-----".encode()
    found = [text[a:b].decode() for a, b, r in Scanner().spans(text) if Scanner().rules[r].kind == "private_key"]
    assert found == [whole[0], whole[1], begun, whole[2]]


def test_odd_rows_and_empty_table(documents, odd_rows):
    assert [r.secrets for r in find_secrets(documents(odd_rows)).collect()] == [[]] * len(odd_rows)
    assert find_secrets(documents([])).count() == 0
