"""Credentials in text, found by one automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A credential is ``head`` and then all following characters of the set ``chars``.

    It is a match from ``need`` such characters on, and a credential from ``least`` on.
    Shorter matches are dropped, with what they cover.  A ``tail`` that follows belongs
    to the credential.
    """

    kind: str
    head: str
    chars: str
    least: int = 1
    need: int = 1
    tail: str = ""


_KEY_NAME = r"(?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?"

#: Forms of credentials as their issuers document them, and assignments to tell-tale names.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 6),
    Rule("access", r"AKIA", r"[A-Z0-9]", 16),
    Rule("hex", r"", r"[0-9a-f]", 24, need=24),
    Rule("private_key", rf"-----BEGIN {_KEY_NAME}", r"-", 5, tail=rf"(?:-?[\t\r\n\x20-,.-~])*-----END {_KEY_NAME}-----"),
    Rule("github", r"(?:gh[opusr]|github_pat)_", r"[A-Za-z0-9_]", 22),
    Rule("gitlab", r"glpat-", r"[A-Za-z0-9_-]", 20),
    Rule("slack", r"xox[abprs]-", r"[A-Za-z0-9-]", 10),
    Rule("google", r"AIza", r"[A-Za-z0-9_-]", 35),
    Rule("stripe", r"[rs]k_live_", r"[A-Za-z0-9]", 16),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", r"[A-Za-z0-9_-]", 10),
)


class _Nfa:
    """States with free moves and moves on sets of bytes, built from a parsed pattern."""

    def __init__(self, backwards: bool = False):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.backwards = backwards

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, items: Sequence[tuple], at: int, fold: bool = False) -> int:
        """Parts of a pattern after state ``at``; returns the state behind them."""
        for kind, value in reversed(items) if self.backwards else items:
            if kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    at = self.add(part, at, fold)
                if most is op.MAXREPEAT:
                    again = self.state()
                    self.free[at].append(again)
                    self.free[self.add(part, again, fold)].append(again)
                    at = again
                else:
                    ends = [at]
                    for _ in range(most - least):
                        ends.append(self.add(part, ends[-1], fold))
                    at = self.join(ends)
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                at = self.join([self.add(part, at, fold) for part in value[1]])
            else:
                after = self.state()
                self.moves[at].append((self.byte_set(kind, value, fold), after))
                at = after
        return at

    def join(self, ends: list[int]) -> int:
        after = self.state()
        for end in ends:
            self.free[end].append(after)
        return after

    @staticmethod
    def byte_set(kind, value, fold: bool) -> frozenset[int]:
        chosen: set[int] = set()
        for k, v in value if kind is op.IN else [(kind, value)]:
            if k is op.LITERAL and v < 128:
                chosen.add(v)
            elif k is op.RANGE and v[1] < 128:
                chosen.update(range(v[0], v[1] + 1))
            else:
                raise ValueError(f"rules take ASCII characters, sets, groups and repeats, not {k}")
        if fold:
            chosen |= {b ^ 32 for b in chosen if chr(b).isalpha()}
        return frozenset(chosen)

    def closure(self, states: frozenset[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = set(self.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """Transition array (256 entries a state, state numbers times 256); states from ``hits`` on accept.

    ``accepts`` has the accepted patterns, by place, for each accepting state.
    State ``dead`` never accepts again (-1: there is none).
    """

    table: list[int]
    start: int
    hits: int
    accepts: dict[int, tuple[int, ...]]
    dead: int

    def last_end(self, text: bytes, at: int) -> int:
        """End of the longest match that starts at ``at``, or -1."""
        table, hits, dead, state = self.table, self.hits, self.dead, self.start
        end = at if state >= hits else -1
        for i in range(at, len(text)):
            state = table[state + text[i]]
            if state == dead:
                break
            if state >= hits:
                end = i + 1
        return end

    def first_start(self, text: bytes, end: int, limit: int) -> int:
        """For an automaton of reversed patterns: the leftmost start, from ``limit`` on, of a match that ends at ``end``."""
        table, hits, dead, state = self.table, self.hits, self.dead, self.start
        start = -1
        for i in range(end - 1, limit - 1, -1):
            state = table[state + text[i]]
            if state == dead:
                break
            if state >= hits:
                start = i
        return start


def compile_patterns(patterns: Sequence[str], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One minimal deterministic automaton for all ``patterns``, by subset construction.

    With ``anywhere`` a match may begin at any byte, else only at the first one.
    ``backwards`` reads the text from its end.
    """
    nfa = _Nfa(backwards)
    start = nfa.state()
    ends = {nfa.add(_parser.parse(p), start): i for i, p in enumerate(patterns)}
    # Bytes that no pattern tells apart share a column while states are built.
    sets = sorted({s for moves in nfa.moves for s, _ in moves}, key=sorted)
    column: dict[tuple, int] = {}
    columns = np.array([column.setdefault(tuple(b in s for s in sets), len(column)) for b in range(256)])
    samples = [int(np.argmax(columns == c)) for c in range(len(column))]
    first = nfa.closure(frozenset([start]))
    number, queue, rows = {first: 0}, [first], []
    for states in queue:
        row = []
        for b in samples:
            to = nfa.closure(frozenset(t for s in states for chosen, t in nfa.moves[s] if b in chosen))
            to = to | first if anywhere else to
            if to not in number:
                number[to] = len(queue)
                queue.append(to)
            row.append(number[to])
        rows.append(row)
    found = [tuple(sorted(ends[s] for s in states if s in ends)) for states in queue]
    moves = np.array(rows)
    # States are merged that accept the same patterns and whose moves lead to merged states.
    group = np.unique([repr(f) for f in found], return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    one_of = np.unique(group, return_index=True)[1]
    order = np.argsort([bool(found[i]) for i in one_of], kind="stable")  # accepting states last
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    kept = one_of[order]
    table = (place[group[moves[kept]]] * 256)[:, columns]
    idle = [i for i, s in enumerate(kept) if not found[s] and (table[i] == i * 256).all()]
    hits = 256 * sum(not found[s] for s in kept)
    accepts = {256 * i: found[s] for i, s in enumerate(kept) if found[s]}
    return Automaton(table.reshape(-1).tolist(), int(place[group[0]]) * 256, hits, accepts, idle[0] * 256 if idle else -1)


class Scanner:
    """Finds the spans of all rules in one pass over the bytes of a text.

    The combined automaton tells where a match of a rule first ends.  Reading back
    from there gives the leftmost start, and reading on gives the longest match.
    Matches of a rule do not overlap.
    """

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        shortest = [f"{r.head}{r.chars}{{{r.need}}}" for r in rules]
        self.all = compile_patterns(shortest, anywhere=True)
        self.back = [compile_patterns([p], backwards=True) for p in shortest]
        self.on = [compile_patterns([f"{p}{r.chars}*(?:{r.tail})?"]) for p, r in zip(shortest, rules, strict=True)]
        self.head = [compile_patterns([r.head]) for r in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, place of the rule) in bytes, by start and rule."""
        table, hits, accepts, state = self.all.table, self.all.hits, self.all.accepts, self.all.start
        done = [0] * len(self.rules)
        found = []
        for i, byte in enumerate(text):
            state = table[state + byte]
            if state >= hits:
                for r in accepts[state]:
                    if i < done[r]:
                        continue
                    start = self.back[r].first_start(text, i + 1, done[r])
                    if start < 0:
                        continue
                    done[r] = end = self.on[r].last_end(text, start)
                    if end - self.head[r].last_end(text, start) >= self.rules[r].least:
                        found.append((start, end, r))
        return sorted(found, key=lambda x: (x[0], x[2]))


def _characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans in characters instead of bytes."""
    if text.isascii():
        return spans
    places = {p for a, b, _ in spans for p in (a, b)}
    at, count, chars = 0, 0, {}
    for p in sorted(places):
        count += len(text[at:p].decode())
        at, chars[p] = p, count
    return [(chars[a], chars[b], r) for a, b, r in spans]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and secrets, an array of (kind, start, end) by start and then by rule.

    Whole texts are read; places count characters from 0, ends are exclusive.  Null
    and empty texts have none.  One row per row of ``docs``; other columns are ignored.
    """
    scanner = Scanner(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for body in batch.column(1):
                text = body.as_py() or b""
                spans = _characters(text, scanner.spans(text))
                found.append([{"kind": rules[r].kind, "start": a, "end": b} for a, b, r in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, secrets array<struct<kind:string,start:int,end:int>>")
