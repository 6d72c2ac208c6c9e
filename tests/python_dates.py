"""A plain-Python reading of the date grammar, used only to check the Spark parser.

It follows the same written rules with different machinery (``str.strip``,
``re`` and ``datetime.strptime``), one value at a time.
"""

from __future__ import annotations

import datetime
import re

MONTHS = {
    "jan": 1, "january": 1, "feb": 2, "february": 2, "mar": 3, "march": 3, "apr": 4, "april": 4,
    "may": 5, "jun": 6, "june": 6, "jul": 7, "july": 7, "aug": 8, "august": 8, "sep": 9, "sept": 9,
    "september": 9, "oct": 10, "october": 10, "nov": 11, "november": 11, "dec": 12, "december": 12,
}
WEEKDAYS = {"mon", "monday", "tue", "tuesday", "wed", "wednesday", "thu", "thursday", "fri", "friday",
            "sat", "saturday", "sun", "sunday"}
LO, HI = datetime.date(1677, 9, 22), datetime.date(2262, 4, 11)
TIME = re.compile(
    r"(?:\s+|(?<=\d)t)(\d{1,2}):(\d{2})(?::(\d{2})(?:[.,]\d{1,9})?)?"
    r"(?:\s*(?:z|utc|gmt|[+-]\d{2}(?::?\d{2})?))?$",
    re.ASCII,
)


def _date(y: int, m: int, d: int) -> datetime.date | None:
    try:
        value = datetime.date(y, m, d)
    except ValueError:
        return None
    return value if LO <= value <= HI else None


def parse(raw: str | None) -> datetime.date | None:
    if raw is None:
        return None
    s = raw.strip().lower()
    t = TIME.search(s)
    if t:
        hh, mm, ss = int(t.group(1)), int(t.group(2)), int(t.group(3) or 0)
        if hh > 23 or mm > 59 or ss > 59 or (t.group(1)[0] not in "012" and len(t.group(1)) == 2):
            return None
        offset = re.search(r"[+-](\d{2})(?::?(\d{2}))?$", t.group(0), re.ASCII)
        if offset and (int(offset.group(1)) > 23 or int(offset.group(2) or 0) > 59):
            return None
        s = s[: t.start()]
    tokens = [x for x in re.split(r"[-/.,\s]+", s, flags=re.ASCII) if x]
    if tokens and tokens[0] in WEEKDAYS:
        tokens = tokens[1:]
    tokens = [re.sub(r"^(\d+)(st|nd|rd|th)$", r"\1", x, flags=re.ASCII) for x in tokens]
    digits = [x.isascii() and x.isdigit() for x in tokens]
    n = len(tokens)
    if n == 3:
        a, b, c = tokens
        if a in MONTHS and digits[1] and len(b) <= 2 and digits[2] and len(c) == 4:
            return _date(int(c), MONTHS[a], int(b))
        if digits[0] and len(a) <= 2 and b in MONTHS and digits[2] and len(c) == 4:
            return _date(int(c), MONTHS[b], int(a))
        if all(digits) and len(a) == 4 and len(b) <= 2 and len(c) <= 2:
            return _date(int(a), int(b), int(c))
        if all(digits) and len(a) <= 2 and len(b) <= 2 and len(c) == 4:
            first, second = int(a), int(b)
            return _date(int(c), second, first) if first > 12 else _date(int(c), first, second)
        return None
    if n == 2:
        a, b = tokens
        if digits[0] and len(a) == 4 and digits[1] and len(b) <= 2:
            return _date(int(a), int(b), 1)
        if a in MONTHS and digits[1] and len(b) == 4:
            return _date(int(b), MONTHS[a], 1)
        return None
    if n == 1 and digits[0]:
        a = tokens[0]
        if len(a) == 8:
            return _date(int(a[:4]), int(a[4:6]), int(a[6:]))
        if len(a) == 4:
            return _date(int(a), 1, 1)
    return None
