"""Reading calendar dates out of free text whose format varies from row to row.

Delivery batches write ``date_added`` in many shapes (``August 4, 2017``,
``2017-08-04T10:00:00-03:00``, ``04/08/2017``, ``Fri Aug 04 2017``, ...).  The
parser is built only from built-in expressions, so it runs vectorised inside
whole-stage code generation and never calls a per-row Python function.

It works in three steps, each a chain of built-in string functions:

1. :func:`normalise_date_text` strips Unicode whitespace, lower-cases, removes a
   trailing time of day (with an optional zone offset, which is ignored so the
   date stays as written), a leading weekday name and ordinal suffixes, and
   turns every run of ``-``, ``/``, ``.``, ``,`` or whitespace into one space.
2. :func:`mark_month` replaces a month name by ``M<number>``, and
   :func:`canonical_date_text` rewrites text of an accepted shape into
   zero-padded ``yyyy-MM-dd`` with one anchored regular expression per shape.
3. :func:`date_from_canonical` checks the range and casts with ``try_cast``,
   so an impossible day or month gives null instead of an error under ANSI.

Every step reads the previous one once, so the expression grows linearly
with the number of shapes and stays compact even where the optimizer inlines
it (for example into a filter pushed below the projection).

Accepted shapes (after normalisation):

=====================  =====================  ===========================
shape                  example                result
=====================  =====================  ===========================
month_day_year         ``aug 4 2017``         2017-08-04
day_month_year         ``4 august 2017``      2017-08-04
year_month_day         ``2017 8 4``           2017-08-04
compact                ``20170804``           2017-08-04
numeric_day_first      ``13 04 2021``         2021-04-13 (first number > 12)
numeric_month_first    ``08 04 2017``         2017-08-04
year_month             ``2017 08``            2017-08-01
month_year             ``august 2017``        2017-08-01
year                   ``2017``               2017-01-01
=====================  =====================  ===========================

Years need four digits, and dates outside 1677-09-22 .. 2262-04-11 are
rejected.  No timestamp is involved, so the session time zone never matters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import NO_DATE_SENTINEL, col_of, strip_unicode

# Month names accepted in any case: full English names, three-letter
# abbreviations, and "sept".
MONTH_NUMBERS = {
    "jan": 1, "january": 1,
    "feb": 2, "february": 2,
    "mar": 3, "march": 3,
    "apr": 4, "april": 4,
    "may": 5,
    "jun": 6, "june": 6,
    "jul": 7, "july": 7,
    "aug": 8, "august": 8,
    "sep": 9, "sept": 9, "september": 9,
    "oct": 10, "october": 10,
    "nov": 11, "november": 11,
    "dec": 12, "december": 12,
}

# Weekday names that may lead a date, full or three letters.
WEEKDAY_NAMES = (
    "monday", "mon", "tuesday", "tue", "wednesday", "wed", "thursday", "thu",
    "friday", "fri", "saturday", "sat", "sunday", "sun",
)

# Earliest and latest dates kept: the span of nanosecond timestamps.
EARLIEST_DATE = _dt.date(1677, 9, 22)
LATEST_DATE = _dt.date(2262, 4, 11)

# A trailing time of day after a space or after "t" following a digit: hours
# 0-23, minutes and seconds 0-59, optional fraction, optional zone (z, utc,
# gmt or a +hh[:mm] offset).  Out-of-range times do not match, so the text
# keeps them and then fits no accepted shape.
_TIME_SUFFIX = (
    r"(?:[\t\n\x0B\f\r ]+|(?<=\d)t)(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d{1,9})?)?"
    r"(?:[\t\n\x0B\f\r ]*(?:z|utc|gmt|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?))?$"
)
_WEEKDAY_PREFIX = r"^(?:" + "|".join(WEEKDAY_NAMES) + r")(?:[-/.,\t\n\x0B\f\r ]+|$)"
_ORDINAL = r"(\d)(?:st|nd|rd|th)\b"
# Separators: - / . , and ASCII whitespace.
_SEPARATORS = r"[-/.,\t\n\x0B\f\r ]+"

# Accepted shapes of normalised text, in the order they are tried, each with
# the rewrite into canonical "year-month-day".  "M<n>" marks a month given by
# name (normalised text is lower case, so the marker cannot clash with input).
# Numeric day/month/year is read day first only when the first number
# exceeds 12, so that rule precedes month first.
SHAPE_REWRITES = (
    ("month_day_year", r"^M(\d{1,2}) (\d{1,2}) (\d{4})$", "$3-$1-$2"),
    ("day_month_year", r"^(\d{1,2}) M(\d{1,2}) (\d{4})$", "$3-$2-$1"),
    ("year_month_day", r"^(\d{4}) (\d{1,2}) (\d{1,2})$", "$1-$2-$3"),
    ("compact", r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3"),
    ("numeric_day_first", r"^(1[3-9]|[2-9]\d) (\d{1,2}) (\d{4})$", "$3-$2-$1"),
    ("numeric_month_first", r"^(\d{1,2}) (\d{1,2}) (\d{4})$", "$3-$1-$2"),
    ("year_month", r"^(\d{4}) (\d{1,2})$", "$1-$2-1"),
    ("month_year", r"^M(\d{1,2}) (\d{4})$", "$2-$1-1"),
    ("year", r"^(\d{4})$", "$1-1-1"),
)

# The first word made of letters alone, in text normalised to single spaces.
FIRST_WORD_PATTERN = "(?:^| )([a-z]+)(?: |$)"

SHAPES = tuple(shape for shape, _, _ in SHAPE_REWRITES)


def normalise_date_text(c: Column | str) -> Column:
    """Lower-cased, single-space token text of a free-text date (null stays null)."""
    s = F.lower(strip_unicode(c))
    # Only text with a colon can end in a time of day; the check spares the
    # regular expression on every other value.
    s = F.when(F.instr(s, ":") > 0, F.regexp_replace(s, _TIME_SUFFIX, "")).otherwise(s)
    s = F.regexp_replace(s, _WEEKDAY_PREFIX, "")
    s = F.regexp_replace(s, _ORDINAL, "$1")
    return F.trim(F.regexp_replace(s, _SEPARATORS, " "))


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def mark_month(norm: Column | str) -> Column:
    """Normalised text with its month name replaced by ``M<number>``.

    Only the first word of letters alone is looked up (``jan2`` is none); every
    run of letters is then replaced by its marker, so text with a second word fits
    no shape.  Text whose first word is not a month keeps its letters and fits no
    shape either.
    """
    norm = col_of(norm)
    number = F.try_element_at(_month_map(), F.regexp_extract(norm, FIRST_WORD_PATTERN, 1))
    marked = F.regexp_replace(norm, r"[a-z]+", F.concat(F.lit("M"), number.cast("string")))
    return F.when(number.isNotNull(), marked).otherwise(norm)


def _one_pass_rewrite() -> tuple[str, str]:
    """All of SHAPE_REWRITES as one pattern and one replacement.

    The shape patterns become alternatives, tried in order, with their groups
    renamed per shape; the replacement lists every shape's year, month and day
    groups, and groups of shapes that did not match expand to nothing.  A
    month or day the shape does not give is left empty here (a literal in
    SHAPE_REWRITES) and filled with 1 afterwards.
    """
    alternatives, parts = [], ([], [], [])
    for index, (_, pattern, replacement) in enumerate(SHAPE_REWRITES):
        body, group = [], 0
        for i, ch in enumerate(pattern[1:-1]):
            if ch == "(" and not pattern[1:-1].startswith("(?", i):
                group += 1
                body.append(f"(?<s{index}g{group}>")
            else:
                body.append(ch)
        alternatives.append("".join(body))
        for slot, piece in zip(parts, replacement.split("-")):
            if piece.startswith("$"):
                slot.append(f"${{s{index}g{piece[1:]}}}")
    return "^(?:" + "|".join(alternatives) + ")$", "-".join("".join(slot) for slot in parts)


_SHAPES_PATTERN, _SHAPES_REPLACEMENT = _one_pass_rewrite()


def canonical_date_text(marked: Column | str) -> Column:
    """Zero-padded ``yyyy-MM-dd`` text of month-marked text that fits a shape.

    Text that fits no shape comes back without the ``yyyy-MM-dd`` form.  All
    shapes are rewritten in one regular-expression pass.
    """
    marked = col_of(marked)
    # Every shape is made of digits, spaces and the month marker only; other
    # text skips the regular expressions.
    candidate = F.translate(marked, "0123456789M ", "") == F.lit("")
    s = F.regexp_replace(marked, _SHAPES_PATTERN, _SHAPES_REPLACEMENT)
    # A shape without a day (or month) leaves that part empty: 2017-08- becomes 2017-08-1.
    s = F.regexp_replace(s, r"-(?=-|$)", "-1")
    # Pad one-digit months and days: 2017-8-4 becomes 2017-08-04.
    s = F.regexp_replace(s, r"-(\d)(?!\d)", "-0$1")
    return F.when(candidate, s).otherwise(marked)


def date_shape(marked: Column | str) -> Column:
    """Name of the first accepted shape that month-marked text fits, or null."""
    marked = col_of(marked)
    shape = None
    for name, pattern, _ in SHAPE_REWRITES:
        test = marked.rlike(pattern)
        shape = F.when(test, F.lit(name)) if shape is None else shape.when(test, F.lit(name))
    return shape


# Zero-padded yyyy-MM-dd text between EARLIEST_DATE and LATEST_DATE (whether
# the day exists in its month is left to the cast): whole years 1678-2261,
# then the tail of 1677 from September 22 and the head of 2262 to April 11.
IN_RANGE_PATTERN = (
    r"^(?:(?:16(?:7[89]|[89]\d)|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])-\d{2}-\d{2}"
    r"|1677-(?:1[0-2]-\d{2}|09-(?:2[2-9]|3\d))"
    r"|2262-(?:0[1-3]-\d{2}|04-(?:0\d|1[01])))$"
)


def date_from_canonical(canonical: Column | str) -> Column:
    """Date of zero-padded ``yyyy-MM-dd`` text inside the accepted range; null otherwise.

    Text outside :data:`IN_RANGE_PATTERN` is blanked, and ``try_cast`` to DATE
    reads the rest without the datetime formatter (so neither the parser
    policy nor the session time zone matters), giving null for impossible
    days such as 2021-02-29.  The text is read once, so the expression stays
    small wherever the optimizer copies it.
    """
    kept = F.regexp_replace(col_of(canonical), "(?s)^(?!" + IN_RANGE_PATTERN + ").*", "")
    return kept.try_cast("date")


def parse_mixed_dates(c: Column | str) -> Column:
    """Calendar date found in free text ``c``, or null, as a single expression.

    :func:`with_parsed_date` computes the same in stages, so that the text
    steps run once per row however often the result is used.
    """
    return date_from_canonical(canonical_date_text(mark_month(normalise_date_text(c))))


def format_dates(c: Column | str, sentinel: str = NO_DATE_SENTINEL) -> Column:
    """A date as ``yyyy-MM-dd`` text, or ``sentinel`` where it is null."""
    # Casting a date to text gives yyyy-MM-dd for four-digit years, whatever the time zone.
    return F.coalesce(col_of(c).cast("date").cast("string"), F.lit(sentinel))


_NORM = "__strata_date_norm"
_MARKED = "__strata_date_marked"


def with_parsed_date(df: DataFrame, source: str, target: str, *, as_text: bool = False,
                     sentinel: str = NO_DATE_SENTINEL) -> DataFrame:
    """Add (or replace, in place) column ``target`` with the date parsed from ``source``.

    The normalised text and its month-marked form are each computed in their
    own projection (the marking reads the normalised text several times), so
    every regular expression runs once per row; the helper columns are
    dropped again.  With ``as_text`` the result is ISO text, with ``sentinel``
    where no date was found.
    """
    staged = df.withColumn(_NORM, normalise_date_text(source))
    staged = staged.withColumn(_MARKED, mark_month(_NORM))
    value = date_from_canonical(canonical_date_text(_MARKED))
    if as_text:
        value = format_dates(value, sentinel)
    return staged.withColumn(target, value).drop(_NORM, _MARKED)
