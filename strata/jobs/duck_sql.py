"""DuckDB SQL that states the silver rules, for checking the Spark jobs.

The date grammar is written again with DuckDB functions: RE2 regular
expressions (which have no look-around, so the time-of-day and range steps are
phrased differently), a ``CASE`` for month names and DuckDB's own date cast.
Views ``title_batch_a``, ``title_batch_b`` and ``title_arrivals`` are assumed.
"""

from __future__ import annotations

from strata.functions.dates import FIRST_WORD_PATTERN, IN_RANGE_PATTERN, MONTH_NUMBERS, SHAPE_REWRITES, WEEKDAY_NAMES
from strata.functions.text import UNICODE_WHITESPACE

COLUMNS = ["id", "title", "date_added", "release_year", "type", "rating", "director",
           "cast_members", "country", "duration", "listed_in", "description"]

BRONZE = "SELECT * FROM title_batch_a UNION ALL BY NAME SELECT * FROM title_batch_b"

_WS = r"[\t\n\v\f\r ]"
_TIME = (r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d{1,9})?)?"
         r"(?:" + _WS + r"*(?:z|utc|gmt|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?))?$")


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(expr: str) -> str:
    """Text with the Unicode whitespace of Python's ``str.strip`` removed at both ends."""
    chars = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
    return f"trim(CAST({expr} AS VARCHAR), {chars})"


def date_sql(expr: str) -> str:
    """DATE read from free text ``expr`` by the silver date grammar, or NULL."""
    s = f"lower({strip_sql(expr)})"
    s = f"regexp_replace({s}, {_lit(r'(\d)t' + _TIME)}, '\\1')"
    s = f"regexp_replace({s}, {_lit(_WS + '+' + _TIME)}, '')"
    weekday = "^(?:" + "|".join(WEEKDAY_NAMES) + r")(?:[-/.,\t\n\v\f\r ]+|$)"
    s = f"regexp_replace({s}, {_lit(weekday)}, '')"
    s = f"regexp_replace({s}, {_lit(r'(\d)(?:st|nd|rd|th)\b')}, '\\1', 'g')"
    norm = f"trim(regexp_replace({s}, {_lit(r'[-/.,\t\n\v\f\r ]+')}, ' ', 'g'), ' ')"
    month = f"CASE regexp_extract(_dn, {_lit(FIRST_WORD_PATTERN)}, 1) " + " ".join(
        f"WHEN {_lit(name)} THEN {number}" for name, number in MONTH_NUMBERS.items()) + " END"
    marked = (f"CASE WHEN ({month}) IS NOT NULL "
              f"THEN regexp_replace(_dn, '[a-z]+', 'M' || CAST(({month}) AS VARCHAR), 'g') ELSE _dn END")
    c = "_dm"
    for _, pattern, replacement in SHAPE_REWRITES:
        c = f"regexp_replace({c}, {_lit(pattern)}, {_lit(replacement.replace('$', chr(92)))})"
    c = f"regexp_replace({c}, {_lit(r'^(\d{4})-(\d)-')}, '\\1-0\\2-')"
    c = f"regexp_replace({c}, {_lit(r'-(\d)$')}, '-0\\1')"
    body = f"CASE WHEN regexp_full_match(_dc, {_lit(IN_RANGE_PATTERN)}) THEN TRY_CAST(_dc AS DATE) END"
    return (f"(SELECT {body} FROM (SELECT {c} AS _dc FROM (SELECT {marked} AS _dm "
            f"FROM (SELECT {norm} AS _dn))))")


def date_text_sql(expr: str) -> str:
    return f"coalesce(CAST({date_sql(expr)} AS VARCHAR), 'noIns')"


def fill_sql(column: str) -> str:
    text = f"CAST({column} AS VARCHAR)"
    return f"CASE WHEN {column} IS NULL OR trim({text}, ' ') = '' THEN 'notIns' ELSE {text} END"


def silver_select(columns: list[str], date_columns: tuple[str, ...] = ("date_added",),
                  keep: tuple[str, ...] = ()) -> str:
    parts = []
    for c in columns:
        if c in keep:
            parts.append(c)
        elif c in date_columns:
            parts.append(f"{date_text_sql(c)} AS {c}")
        else:
            parts.append(f"{fill_sql(c)} AS {c}")
    return ", ".join(parts)


SILVER = f"SELECT {silver_select(COLUMNS)} FROM ({BRONZE})"
