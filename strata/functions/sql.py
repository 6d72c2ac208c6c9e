"""The date parser as a Spark SQL function, for queries written in SQL.

``register_sql_functions(spark)`` defines the temporary function
``parse_title_date(text)`` in the session.  It is a SQL-bodied function, so
Spark inlines it into the plan like any built-in expression (no Python).  It
states the same grammar as :mod:`strata.functions.dates`, from the same
constants.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from strata.functions import dates as D
from strata.functions.text import UNICODE_WHITESPACE


def _raw(text: str) -> str:
    if "'" in text:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + text + "'"


def _numbered_shapes() -> tuple[str, str]:
    """The one-pass shape rewrite with numbered groups: SQL text would substitute ``${...}``."""
    pattern, replacement = D._SHAPES_PATTERN, D._SHAPES_REPLACEMENT
    names = re.findall(r"\(\?<(\w+)>", pattern)
    for number, name in enumerate(names, start=1):
        pattern = pattern.replace(f"(?<{name}>", "(", 1)
        replacement = replacement.replace("${" + name + "}", f"${number}")
    return pattern, replacement


def _whitespace_literal() -> str:
    return "'" + "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE) + "'"


def parse_title_date_sql(arg: str = "text") -> str:
    """Spark SQL expression of the date read from free text ``arg``, or NULL."""
    s = f"lower(btrim(CAST({arg} AS STRING), {_whitespace_literal()}))"
    s = f"CASE WHEN instr({s}, ':') > 0 THEN regexp_replace({s}, {_raw(D._TIME_SUFFIX)}, '') ELSE {s} END"
    s = f"regexp_replace({s}, {_raw(D._WEEKDAY_PREFIX)}, '')"
    s = f"regexp_replace({s}, {_raw(D._ORDINAL)}, '$1')"
    norm = f"trim(regexp_replace({s}, {_raw(D._SEPARATORS)}, ' '))"
    months = ", ".join(f"'{name}', {number}" for name, number in D.MONTH_NUMBERS.items())
    number = f"try_element_at(map({months}), regexp_extract(n, '{D.FIRST_WORD_PATTERN}', 1))"
    marked = (f"CASE WHEN {number} IS NOT NULL "
              f"THEN regexp_replace(n, '[a-z]+', concat('M', CAST({number} AS STRING))) ELSE n END")
    shapes, rewrite = _numbered_shapes()
    c = f"regexp_replace(m, {_raw(shapes)}, {_raw(rewrite)})"
    c = f"regexp_replace({c}, {_raw('-(?=-|$)')}, '-1')"
    c = f"regexp_replace({c}, {_raw(r'-(\d)(?!\d)')}, '-0$1')"
    c = f"CASE WHEN translate(m, '0123456789M ', '') = '' THEN {c} ELSE m END"
    kept = f"regexp_replace({c}, {_raw('(?s)^(?!' + D.IN_RANGE_PATTERN + ').*')}, '')"
    date = f"try_cast({kept} AS DATE)"
    # Bind the intermediate texts with single-element lambdas so each is computed once
    # (higher-order functions run interpreted; the DataFrame path stays the fastest).
    return (f"element_at(transform(array({norm}), n -> element_at(transform(array({marked}), "
            f"m -> {date}), 1)), 1)")


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``parse_title_date(text STRING) RETURNS DATE`` for this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION parse_title_date(text STRING) RETURNS DATE "
        f"RETURN {parse_title_date_sql('text')}"
    )
