"""Text column expressions used by the cleaning rules.

Everything here returns a Spark ``Column`` built from built-in functions, so
the expressions run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sentinel for a value that is missing (null, empty or only spaces).
MISSING_SENTINEL = "notIns"
# Sentinel for a date that could not be read.
NO_DATE_SENTINEL = "noIns"

# Texts that stand for "no value" after stripping; matched whole and case-sensitively.
NULL_TOKENS = ("", "None", "nan", "NaT")

# Every character that Python's str.strip() treats as whitespace: the ASCII
# controls U+0009-U+000D and U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NESTED = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def col_of(c: Column | str) -> Column:
    """Accept a column or a column name; names are quoted so dots and spaces work."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def strip_unicode(c: Column | str) -> Column:
    """Text of ``c`` with leading and trailing Unicode whitespace removed.

    Null stays null (never the text ``None``); inner whitespace is kept.
    """
    return F.btrim(col_of(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def replace_null_tokens(c: Column | str, sentinel: str = NO_DATE_SENTINEL) -> Column:
    """Map null and the whole-value tokens '', 'None', 'nan', 'NaT' to ``sentinel``.

    ``c`` is expected to be stripped already (see :func:`strip_unicode`).
    """
    c = col_of(c)
    return F.when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(sentinel)).otherwise(c)


def as_text(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """The value as text: integers as plain digits, strings unchanged."""
    c = col_of(c)
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def is_missing(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """True for null, empty or ASCII-space-only values; never null itself.

    Only U+0020 is removed before the emptiness test, so a lone tab or a
    no-break space is a value.  NaN in a floating-point column counts as missing.
    """
    c = col_of(c)
    flag = c.isNull() | (F.trim(as_text(c, data_type)) == F.lit(""))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        flag = flag | F.isnan(c)
    return F.coalesce(flag, F.lit(True))


def fill_value(c: Column | str, data_type: T.DataType | None = None,
               sentinel: str = MISSING_SENTINEL) -> Column:
    """``sentinel`` where :func:`is_missing`, else the untrimmed text of the value."""
    return F.when(is_missing(c, data_type), F.lit(sentinel)).otherwise(as_text(c, data_type))


def fillable(data_type: T.DataType) -> bool:
    """Nested and binary columns have no text form and pass through the fill."""
    return not isinstance(data_type, _NESTED)
