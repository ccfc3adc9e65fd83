"""Parsing of the numeric text found in the deliveries.

All parsers are plain Catalyst expressions (regex gates plus ``try_cast``), so they
stay inside whole-stage code generation. Amounts are parsed to an exact decimal type
and summed exactly; callers cast to DOUBLE only after aggregating, which makes every
total independent of partitioning and summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Exact type for parsed amounts: 28 integer digits and 10 decimals.
MONEY = DecimalType(38, 10)

# Unicode white space (the characters Python's str.strip removes), trimmed from both ends
# with btrim, which avoids a regular expression per value.
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_PLAIN_COMMA = r"^[0-9]+(,[0-9]+)?$"
_PLAIN_DOT = r"^[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def comma_double_or_zero(c) -> Column:
    """The export-feed measure as DOUBLE, for values that are stored but not summed: numbers of
    any length keep their value, also those that the exact type has no room for."""
    t = F.translate(_trim_ws(_col(c)), ",.", ".")
    return F.coalesce(F.when(t.rlike(_PLAIN_DOT), t.try_cast("double")), F.lit(0.0))


def grouped_number(c, trim: bool = False) -> Column:
    """``1.234,5`` style text to an exact decimal: every '.' is deleted and ',' is the
    decimal mark. Anything that is not then a plain decimal number gives null."""
    t = _col(c)
    if trim:
        t = _trim_ws(t)
    t = F.translate(t, ",.", ".")
    return F.when(t.rlike(_PLAIN_DOT), t.try_cast(MONEY))


def comma_decimal(c) -> Column:
    """Export-feed measure: trimmed, thousands dots deleted, ',' as decimal mark; null when
    the text is not a plain decimal number."""
    return grouped_number(c, trim=True)


def comma_decimal_or_zero(c) -> Column:
    """The export-feed measure with unreadable and missing values read as 0."""
    return F.coalesce(comma_decimal(c), F.lit(0).cast(MONEY))


def dot_decimal(c) -> Column:
    """Trimmed dot-decimal text (``182.99``) to an exact decimal, null otherwise."""
    t = _trim_ws(_col(c))
    return F.when(t.rlike(_PLAIN_DOT), t.try_cast(MONEY))


def is_valid_measure(c) -> Column:
    """True when the trimmed text, with '.' deleted, is digits with an optional ',' part."""
    t = F.translate(_trim_ws(_col(c)), ".", "")
    return F.coalesce(t.rlike(_PLAIN_COMMA), F.lit(False))


def measure_class(c) -> Column:
    """Classify raw measure text: nulo, vacio, decimal, miles or texto."""
    raw = _col(c)
    t = _trim_ws(raw)
    return (
        F.when(raw.isNull(), F.lit("nulo"))
        .when(t == "", F.lit("vacio"))
        .when(t.rlike(r"^[0-9]+(,[0-9]+)?$"), F.lit("decimal"))
        .when(t.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?$"), F.lit("miles"))
        .otherwise(F.lit("texto"))
    )


def to_double(c) -> Column:
    """Cast an exact amount (or its sum) to DOUBLE for output."""
    return _col(c).cast("double")
