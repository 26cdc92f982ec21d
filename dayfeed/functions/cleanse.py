"""Column cleansing: trim, drop one final dot, type decimals and dates.

Everything here builds JVM-side column expressions, so a whole cleansing step
is one ``Project`` over the scan, inside whole-stage code generation.  The
rules are the ones feeds are curated by:

* trimming removes U+0020 only; tabs, line breaks and U+3000 stay;
* after trimming, one final ``.`` is dropped (a ``.`` just before a final line
  break counts too); applying it twice is not the same as once;
* decimals are ``decimal(15,2)``, rounded half away from zero, NULL when the
  text is not a number or does not fit;
* dates are parsed strictly under one pattern, NULL when invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dayfeed.specs import CleanseRules

DECIMAL_TYPE = "decimal(15,2)"


def q(name: str) -> Column:
    """Reference a column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(c)


def strip_trailing_dot(c: Column) -> Column:
    """Remove one final ``.`` (also one directly before a final line break).

    Few values have one, so only those with a ``.`` among their last three characters, a line break
    being two at most, are searched.
    """
    return F.when(F.substring(c, -3, 3).contains("."), F.regexp_replace(c, r"\.$", "")).otherwise(c)


#: A zero written with an exponent (``0E38``).  Its value is zero, but a
#: large exponent puts it outside the range a decimal cast accepts.
_ZERO_WITH_EXPONENT = r"^[\x00-\x20]*[+-]?([0０]+[.]?[0０]*|[.][0０]+)[eE][+-]?\p{Nd}+[\x00-\x20]*$"

#: What every number looks like.  Other text is not cast at all: a failing cast costs
#: many times a successful one.
_LIKE_A_NUMBER = r"^[\x00-\x20]*[+-]?[.]?\p{Nd}[\p{Nd}.eE+-]*[\x00-\x20]*$"


def parse_decimal(c: Column, decimal_type: str = DECIMAL_TYPE) -> Column:
    """Text to ``decimal(15,2)``: half away from zero; junk or overflow gives NULL.

    Signs, exponents, surrounding whitespace and full-width digits parse.
    """
    zero = F.lit(0).cast(decimal_type)
    return F.when(c.rlike(_LIKE_A_NUMBER), F.when(c.rlike(_ZERO_WITH_EXPONENT), zero).otherwise(c.try_cast(decimal_type)))


#: First day of year 1: a date before it (year 0000) is not a calendar date.
_FIRST_DAY = "0001-01-01"


def _like_a_date(pattern: str) -> str | None:
    """A regular expression that all dates under ``pattern`` match; None for patterns with other parts than digits and marks."""
    if not re.fullmatch(r"(y+|MM?|dd?|[-/.: ])+", pattern) or "MMM" in pattern or "ddd" in pattern:
        return None
    parts = re.findall(r"y+|M+|d+|[-/.: ]", pattern)
    return "^" + "".join(f"[+-]?[0-9]{{{len(p)},}}" if p.isalpha() else f"[{p}]" for p in parts) + "$"


def parse_date(c: Column, pattern: str) -> Column:
    """Text to a date under one strict pattern; anything else gives NULL.

    Year ``0000`` is no calendar year, so such dates are NULL too.  Text that does not
    look like a date is not parsed at all, since a failing parse costs many times a successful one.
    """
    d = F.try_to_date(c, pattern)
    valid = d >= F.lit(_FIRST_DAY).cast("date")
    like = _like_a_date(pattern)
    return F.when(valid if like is None else c.rlike(like) & valid, d)


def cleansed_text(c: Column, keep_dot: bool = False) -> Column:
    """Trimmed text with one final dot dropped (unless ``keep_dot``)."""
    t = trim_spaces(c)
    return t if keep_dot else strip_trailing_dot(t)


def cleanse_expr(name: str, rules: CleanseRules, source: Column | None = None) -> Column:
    """The cleansed, typed value of one text column, aliased to its name."""
    c = q(name) if source is None else source
    text = cleansed_text(c, keep_dot=name in rules.keep_dot)
    if name in rules.decimal_columns:
        out = parse_decimal(text, rules.decimal_type)
    elif name in rules.date_columns:
        out = parse_date(text, rules.date_pattern)
    else:
        out = text
    return out.alias(name)


def cleanse_table(df: DataFrame, rules: CleanseRules) -> DataFrame:
    """Trim, drop a final dot and type the listed columns, in one ``select``.

    Row count, column names and column order are kept.  Text columns are
    cleansed; columns of other types are left alone unless listed as decimal
    or date columns, in which case they are typed from their text.
    """
    rules.check(df.columns)
    exprs = []
    for f in df.schema.fields:
        listed = f.name in rules.decimal_columns or f.name in rules.date_columns
        if isinstance(f.dataType, StringType):
            exprs.append(cleanse_expr(f.name, rules))
        elif listed:
            exprs.append(cleanse_expr(f.name, rules, q(f.name).cast("string")))
        else:
            exprs.append(q(f.name))
    return df.select(*exprs)


def trim_columns(df: DataFrame) -> DataFrame:
    """Trim U+0020 from both ends of every text column; others pass unchanged."""
    return df.select(
        *[trim_spaces(q(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else q(f.name) for f in df.schema.fields]
    )


def strip_trailing_dots(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop one final dot from the given (default: every text) column."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[strip_trailing_dot(q(c)).alias(c) if c in targets else q(c) for c in df.columns])


def parse_decimals(df: DataFrame, columns: list[str], decimal_type: str = DECIMAL_TYPE) -> DataFrame:
    """Type the named text columns as decimals; other columns unchanged."""
    return df.select(*[parse_decimal(q(c), decimal_type).alias(c) if c in columns else q(c) for c in df.columns])


def parse_dates(df: DataFrame, columns: list[str], pattern: str) -> DataFrame:
    """Type the named text columns as dates under ``pattern``; others unchanged."""
    return df.select(*[parse_date(q(c), pattern).alias(c) if c in columns else q(c) for c in df.columns])


def failed_parse(text: Column, typed: Column) -> Column:
    """True where cleansed text was present (not NULL, not empty) but did not parse."""
    return text.isNotNull() & (text != F.lit("")) & typed.isNull()
