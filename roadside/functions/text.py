"""Parsing of text columns and normalisation of statement text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(38, 4)

# ASCII white space trimmed before parsing: space, tab, line feed, vertical
# tab, form feed and carriage return.
_ASCII_WS = r"[ \t\n\x0B\f\r]"
_AMOUNT_SHAPE = r"^[+-]?[0-9]+(\.[0-9]{1,4})?$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), f"^{_ASCII_WS}+|{_ASCII_WS}+$", "")


def parse_amount(c: str) -> tuple[Column, Column]:
    """(value, is_bad) for decimal text: optional sign, digits, up to 4
    decimals.  NULL or empty text is NULL and not bad."""
    t = _trimmed(c)
    empty = t.isNull() | (t == "")
    ok = t.rlike(_AMOUNT_SHAPE)
    value = F.when(~empty & ok, t.try_cast(AMOUNT_TYPE))
    bad = ~empty & (~ok | value.isNull())
    return value, bad


def parse_timestamp(c: str) -> tuple[Column, Column]:
    """(value, is_bad) for 'YYYY-MM-DD HH:MM:SS[.f{1,6}]' text naming a real
    date and time.  NULL or empty text is NULL and not bad."""
    t = _trimmed(c)
    empty = t.isNull() | (t == "")
    ok = t.rlike(_TIMESTAMP_SHAPE)
    value = F.when(~empty & ok, t.try_cast("timestamp_ntz"))
    bad = ~empty & (~ok | value.isNull())
    return value, bad


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp without time zone with exactly the given wall-clock time,
    whatever the time zones of this machine and of the session."""
    text = value.replace(tzinfo=None).isoformat(" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def statement_fingerprint(c: str) -> Column:
    """Statement text with literals removed: quoted strings and free-standing
    digit runs become ``?``, white space collapses, and the text is upper-cased."""
    no_strings = F.regexp_replace(F.col(c), r"(?:'[^']*+')++", "?")
    no_numbers = F.regexp_replace(no_strings, r"(?<![\p{L}\p{Nd}_])[0-9]+", "?")
    collapsed = F.regexp_replace(no_numbers, r"\s+", " ")
    return F.upper(F.trim(collapsed))
