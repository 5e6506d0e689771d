"""Strict parsers for text fields read from CSV-shaped sources.

Each parser returns null for text it does not accept instead of raising, so a
load never fails on one bad row under ANSI mode; callers decide whether a null
means "drop" or "quarantine".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Julian day number of 1970-01-01, the epoch that unix_date counts from.
UNIX_EPOCH_JDN = 2440588


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Date of 'YYYY-MM-DD' or 'YYYYMMDD' text naming a real calendar date in years 1-9999, else null."""
    col = _col(text)
    parsed = (
        F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(COMPACT_DATE_PATTERN), F.try_to_date(col, "yyyyMMdd"))
    )
    return F.when(F.year(parsed) >= 1, parsed)


def julian_day(date: Column | str) -> Column:
    """Julian day number of a proleptic Gregorian date (2000-01-01 is 2451545)."""
    return (F.unix_date(_col(date)) + F.lit(UNIX_EPOCH_JDN)).cast("int")


def parse_double(text: Column | str) -> Column:
    """Double of decimal-number text; 'NaN' gives NaN; empty, null and any other text give null."""
    col = _col(text)
    return (
        F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
        .when(col == F.lit("NaN"), F.lit(float("nan")))
    )
