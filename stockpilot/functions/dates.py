"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def leading_iso_date(col: Column | str) -> Column:
    """The date in the first ten characters when they form ``yyyy-MM-dd``.

    Any time or UTC offset after the date is ignored, so a shipment stamped
    ``2025-07-01T01:00:00+05:30`` keeps its local calendar day. Blank text,
    ``dd-MM-yyyy`` and impossible dates give null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, ISO_DATE))


def _numbered_date(col: Column) -> Column:
    """Day, month and year in digits, parted by slashes, dots or dashes, as text with slashes."""
    return F.translate(F.regexp_extract(col, r"^\s*([0-9]{1,2}([/.-])[0-9]{1,2}\2[0-9]{4})(?![0-9])", 1), ".-", "//")


def day_first_votes(col: Column) -> Column:
    """1 if a date in digits can only have its day first, -1 if only its month, else 0."""
    digits = _numbered_date(col)
    return F.try_to_date(digits, "d/M/yyyy").isNotNull().cast("int") - F.try_to_date(digits, "M/d/yyyy").isNotNull().cast("int")


def export_date(col: Column, day_first: Column) -> Column:
    """The calendar date at the start of a report's date text; null if there is no real date.

    Read are ``2025-07-05`` and ``2025/07/05``, ``05-Jul-2025`` and ``5 Jul 2025``,
    and dates in digits such as ``07/05/2025``, whose order ``day_first`` tells.
    Any time and offset behind the date are ignored.
    """
    iso = F.translate(F.regexp_extract(col, r"^\s*([0-9]{4}([/-])[0-9]{2}\2[0-9]{2})(?![0-9])", 1), "/", "-")
    named = F.translate(F.regexp_extract(col, r"^\s*([0-9]{1,2}([ -])[A-Za-z]{3}\2[0-9]{4})(?![0-9])", 1), " ", "-")
    digits = _numbered_date(col)
    return F.coalesce(
        F.try_to_date(iso, ISO_DATE), F.try_to_date(named, "d-MMM-yyyy"),
        F.when(day_first, F.try_to_date(digits, "d/M/yyyy")).otherwise(F.try_to_date(digits, "M/d/yyyy")))


def iso_text(col: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, blank when null (the stored form)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.date_format(c, ISO_DATE), F.lit(""))


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def as_date_literal(value: dt.date | str | None) -> Column:
    """A date parameter as a column; None means the current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
