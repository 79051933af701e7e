"""Calendar fields derived from dates and ``HH:MM`` times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col

# English month abbreviations and weekday names, in calendar order.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def month_name(d: Column | str) -> Column:
    """Three-letter English month name of a date."""
    return F.date_format(_col(d), "MMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(_col(d), "EEEE")


def hour_of(t: Column | str) -> Column:
    """Hour (0-23) of an ``HH:MM`` text, null when the text is not a valid time."""
    t = _col(t)
    h = F.regexp_extract(t, r"^([0-9]{1,2}):[0-9]{1,2}$", 1)
    return F.when((h != "") & (h.cast("int") <= 23), h.cast("int"))


def _ordinal(c: Column, names) -> Column:
    expr = None
    for i, name in enumerate(names, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def month_ordinal(name: Column | str) -> Column:
    """1..12 for ``Jan``..``Dec``, else null."""
    return _ordinal(_col(name), MONTH_NAMES)


def weekday_ordinal(name: Column | str) -> Column:
    """1..7 for ``Monday``..``Sunday``, else null."""
    return _ordinal(_col(name), WEEKDAY_NAMES)
