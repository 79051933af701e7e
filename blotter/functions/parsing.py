"""Lenient parsing of the raw text fields.

Every parser returns null for text it does not accept instead of failing, so
one bad record never stops a job (ANSI casts would throw).  Numbers are only
accepted in plain decimal notation: Java's double parser would also take
``1D``, ``NaN`` and ``Infinity``, which the cleaning rules reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col, strip_ws

# Plain decimal number: sign, digits with optional fraction (or a bare
# fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_HMS = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` (optionally ``T`` and a time, ignored) or ``M/d/yyyy``.

    Text naming no real day, other text, empty text and null give null.
    """
    c = _col(c)
    return (F.when(c.rlike(_ISO_DATE), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
            .when(c.rlike(_US_DATE), F.try_to_date(c, "M/d/yyyy")))


def parse_time(c: Column | str) -> Column:
    """``H:M:S`` (one or two digits each, in range) to zero-padded ``HH:MM``.

    Seconds are dropped; anything else, ``HH:MM`` included, gives null.
    """
    c = _col(c)
    h = F.regexp_extract(c, _HMS, 1).cast("int")
    m = F.regexp_extract(c, _HMS, 2).cast("int")
    s = F.regexp_extract(c, _HMS, 3).cast("int")
    ok = c.rlike(_HMS) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":"),
                               F.lpad(m.cast("string"), 2, "0")))


def plain_number(c: Column | str) -> Column:
    """Stripped text in plain decimal notation as a double, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def whole_int(c: Column | str) -> Column:
    """A plain number with a whole value in the int range as an int, else null.

    ``75`` and ``75.0`` give 75, ``1e2`` gives 100, ``47.5`` gives null.
    """
    d = plain_number(c)
    return F.when((d == F.floor(d)) & d.between(_INT_MIN, _INT_MAX), d.cast("int"))


def round_to_int(c: Column | str) -> Column:
    """Round a double to the nearest int, halves away from zero; null if out of range."""
    r = F.round(_col(c), 0)
    return F.when(r.between(_INT_MIN, _INT_MAX), r.cast("int"))
