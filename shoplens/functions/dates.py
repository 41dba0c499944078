"""Date and integer parsing for hand-typed text columns.

Every function returns a Spark ``Column`` built from built-in expressions, so
parsing stays inside whole-stage code generation and never leaves the JVM.
Bad input gives NULL rather than an error, whatever the session's ANSI flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col

# The shop's invoice timestamp, e.g. "06-09-2009 9.26" (hour not padded).
INVOICE_DATE_FORMAT = "dd-MM-yyyy H.mm"
# Typed event dates, month first, e.g. "4/5/2020" or "04/05/2020".
MONTH_DAY_YEAR_FORMAT = "M/d/y"

# Spark's parser takes more digits and signs than the invoice format shows.
_SHAPES = {INVOICE_DATE_FORMAT: r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}\.[0-9]{2}\z"}
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_MONTH_DAY_YEAR_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]+\z"


def _shaped(col: Column | str, fmt: str) -> Column:
    """The text, or NULL where it does not look like the format."""
    c = as_col(col)
    return F.when(c.rlike(_SHAPES[fmt]), c) if fmt in _SHAPES else c


def parse_timestamp(col: Column | str) -> Column:
    """Read the shop's invoice timestamp into ``timestamp_ntz``; NULL if the text is not one.

    The wall-clock time is kept as written, whatever the session time zone.
    It is built from its fields, as Spark has no pattern parser for this type
    that gives NULL for a time that does not exist.
    """
    c = as_col(col)
    day, month, year = F.substring(c, 1, 2), F.substring(c, 4, 2), F.substring(c, 7, 4)
    hour, minute = F.substring_index(F.substring(c, 12, 5), ".", 1), F.substring(c, -2, 2)
    fields = [part.cast("int") for part in (year, month, day, hour, minute)]
    return F.when(c.rlike(_SHAPES[INVOICE_DATE_FORMAT]), F.try_make_timestamp_ntz(*fields, F.lit(0)))


def strictly(parsed: Column, source: Column | str, what: str) -> Column:
    """Fail the job when non-NULL ``source`` text parses to NULL, instead of returning NULL."""
    src = as_col(source)
    message = F.concat(F.lit(f"cannot read {what}: "), src)
    return F.when(src.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_date(col: Column | str, fmt: str = INVOICE_DATE_FORMAT, strict: bool = False) -> Column:
    """Parse text with a datetime pattern and keep the calendar date.

    Spark's pattern parser is strict: surrounding spaces, other layouts and
    impossible dates (30 February) give NULL, or fail the job when
    ``strict`` is set. The result does not depend on the session's ANSI mode.
    """
    parsed = F.try_to_date(_shaped(col, fmt), fmt)
    return strictly(parsed, col, f"a date as {fmt}") if strict else parsed


def parse_month_day_year(col: Column | str) -> Column:
    """Parse ``M/d/y`` text where month and day have one or two digits.

    The year is taken as written, so ``4/5/20`` is the year 20. Any other
    shape (ISO dates, padding spaces, empty text) gives NULL.
    """
    c = as_col(col)
    return F.when(c.rlike(_MONTH_DAY_YEAR_SHAPE), F.try_to_date(c, MONTH_DAY_YEAR_FORMAT))


def read_int(col: Column | str, strict: bool = False) -> Column:
    """Read text as an int: spaces trimmed, then an optional sign and digits only.

    ``"06"`` gives 6; ``""``, ``"NA"``, ``"1981.0"`` and values outside the int
    range give NULL, or fail the job when ``strict`` is set.
    """
    t = F.trim(as_col(col))
    parsed = F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("int"))
    return strictly(parsed, col, "an integer") if strict else parsed


def expand_two_digit_year(year: Column | str, pivot: int = 21) -> Column:
    """Turn a short year into a four-digit one around ``pivot``.

    Below the pivot the year is in the 2000s, from the pivot to 99 in the
    1900s, and anything from 100 up is kept. NULL stays NULL.
    """
    y = as_col(year)
    return (
        F.when(y < pivot, y + 2000)
        .when(y < 100, y + 1900)
        .otherwise(y)
        .cast("int")
    )


def date_from_parts(day: Column | str, month: Column | str, year: Column | str) -> Column:
    """The calendar date of integer day, month and year; NULL when it does not exist."""
    ts = F.try_make_timestamp_ntz(
        years=as_col(year),
        months=as_col(month),
        days=as_col(day),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return ts.cast("date")


def month_start(date: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_col(date), "month")
