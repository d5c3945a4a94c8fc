"""Date expressions whose results do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DAY_FIRST_FORMAT = "d.M.yyyy[ H-m-s]"


def parse_iso_day(text: Column) -> Column:
    """Parse a date in strict yyyy-mm-dd format, returning null for invalid input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first(text: Column) -> Column:
    """Parse ``31.12.2023`` or ``31.12.2023 18-30-00`` as a timestamp without time zone."""
    return F.to_timestamp_ntz(text, F.lit(_DAY_FIRST_FORMAT))


def date_or_today(value: date | None) -> Column:
    """Return ``value`` as a literal column, or the current date if it is None."""
    return F.current_date() if value is None else F.lit(value)


def start_of_day(date_col: Column) -> Column:
    """Return a date's midnight timestamp. Comparing against it allows predicate pushdown."""
    return date_col.cast("timestamp_ntz")


def whole_years(start: Column, end: Column) -> Column:
    """Count completed years from ``start`` to ``end``, truncated toward zero.

    A year that starts on 29 February is complete on 1 March of a non-leap year.
    """
    return ((_to_yyyymmdd(end) - _to_yyyymmdd(start)) / 10_000).cast("int")


def is_valid_on(start: Column, end: Column, as_of_date: Column) -> Column:
    """Check whether a date is within an inclusive range. A null ``end`` means open-ended."""
    return (start.cast("date") <= as_of_date) & (
        end.isNull() | (end.cast("date") >= as_of_date)
    )


def _to_yyyymmdd(date_col: Column) -> Column:
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
