"""Expressions for the year and month formats used by the feeds. Invalid periods parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.base import ColumnOrName, as_column

_PERIOD_PATTERNS = {
    "monthly": r"\A[1-9]\d{3}-(?:0[1-9]|1[0-2])\z",
    "annual": r"\A[1-9]\d{3}\z",
}
_MONTH_CODE_PATTERN = r"\A\d{4}M(?:0?[1-9]|1[0-2])\z"


def is_valid_period(text: ColumnOrName, frequency: str = "monthly") -> Column:
    """Check that the text is exactly ``YYYY-MM`` (monthly) or ``YYYY`` (annual), with a year of 1000 or later."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(_PERIOD_PATTERNS[frequency])


def parse_period(text: ColumnOrName, frequency: str = "monthly") -> Column:
    """Parse a ``YYYY-MM`` or ``YYYY`` period into its start date."""
    text = as_column(text)
    return F.when(is_valid_period(text, frequency), text.try_cast("date"))


def parse_month_code(text: ColumnOrName) -> Column:
    """Parse a month code such as ``1960M01`` or ``1960M1`` into the first day of that month."""
    text = as_column(text)
    return F.when(
        text.rlike(_MONTH_CODE_PATTERN), F.translate(text, "M", "-").try_cast("date")
    )


def parse_digits(text: ColumnOrName, num_digits: int) -> Column:
    """Parse a string of exactly ``num_digits`` ASCII digits as an integer."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A\d{{{num_digits}}}\z"), text.try_cast("int"))


def parse_year(text: ColumnOrName) -> Column:
    return parse_digits(text, 4)


def starts_with_year(period: ColumnOrName) -> Column:
    period = as_column(period)
    return period.isNotNull() & period.rlike(r"\A\d{4}")


def year_prefix(period: ColumnOrName) -> Column:
    """Extract the year from the first four characters of a period, ignoring the rest."""
    return F.when(starts_with_year(period), F.substring(period, 1, 4).try_cast("int"))


def year_from_yyyymm(yyyymm: ColumnOrName) -> Column:
    """Extract the year from an integer ``YYYYMM`` code. The month is not validated, as 13 denotes an annual value."""
    return (as_column(yyyymm) / 100).cast("int")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month number, so that month differences can be computed by subtraction."""
    return F.year(date) * 12 + F.month(date)


def count_distinct_months(date: ColumnOrName) -> Column:
    """Count distinct months within one year, using a bitmask aggregate to avoid the shuffle of a distinct count."""
    month_bit = F.call_function("shiftleft", F.lit(1), F.month(date))
    return F.coalesce(F.bit_count(F.bit_or(month_bit)), F.lit(0))


def period_start_date(year: ColumnOrName, month: ColumnOrName | None = None) -> Column:
    """Return the first day of the year, or of the given month in that year."""
    return F.make_date(year, F.lit(1) if month is None else month, F.lit(1))


def hours_in_year(year: ColumnOrName) -> Column:
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))) * 24


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def year_spine(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Return an array of every ``step``-th year whose 1 January is in ``[start, end]``, or null if there is none."""
    first_year = F.year(F.date_sub(start, 1)) + 1
    last_year = F.year(end)
    return F.when(
        first_year <= last_year, F.sequence(first_year, last_year, F.lit(step))
    )


def year_to_period_keys(year: ColumnOrName) -> dict[str, Column]:
    """Convert a year to the other key formats used by the feeds: start date, ``YYYY`` and ``YYYY-12``."""
    year_text = F.lpad(as_column(year).cast("string"), 4, "0")
    return {
        "year_start": period_start_date(year),
        "year_text": year_text,
        "december_key": F.concat(year_text, F.lit("-12")),
    }
