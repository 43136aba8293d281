"""Date expressions. Weeks run from Monday to Sunday, and results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName
from careledger.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def week_starts_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the Mondays from ``start`` to ``end`` inclusive, or null if there are none."""
    first_monday = week_start(F.date_add(start, 6))
    return F.when(
        F.datediff(end, first_monday) >= 0,
        F.sequence(first_monday, end, F.expr("INTERVAL 7 DAYS")),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), MICROS_PER_DAY))


def week_label(day: ColumnOrName) -> Column:
    """The day's Monday and Sunday, such as ``2024-12-30/2025-01-05``."""
    monday = week_start(day)
    return F.concat(
        monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string")
    )


def iso_year_week(day: ColumnOrName) -> Column:
    """Return the ISO week-year and week as one integer, such as 202501 for 2024-12-30."""
    return F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)


def month_label(day: ColumnOrName) -> Column:
    """Format the date as month and year, such as ``Sep 2024``."""
    return F.date_format(day, "MMM yyyy")


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the clean layer's calendar columns keyed by name, for use with ``withColumns``."""
    return {
        "month": F.month(day),
        "month_name": F.monthname(day),
        "year": F.year(day),
        "week": week_label(day),
        "quarter": F.quarter(day),
        "day_of_week": F.date_format(day, "EEEE"),
    }


def days_since(day: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from ``day`` to the reporting date, negative if ``day`` is later."""
    return F.datediff(F.lit(as_of), day)


def age_at(dob: ColumnOrName, as_of: date | Column) -> Column:
    """Return age in whole 365-day periods rather than calendar years, matching the patient register."""
    return F.floor(days_since(dob, as_of) / 365).cast("int")


def lead_time(appointment_date: ColumnOrName, booking_date: ColumnOrName) -> Column:
    """Return the number of days from the booking to the appointment."""
    return F.datediff(appointment_date, booking_date)
