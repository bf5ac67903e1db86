"""Parsing of the raw movement time text.

A movement time is valid when it is a real calendar date and time written as
``year/month/day hour:minute:second`` or ``year-month-day hour:minute:second``:
a four-digit year, one or two digits for every other field, the same
separator between the date fields, one blank before the time, and nothing
before or after.  ``2018/9/27 9:07:51``, ``2018/09/27 09:07:51`` and
``2018-09-27 09:07:51`` are valid; ``2018/9/27``, ``2021/2/30 1:00:00``,
``2018/9/27 25:61:00`` and ``N/A`` are not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid time text; the calendar check is left to the date parser.
MOVEMENT_TIME_SHAPE = r"^[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

_SLASH_FORMAT = "yyyy/M/d H:m:s"
_DASH_FORMAT = "yyyy-M-d H:m:s"


def movement_date(text: Column) -> Column:
    """Calendar date of a movement time text, or null when the text is invalid.

    A single regular expression checks the shape; Spark's strict date parser
    then rejects impossible dates and times such as ``2021/2/30`` or
    ``25:61:00``.  No time zone is involved.
    """
    slash = F.substring(text, 5, 1) == F.lit("/")
    parsed = F.when(slash, F.try_to_date(text, _SLASH_FORMAT)).otherwise(
        F.try_to_date(text, _DASH_FORMAT))
    return F.when(text.rlike(MOVEMENT_TIME_SHAPE), parsed)


def movement_month(text: Column) -> Column:
    """First day of the month of a movement time text, or null when invalid."""
    return F.trunc(movement_date(text), "month")


def month_text(month: Column) -> Column:
    """A month written ``yyyy/MM`` as the history table stores it."""
    return F.date_format(month, "yyyy/MM")
