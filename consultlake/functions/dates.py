"""Lenient listing dates.

Portals send dates as ISO dates, timestamps with offsets, slashed or unpadded dates and junk. A value
counts as a date when, after leading white space, it starts with a year-first calendar date followed
by the end of the text, a 'T' or white space. The offset of a timestamp is never applied: the day
as written is the day meant. Anything else, including impossible days, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day at the start of the text, then end, 'T' or white space.
YEAR_FIRST_DATE = r"^\s*([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(?:[T\s]|$)"


def lenient_date(text: Column) -> Column:
    """Parse ``text`` to a date by the rule above; null when it does not hold."""
    year = F.regexp_extract(text, YEAR_FIRST_DATE, 1)
    month = F.regexp_extract(text, YEAR_FIRST_DATE, 2)
    day = F.regexp_extract(text, YEAR_FIRST_DATE, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "", iso.try_cast("date"))
