"""Time bucketing on epoch seconds, independent of the session time zone.

Both roundings work on whole seconds since 1970-01-01 00:00 UTC and return a DATE, so
they give the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-04, the first Sunday after the epoch, is day 3.
FIRST_SUNDAY_DAY = 3


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a TIMESTAMP, or the value itself when it is already numeric."""
    return F.unix_seconds(ts)


def nearest_sunday(seconds: Column) -> Column:
    """The Sunday 00:00 UTC nearest to ``seconds``; exactly half a week goes to the later Sunday.

    With s counted from the first Sunday, the nearest Sunday has index
    floor((s + 3.5 days) / 7 days); shifting the origin back to the epoch gives
    floor((seconds + 12 h) / 1 week). ``pmod`` keeps the floor exact for negative times.
    """
    shifted = seconds + F.lit(SECONDS_PER_DAY // 2)
    week_index = (shifted - F.pmod(shifted, F.lit(SECONDS_PER_WEEK))) / F.lit(SECONDS_PER_WEEK)
    return F.date_from_unix_date((F.lit(FIRST_SUNDAY_DAY) + F.lit(7) * week_index).cast("int"))


def nearest_new_year(seconds: Column) -> Column:
    """The 1 January 00:00 UTC nearest to ``seconds``; a tie goes to the later New Year.

    Year lengths differ, so the two candidate New Years are compared directly.
    """
    day = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    year = F.year(F.date_from_unix_date(day))
    start = F.make_date(year, F.lit(1), F.lit(1))
    nxt = F.make_date(year + 1, F.lit(1), F.lit(1))
    start_s = F.unix_date(start).cast("long") * SECONDS_PER_DAY
    next_s = F.unix_date(nxt).cast("long") * SECONDS_PER_DAY
    return F.when(seconds - start_s < next_s - seconds, start).otherwise(nxt)


def week_of(ts: Column) -> Column:
    """Nearest-Sunday week of a TIMESTAMP column."""
    return nearest_sunday(epoch_seconds(ts))


def year_of(ts: Column) -> Column:
    """Nearest-New-Year bucket of a TIMESTAMP column."""
    return nearest_new_year(epoch_seconds(ts))
