"""Date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import col

SECONDS_PER_DAY = 86400

# The collector fetches posts from 00:00:00 UTC this many days before the
# first round up to 23:59:59 UTC on its eve.
COLLECTION_LEAD_DAYS = 62


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """00:00:00 UTC on a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("bigint") * SECONDS_PER_DAY)


def collection_window(first_round: str | Column, lead_days: int = COLLECTION_LEAD_DAYS) -> tuple[Column, Column]:
    """(start, end) instants of an election's collection window, both included."""
    day = F.unix_date(col(first_round)).cast("bigint")
    start = F.timestamp_seconds((day - lead_days) * SECONDS_PER_DAY)
    end = F.timestamp_seconds(day * SECONDS_PER_DAY - 1)
    return start, end


def completed_years(birth: str | Column, as_of: str | Column) -> Column:
    """Age in completed years: year difference, less one before the birthday.

    Compares (month, day) pairs, so someone born on 29 February is not a year
    older on 28 February.
    """
    birth, as_of = col(birth), col(as_of)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return (F.year(as_of) - F.year(birth) - before_birthday.cast("int")).cast("int")


def truncate_to_second(ts: str | Column) -> Column:
    return F.date_trunc("second", col(ts))
