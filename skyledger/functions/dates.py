"""Date keys and calendar attributes as column expressions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column) -> Column:
    """yyyyMMdd of a date as an int (the fact's date_id)."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_key(date_id: Column) -> Column:
    """yyyyMM of a date_id (the fact's partition column)."""
    return (date_id / 100).cast("int")


def date_literal_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accepts a date or an ISO yyyy-MM-dd string; raises ValueError otherwise."""
    if value is None or isinstance(value, dt.date):
        return value
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value, re.ASCII):
        raise ValueError(f"not a yyyy-MM-dd date: {value!r}")
    return dt.date.fromisoformat(value)
