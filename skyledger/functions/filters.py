"""Predicates of the measurement filters (city, variable code, date bounds).

Every filter is optional: None or an empty list means "not given" and keeps
every row. The predicates are plain column expressions, so Catalyst pushes
them into the dimension scans and the fact scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import as_date, date_literal_key


def city_matches(city: Column, cities: Sequence[str] | None) -> Column | None:
    """lower(city) equals the lower-case form of one of the names.

    Both sides are lower-cased by Spark so that the case mapping is the same
    Unicode mapping on both. Accents, spaces and Unicode form still matter.
    """
    if not cities:
        return None
    return F.lower(city).isin([F.lower(F.lit(c)) for c in cities])


def code_matches(code: Column, codes: Sequence[str] | None) -> Column | None:
    """Exact, case-sensitive membership of the variable code."""
    if not codes:
        return None
    return code.isin(list(codes))


def date_within(date: Column, start: dt.date | str | None, end: dt.date | str | None) -> Column | None:
    """Inclusive, independent lower and upper bounds on a date column."""
    preds = []
    start, end = as_date(start), as_date(end)
    if start is not None:
        preds.append(date >= F.lit(start))
    if end is not None:
        preds.append(date <= F.lit(end))
    return all_of(preds)


def date_id_within(date_id: Column, start, end) -> Column | None:
    """The same bounds on the yyyyMMdd key, so they reach the fact scan."""
    preds = []
    start, end = as_date(start), as_date(end)
    if start is not None:
        preds.append(date_id >= F.lit(date_literal_key(start)))
    if end is not None:
        preds.append(date_id <= F.lit(date_literal_key(end)))
    return all_of(preds)


def all_of(preds: Sequence[Column | None]) -> Column | None:
    preds = [p for p in preds if p is not None]
    if not preds:
        return None
    return reduce(lambda a, b: a & b, preds)


def any_of(preds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def keep(df, pred: Column | None):
    return df if pred is None else df.where(pred)
