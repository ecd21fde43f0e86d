"""Plain-Python versions of the payload rules, row by row, to test the Spark jobs.

They read the same Parquet tables with DuckDB and apply each rule literally:
json.loads per body, loops over arrays, dictionaries for the merge.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from helpers import duck

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
CAL_LO, CAL_HI = dt.date(2015, 1, 1), dt.date(2030, 12, 31)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse(body, error, codes):
    """(reason or None, time list, {code: values}) for one payload row."""
    if error is not None:
        return "fetch", None, None
    if body is None:
        return "body", None, None
    try:
        j = json.loads(body)
    except ValueError:
        return "json", None, None
    if not isinstance(j, dict):
        return "json", None, None
    if not is_number(j.get("latitude")) or not is_number(j.get("longitude")):
        return "coords", None, None
    if not isinstance(j.get("timezone"), str):
        return "timezone", None, None
    daily = j.get("daily")
    if not isinstance(daily, dict) or not isinstance(daily.get("time"), list):
        return "daily", None, None
    for c in codes:
        if not isinstance(daily.get(c), list):
            return "array", None, None
    times = []
    for t in daily["time"]:
        if not isinstance(t, str) or not DATE.match(t):
            return "date", None, None
        try:
            times.append(dt.date.fromisoformat(t))
        except ValueError:
            return "date", None, None
    values = {}
    for c in codes:
        out = []
        for v in daily[c]:
            if v is None:
                out.append(None)
            elif is_number(v):
                out.append(float(v))
            elif isinstance(v, str) and NUMBER.match(v):
                out.append(float(v))
            else:
                return "value", None, None
        values[c] = out
    return None, times, values


def load_inputs(tables_dir):
    con = duck(tables_dir)
    codes = [r[0] for r in con.execute("SELECT code FROM variable_catalog ORDER BY catalog_pos").fetchall()]
    payloads = con.execute(
        "SELECT payload_id, city, country, fetched_at, body, error FROM payloads"
    ).fetchall()
    listed = {(r[0], r[1]) for r in con.execute("SELECT city, country FROM location_list").fetchall()}
    stored_locs = {(r[0], r[1]) for r in con.execute("SELECT city, country FROM dim_location").fetchall()}
    return con, codes, payloads, listed, stored_locs


def assess(payloads, codes, known_locations):
    """payload_id -> (row, stage, times, values); duplicates keep one copy."""
    out = {}
    for row in payloads:
        pid, city, country, fetched_at, body, error = row
        reason, times, values = parse(body, error, codes)
        if reason == "fetch":
            stage = "fetch"
        elif reason is not None:
            stage = "parse"
        elif any(len(values[c]) != len(times) for c in codes):
            stage = "validate"
        elif (city, country) not in known_locations:
            stage = "resolve"
        elif any(
            (t < CAL_LO or t > CAL_HI) and any(values[c][i] is not None for c in codes)
            for i, t in enumerate(times)
        ):
            stage = "resolve"
        else:
            stage = None
        out[pid] = (row, stage, times, values)
    return out


def stored_values(con):
    """(city, country, date, code) -> (value, loaded_at) of the latest stored row."""
    stored = {}
    rows = con.execute(
        """
        SELECT l.city, l.country, f.date_id, v.code, f.value, f.loaded_at
        FROM fact_weather_daily f
        JOIN dim_location l USING (location_id)
        JOIN dim_variable v USING (variable_id)
        """
    ).fetchall()
    for city, country, date_id, code, value, loaded_at in rows:
        key = (city, country, dt.date(date_id // 10000, date_id // 100 % 100, date_id % 100), code)
        rank = (loaded_at, value is not None, value if value is not None else -math.inf)
        if key not in stored or rank > stored[key][0]:
            stored[key] = (rank, value, loaded_at)
    return {key: row[1:] for key, row in stored.items()}


def best_values(assessed, codes, window=None):
    """(city, country, date, code) -> (order, value, fetched_at) of the best candidate."""
    best = {}
    for pid, (row, stage, times, values) in assessed.items():
        if stage is not None:
            continue
        _, city, country, fetched_at, _, _ = row
        for c in codes:
            for pos, (t, v) in enumerate(zip(times, values[c])):
                if v is None or (window and not (window[0] <= t <= window[1])):
                    continue
                key = (city, country, t, c)
                order = (fetched_at, pid, pos)
                if key not in best or order > best[key][0]:
                    best[key] = (order, v, fetched_at)
    return best
