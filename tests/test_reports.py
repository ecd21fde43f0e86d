"""Retries, late revisions, the calendar and the flat table against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

import brute
from builders import CODES, T0, TableSet, body
from helpers import duck, norm
from skyledger import jobs
from skyledger.operators import revisions
from skyledger.sources.tables import Tables

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_retries_cover_exactly_the_missing_days(spark, tables_dir):
    con, codes, payloads, listed, _ = brute.load_inputs(tables_dir)
    ranges = {r[0]: r[1:] for r in con.execute("SELECT payload_id, start_date, end_date FROM payloads").fetchall()}
    asked, delivered = set(), set()
    for pid, ((_, city, country, *_), stage, times, _) in brute.assess(payloads, codes, listed).items():
        if stage is None:
            delivered |= {(city, country, day) for day in times}
        elif (city, country) in listed:
            first, last = max(ranges[pid][0], brute.CAL_LO), min(ranges[pid][1], brute.CAL_HI)
            asked |= {(city, country, first + i * DAY) for i in range((last - first).days + 1)}
    missing = asked - delivered
    starts = sorted(x for x in missing if (x[0], x[1], x[2] - DAY) not in missing)
    ends = sorted(x for x in missing if (x[0], x[1], x[2] + DAY) not in missing)
    got = jobs.plan_retries_job(spark, tables_dir).collect()
    assert sorted((r.city, r.country, r.start_date, r.end_date) for r in got) == [(*a[:2], str(a[2]), str(b[2])) for a, b in zip(starts, ends)]
    assert all(r.daily == ",".join(codes) for r in got)


@pytest.mark.parametrize("block", [1, 50, revisions.BLOCK])
def test_late_revisions(spark, tables_dir, block, monkeypatch):
    monkeypatch.setattr(revisions.late_revisions, "__defaults__", (block,))
    con, codes, payloads, listed, stored_locations = brute.load_inputs(tables_dir)
    stored, state, expected = brute.stored_values(con), {}, {}
    arrived = sorted(brute.assess(payloads, codes, listed | stored_locations).items())
    for pid, ((_, city, country, fetched, _, _), stage, times, values) in arrived:
        if stage is not None:
            continue
        for code in codes:
            for day, value in {d: v for d, v in zip(times, values[code]) if v is not None}.items():
                key = (city, country, day, code)
                newest = max((x for x in (state.get(key, (None,))[0], stored.get(key, (None, None))[1]) if x), default=None)
                if newest is not None and newest > fetched:
                    n, late = expected.get(key, (0, None))
                    expected[key] = (n + 1, max(late or (fetched, pid, value), (fetched, pid, value)))
                state[key] = max(state.get(key, (fetched, pid, value)), (fetched, pid, value))
    rows = {}
    for key, (n, (late_at, _, late_value)) in expected.items():
        fetched, _, value = state[key]
        if key in stored and stored[key][1] > fetched:
            value, fetched = stored[key]
        rows[key] = norm((value, fetched, n, late_value, late_at))
    got = {tuple(r)[:4]: norm(tuple(r)[4:]) for r in jobs.late_revisions_job(spark, tables_dir).collect()}
    assert got == rows and rows


def test_the_calendar_is_completed_and_audited(spark, data_root):
    stored = {r[0]: r for r in duck(f"{data_root}/sf0.001").execute(f"SELECT * FROM read_parquet('{data_root}/sf0.001/stored_calendar.parquet')").fetchall()}
    names = ["date", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "is_weekend"]

    def right(d):
        weekday = d.isoweekday() % 7
        return (d, d.year, (d.month + 2) // 3, d.month, calendar.month_name[d.month], d.day, weekday, calendar.day_name[d.weekday()], weekday in (0, 6))

    expected, day = {}, dt.date(2015, 1, 1)
    while day <= dt.date(2030, 12, 31):
        expected[int(day.strftime("%Y%m%d"))] = (*right(day), True, [])
        day += DAY
    for date_id, row in stored.items():
        values = right(dt.datetime.strptime(str(date_id), "%Y%m%d").date())
        expected[date_id] = (*row[1:], False, [n for n, a, b in zip(names, row[1:], values) if a != b])
    got = jobs.calendar_dimension_job(spark, f"{data_root}/sf0.001").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(row[-1] for row in expected.values())


def test_the_flat_table_has_one_row_per_day(spark, tables_dir):
    cells, places = {}, {}
    days = set()
    for r in jobs.star_join_job(spark, tables_dir).collect():
        if r.variable_code in CODES:
            key, rank = (r.location_id, r.date, r.variable_code), (r.loaded_at, r.value is not None, r.value or 0.0)
            if key not in cells or rank > cells[key][0]:
                cells[key] = rank, r.value
            places[r.location_id] = (r.city, r.country)
            days.add((r.location_id, r.date))
    expected = {(i, *places[i], d): tuple(cells.get((i, d, c), (None, None))[1] for c in CODES) for i, d in days}
    got = jobs.wide_daily_job(spark, tables_dir)
    assert got.columns == ["location_id", "city", "country", "date", *CODES]
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == expected


def test_throughput_is_measured_on_the_busiest_fetch_day(spark):
    later = T0 + DAY
    times = [str(T0.date()), str(later.date())]
    values = {CODES[0]: [1.0, 2.0]}
    rows = [(i, "A", "X", at, body(times, values), None) for i, at in enumerate([T0, later, T0, later])] + [(9, "A", "X", later, None, "HTTP 500")]
    tables = TableSet(spark).locations(("A", "X")).payloads(*rows)
    r = jobs.load_throughput_job(spark, tables.dir).first()
    assert (r.as_of, r.payloads, r.merged) == (later.date(), 3, 2) and r.seconds > 0 and r.merged_per_second == r.merged / r.seconds
    assert jobs.load_throughput_job(spark, TableSet(spark).locations(("A", "X")).dir).count() == 0
