"""Climate reports and forecasts against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from skyledger import jobs
from skyledger.operators import climate

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cells(spark, data_root, request):
    """The folder, and for each location its place and by code its values by date."""
    values, places = defaultdict(lambda: defaultdict(dict)), {}
    for r in jobs.wide_daily_job(spark, f"{data_root}/{request.param}").collect():
        places[r[0]] = (r[1], r[2])
        for code, v in list(r.asDict().items())[4:]:
            if v is not None and v != -999:
                values[r[0]][code][r[3]] = v
    return f"{data_root}/{request.param}", places, values


def spell(days, wanted):
    best = run = 0
    last = None
    for d in sorted(days):
        run = (run + 1 if last == d - DAY else 1) if wanted(days[d]) else 0
        best, last = max(best, run), d
    return best


def test_climate_indices(spark, cells):
    tables_dir, places, values = cells
    expected = {}
    for place, by_code in values.items():
        three = [by_code.get(c, {}) for c in (climate.LOWEST, climate.HIGHEST, climate.RAIN)]
        for year in {d.year for days in three for d in days}:
            low, high, rain = ({d: v for d, v in days.items() if d.year == year} for days in three)
            count = lambda days, f: sum(map(f, days.values())) if days else None
            fives = [sum(rain[d - i * DAY] for i in range(4, -1, -1)) for d in rain if all(d - i * DAY in rain for i in range(5))]
            expected[place, *places[place], year] = (
                count(low, lambda v: v < 0), count(low, lambda v: v > 20), count(high, lambda v: v < 0), count(high, lambda v: v > 25),
                max(rain.values(), default=None), pytest.approx(max(fives)) if fives else None,
                spell(rain, lambda v: v < 1) if rain else None, spell(rain, lambda v: v >= 1) if rain else None,
            )
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.climate_indices_job(spark, tables_dir).collect()}
    assert got == expected and got


def test_daily_anomalies(spark, cells):
    tables_dir, _, values = cells
    got = jobs.daily_anomalies_job(spark, tables_dir).collect()
    assert len(got) == len({(r.location_id, r.date, r.variable_code) for r in got}) == sum(len(d) for v in values.values() for d in v.values())
    for r in got:
        days = values[r.location_id][r.variable_code]
        assert r.value == days[r.date]
        if (r.date.month, r.date.day) not in ((1, 3), (2, 28), (2, 29), (3, 5), (7, 1), (12, 29)):
            continue  # the slow version is for a few days of each year
        near = []
        for year in range(2014, 2032):
            if year != r.date.year:
                day = min(r.date.day, calendar.monthrange(year, r.date.month)[1])
                near += [days[d] for i in range(-7, 8) if (d := dt.date(year, r.date.month, day) + i * DAY) in days]
        assert r.n_normal == len(near)
        assert (r.normal, r.anomaly) == ((pytest.approx(np.mean(near)), pytest.approx(r.value - np.mean(near), abs=1e-9)) if near else (None, None))


def test_forecasts_cover_two_weeks(spark, cells):
    tables_dir, places, values = cells
    got = jobs.forecast_temperature_job(spark, tables_dir).collect()
    expected = {}
    for place, by_code in values.items():
        if days := by_code.get(climate.MEAN):
            for issued in (max(days) - 7 * DAY, max(days)):
                expected |= {(place, *places[place], issued, issued + i * DAY): days.get(issued + i * DAY) for i in range(1, 8)}
    assert {tuple(r)[:5]: r.actual for r in got} == expected and len(got) == len(expected)
    assert all(r.forecast is not None and np.isfinite(r.forecast) for r in got)


def test_forecasts_beat_repeating_the_latest_value(spark, data_root):
    tables_dir, history = f"{data_root}/sf0.1", defaultdict(dict)
    for r in jobs.filter_by_variable_job(spark, tables_dir, [climate.MEAN]).where("value <> -999").select("location_id", "date", "value").collect():
        history[r[0]][r[1]] = r[2]
    errors = []
    for r in jobs.forecast_temperature_job(spark, tables_dir).collect():
        before = [d for d in history[r.location_id] if d <= r.issued_on] if r.actual is not None else []
        if before:
            errors.append((abs(r.forecast - r.actual), abs(history[r.location_id][max(before)] - r.actual)))
    forecast, repeated = np.mean(errors, 0)
    assert len(errors) > 700 and forecast < 0.85 * repeated, (forecast, repeated)


def test_a_forecast_ignores_what_came_after_it():
    days = np.arange(18000, 19000)
    values = 10 + 8 * np.sin(2 * np.pi * days / 365) + np.random.default_rng(0).normal(0, 1, 1000)
    changed = np.where(days > 18900, 1e6, values)
    assert (climate.forecast_week(days, values, 18900) == climate.forecast_week(days, changed, 18900)).all()
    for n in (0, 1, 2, 40):
        assert np.isfinite(climate.forecast_week(days[:n], values[:n], 18100)).all()
