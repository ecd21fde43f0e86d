"""Screening, value histories, withdrawn deliveries and late variables against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

import brute
from builders import CODES, T0, TableSet, body
from helpers import norm
from skyledger import jobs
from skyledger.operators import screening
from skyledger.sources.tables import Tables

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, data_root):
    """The folder, its catalogue codes, the verdict on each payload and the stored values."""
    tables_dir = f"{data_root}/{request.param}"
    con, codes, payloads, listed, stored_locations = brute.load_inputs(tables_dir)
    return tables_dir, codes, payloads, brute.assess(payloads, codes, listed | stored_locations), brute.stored_values(con)


def rules_broken(day):
    t, amounts = [day[c] for c in screening.TEMPERATURES], [day[c] for c in screening.AMOUNTS]
    above = lambda a, b: a is not None and b is not None and a > b
    low, mean, high = day["temperature_2m_min"], day["temperature_2m_mean"], day["temperature_2m_max"]
    broken = {
        "absolute_zero": any(above(-273.15, v) for v in t),
        "temperature_order": above(low, mean) or above(low, high) or above(mean, high),
        "negative": any(above(0, v) for v in amounts),
        "rain_above_total": above(day["rain_sum"], day["precipitation_sum"]),
        "sunshine_above_day": above(day["sunshine_duration"], 86400),
    }
    return [name for name, found in broken.items() if found]


def test_screening(spark, loaded):
    tables_dir, codes, _, assessed, _ = loaded
    expected = {}
    for pid, ((_, city, country, fetched, _, _), stage, times, values) in assessed.items():
        if stage in (None, "resolve"):
            for pos, day in enumerate(times):
                if found := rules_broken({c: values[c][pos] for c in codes}):
                    expected[pid, pos] = norm((city, country, fetched, day, found))
    got = jobs.screen_measurements_job(spark, tables_dir).collect()
    assert {tuple(r)[:2]: norm(tuple(r)[2:]) for r in got} == expected and len(got) == len(expected) > 0


def test_each_rule_is_found(spark):
    day = {"temperature_2m_min": [3.0, None, 1.0], "temperature_2m_max": [2.0, -300.0, 2.0], "rain_sum": [2.0, None, 0.0], "precipitation_sum": [1.0, -1.0, 0.0], "sunshine_duration": [86401.0, None, 86400.0]}
    tables = TableSet(spark).locations(("A", "X")).payloads((1, "A", "X", T0, body(["2024-01-01"] * 3, {c: day.get(c, [None] * 3) for c in CODES}), None))
    got = {r.pos: r.problems for r in jobs.screen_measurements_job(spark, tables.dir).collect()}
    assert got == {0: ["temperature_order", "rain_above_total", "sunshine_above_day"], 1: ["absolute_zero", "negative"]}


def test_measurement_history(spark, loaded):
    tables_dir, codes, _, assessed, _ = loaded
    fetched_values = defaultdict(dict)  # by key, what is known after each fetch time
    for pid, ((_, city, country, fetched, _, _), stage, times, values) in sorted(assessed.items()):
        if stage is None:
            for code in codes:
                for day, value in zip(times, values[code]):
                    if value is not None:
                        fetched_values[city, country, day, code][fetched] = value
    expected = set()
    for key, states in fetched_values.items():
        changes = []
        for at, value in sorted(states.items()):
            if not changes or changes[-1][0] != value:
                changes.append((value, at))
        for (value, at), (_, until) in zip(changes, [*changes[1:], (None, None)]):
            expected.add((*key, *norm((value, at, until))))
    got = [(*tuple(r)[:4], *norm(tuple(r)[4:])) for r in jobs.measurement_history_job(spark, tables_dir).collect()]
    assert set(got) == expected and len(got) == len(expected) > 0


def state(key, stored, best):
    """The value and load time that a key has after a merge."""
    if key in best and (key not in stored or stored[key][1] <= best[key][2]):
        return best[key][1:]
    return stored.get(key)


@pytest.mark.parametrize("period", [("2022-04-01", "2022-04-30"), ("2000-01-01", "2100-01-01")])
def test_withdrawn_payloads(spark, loaded, period):
    tables_dir, codes, _, assessed, stored = loaded
    first, last = map(dt.date.fromisoformat, period)
    others = {pid: a for pid, a in assessed.items() if not first <= a[0][3].astimezone(dt.timezone.utc).date() <= last} if first.year > 2000 else {}
    everything, rest = brute.best_values(assessed, codes), brute.best_values(others, codes)
    expected = {}
    for key in everything:
        before, after = state(key, stored, everything), state(key, stored, rest)
        if before != after:
            expected[key] = norm((*before, *(after or (None, None)), after is None))
    got = jobs.withdraw_payloads_job(spark, tables_dir, *period).collect()
    assert {tuple(r)[:4]: norm(tuple(r)[4:]) for r in got} == expected and len(got) == len(expected)
    assert expected or first.year > 2000


def test_a_variable_is_added_later(spark, loaded):
    tables_dir, codes, payloads, _, _ = loaded
    code = "precipitation_hours"
    con, _, _, listed, stored_locations = brute.load_inputs(tables_dir)
    known = brute.assess(payloads, [*codes, code], listed | stored_locations)
    expected = {key[:3]: norm(best[1:]) for key, best in brute.best_values(known, [*codes, code]).items() if key[3] == code}
    got = jobs.add_variable_job(spark, tables_dir).collect()
    assert {tuple(r)[:3]: norm((r.value, r.loaded_at)) for r in got} == expected and len(got) == len(expected)
    assert len({r.variable_id for r in got}) <= 1
