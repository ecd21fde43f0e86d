"""The load and query rules on small tables built here.

Payload bodies, cities and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import CODES, T0, TableSet, body, same_values
from skyledger import jobs
from skyledger.operators import kpis, series, stats
from skyledger.operators.calendar import build_calendar
from skyledger.sources.tables import Tables

D1, D2 = "2024-01-01", "2024-01-02"


def test_each_value_keeps_its_day_and_variable(spark):
    days = ["2023-02-27", "2023-02-28", "2023-03-01"]
    values = {code: [10 * i + k if (i + k) % 4 else None for k in range(3)] for i, code in enumerate(CODES)}
    t = TableSet(spark).locations(("Brim", "Oss")).payloads((5, "Brim", "Oss", T0, body(days, values), None))
    expected = {(day, code, values[code][k]) for k, day in enumerate(days) for code in CODES}
    assert {(str(r.date), r.variable_code, r.value) for r in jobs.to_long_job(spark, t.dir).collect()} == expected
    kept = {(str(r.date), r.variable_code, r.value) for r in jobs.drop_missing_job(spark, t.dir).collect()}
    assert kept == {x for x in expected if x[2] is not None}


def test_first_array_of_the_wrong_length_is_named(spark):
    """Two arrays are off, one too long and one too short; catalogue order decides which is reported."""
    values = same_values(3, [4.0, 5.0, 6.0]) | {CODES[7]: [1.0], CODES[4]: [1.0, 2.0, 3.0, 4.0]}
    days = ["2023-05-01", "2023-05-02", "2023-05-03"]
    t = TableSet(spark).locations(("Brim", "Oss")).payloads((5, "Brim", "Oss", T0, body(days, values), None))
    r = jobs.validate_payloads_job(spark, t.dir).first()
    assert (r.valid, r.bad_code, r.actual_length, r.expected_length) == (False, CODES[4], 4, 3)
    assert [r.stage for r in jobs.quarantine_payloads_job(spark, t.dir).collect()] == ["validate"]


@pytest.mark.parametrize(
    "doc,accepted",
    [
        ('{"latitude":1,"longitude":2,"timezone":"UTC","daily":{"time":["2024-01-01"]}}', False),  # arrays missing
        (body([None]), False),
        (body(["2024-01"]), False),
        (body(["2024-02-30"]), False),
        (body([D1], {"rain_sum": ["x"]}), False),
        (body([D1], {"rain_sum": [True]}), False),
        ('{"latitude":1,"longitude":2,"timezone":"UTC","daily":{"time":["2024-01-0', False),
        (body([D1], latitude="1.5"), False),
        (body([D1], latitude="NaN"), False),
        (body([D1], {"rain_sum": ["NaN"]}), False),
        (body([D1], {"rain_sum": ["Infinity"]}), False),
        (body([D1], {"rain_sum": [float("nan")]}), False),
        (body([D1]).replace('"', "'"), False),
        (body([D1]) + " and more", False),
        (body([D1]) + " \n", True),
        (body([D1], {"rain_sum": ["1.5"]}), True),
        (body([D1], {"rain_sum": [-999]}), True),
        (body([D1], extra_field=1), True),
        (body([]), True),
    ],
)
def test_parse_rules(spark, doc, accepted):
    t = TableSet(spark).locations(("A", "X")).payloads((1, "A", "X", T0, doc, None))
    r = jobs.parse_payloads_job(spark, t.dir).first()
    assert r.rejected == (not accepted), r.reason


def test_numeric_string_is_converted(spark):
    t = TableSet(spark).locations(("A", "X")).payloads((1, "A", "X", T0, body([D1], {"rain_sum": ["1.5"]}), None))
    r = jobs.parse_payloads_job(spark, t.dir).first()
    assert r["values"]["rain_sum"] == [1.5]


def _joined_from(spark, rows):
    """star_join-shaped rows: (city, country, date, code, value)."""
    return spark.createDataFrame(
        [(i, c, k, dt.date.fromisoformat(d), code, code, "u", v, T0) for i, (c, k, d, code, v) in enumerate(rows)],
        "location_id long, city string, country string, date date, variable_code string, variable_name string, "
        "unit string, value double, loaded_at timestamp",
    )


def test_monthly_mean_of_a_partial_month(spark):
    rows = [("A", "X", f"2024-01-{d:02d}", "t", float(d)) for d in (30, 31)]
    rows += [("A", "X", f"2024-02-{d:02d}", "t", float(d)) for d in (1, 2)]
    out = series.monthly_series(_joined_from(spark, rows)).collect()
    assert [(str(r.date), r.value) for r in out] == [("2024-01-01", 30.5), ("2024-02-01", 1.5)]


def test_namesakes_merge_in_stats_but_not_in_monthly(spark):
    rows = [("London", "UK", "2024-01-01", "t", 1.0), ("London", "Canada", "2024-01-02", "t", 3.0)]
    j = _joined_from(spark, rows)
    assert series.monthly_series(j).count() == 2
    s = stats.period_stats(j).collect()
    assert len(s) == 1 and s[0]["count"] == 2 and s[0]["avg"] == 2.0
    nested = series.nest_series(series.daily_series(j)).first()
    assert nested.country == "UK" and len(nested.data) == 2
    assert series.nest_series_by_country(series.daily_series(j)).count() == 2


def test_kpis_ties_and_weighted_mean(spark):
    rows = [("A", "X", "2024-01-0%d" % i, "t", v) for i, v in enumerate([1.0, 2.0, 9.0], 1)]
    rows += [("B", "X", "2024-01-0%d" % i, "t", v) for i, v in enumerate([1.0, 9.0], 1)]
    st = stats.period_stats(_joined_from(spark, rows))
    e = kpis.kpi_extremes(st).first()
    assert (e.min_value, e.min_city, e.max_value, e.max_city) == (1.0, "A", 9.0, "A")
    t = kpis.kpi_totals(st).first()
    assert t.weighted_avg == pytest.approx(4.4) and t.total_count == 5 and t.n_rows == 2
    assert [r.city for r in kpis.rank_by_average(st).collect()] == ["B", "A"]


def test_empty_input_gives_no_kpis_and_zero_totals(spark):
    j = _joined_from(spark, [("A", "X", "2024-01-01", "t", 1.0)]).where("false")
    st = stats.period_stats(j)
    assert kpis.kpi_cards(st).count() == 0 and kpis.kpi_totals(st).count() == 0
    assert tuple(series.series_totals(series.series_points(j)).first()) == (0, 0)




def test_filters_case_accents_and_codes(spark, sf001):
    from skyledger.functions.filters import city_matches, code_matches

    df = spark.createDataFrame([("São Paulo", "rain_sum"), ("Sao Paulo", "rain_sum"), ("Sydney", "x")], "city string, code string")
    assert [r.city for r in df.where(city_matches(F.col("city"), ["SÃO PAULO"])).collect()] == ["São Paulo"]
    assert df.where(code_matches(F.col("code"), ["RAIN_SUM"])).count() == 0
    assert [r.city for r in df.orderBy("city").collect()][-1] == "São Paulo"  # binary order: Sydney first
    assert jobs.filter_by_date_job(spark, sf001, start="2024-02-01", end="2024-01-01").count() == 0
    assert jobs.filter_by_city_job(spark, sf001, cities=[]).count() == jobs.star_join_job(spark, sf001).count()


def test_calendar_attributes(spark):
    cal = build_calendar(spark)
    assert cal.count() == 5844
    assert cal.where("is_weekend").count() == 1670
    r = cal.where(F.col("date_id") == 20240107).first()
    assert (r.day_name, r.day_of_week, r.month_name) == ("Sunday", 0, "January")


def test_location_upsert_keeps_ids_and_numbers_new_keys(spark):
    t = TableSet(spark)
    t.write(
        "dim_location",
        [(7, "A", "X", Decimal("1.00000"), Decimal("2.00000"), "UTC", T0)],
    )
    t.write(
        "location_list",
        [(1, "A", "X", 10.123456789, 20.0000049, "UTC", T0), (2, "B", "X", 1.0, 1.0, "UTC", T0)],
    )
    rows = {r.city: r for r in jobs.upsert_locations_job(spark, t.dir).collect()}
    assert rows["A"].location_id == 7 and rows["A"].created_at == T0
    assert float(rows["A"].latitude) == 10.12346 and float(rows["A"].longitude) == 20.0
    assert rows["B"].location_id == 8
    changes = {r.city: r.change for r in jobs.location_changes_job(spark, t.dir).collect()}
    assert changes == {"A": "updated", "B": "inserted"}


def test_refresh_window(spark):
    as_of = dt.date(2024, 1, 10)
    days = [(as_of - dt.timedelta(days=i)).isoformat() for i in range(10, -1, -1)]
    b = body(days, {"rain_sum": [float(i) for i in range(11)]})
    fetched = dt.datetime(2024, 1, 10, 12, 0)
    t = TableSet(spark).locations(("A", "X")).payloads((1, "A", "X", fetched, b, None))
    rows = jobs.refresh_lookback_job(spark, t.dir, as_of=as_of).collect()
    assert sorted(str(r.date) for r in rows) == [(as_of - dt.timedelta(days=i)).isoformat() for i in range(7, -1, -1)]


def test_filters_inside_the_join_equal_filters_after_it(spark, sf001):
    from skyledger.operators.star import Filter, filter_measurements

    flt = Filter(cities=["velmora"], codes=["rain_sum", "RAIN_SUM"], start="2019-01-01", end="2019-12-31")
    inside = jobs.filter_measurements_job(spark, sf001, flt)
    after = filter_measurements(jobs.star_join_job(spark, sf001), flt)
    assert sorted(map(tuple, inside.collect())) == sorted(map(tuple, after.collect()))
    assert inside.count() > 0


def test_number_rows_is_consecutive_in_key_order(spark):
    import random

    from skyledger.functions.ids import number_rows

    rng = random.Random(7)
    keys = sorted({(rng.choice("ABCDEFGH"), rng.randrange(10_000)) for _ in range(2_000)})
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "a string, b int").repartition(5)
    got = {(r.a, r.b): r.id for r in number_rows(df, ["a", "b"], 101, "id").collect()}
    assert got == {k: 101 + i for i, k in enumerate(keys)}


def test_copy_removal_paths_agree(spark, odd):
    from skyledger.sources.payloads import distinct_payloads

    payloads = jobs.Tables(spark, odd).payloads
    wanted = sorted(map(tuple, payloads.dropDuplicates(["payload_id"]).collect()))
    assert sorted(map(tuple, distinct_payloads(payloads).collect())) == wanted
    assert sorted(map(tuple, distinct_payloads(payloads, max_repeated=0).collect())) == wanted
    assert len(wanted) < payloads.count()
