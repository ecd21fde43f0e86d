"""Stored facts after several writes."""

from __future__ import annotations

from datetime import datetime

import pytest

from builders import CODES, T0, TableSet, body
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse

LOADED = datetime(2024, 5, 1)


def facts(spark, *days):
    rows = [(1, day, 2, value, LOADED, day // 100) for day, value in days]
    return spark.createDataFrame(rows, "location_id long, date_id int, variable_id long, value double, loaded_at timestamp, month_id int")


def values(df):
    return {r["date_id"]: r["value"] for r in df.select("date_id", "value").collect()}


def test_rows_of_a_first_load_stay_readable_after_a_second(spark):
    wh = Warehouse.fresh(spark)
    first = wh.replace_fact_months(facts(spark, (20240105, 1.0), (20240205, 2.0)))
    second = wh.replace_fact_months(facts(spark, (20240205, 3.0)))
    assert values(first) == {20240105: 1.0, 20240205: 2.0}
    assert values(second) == {20240205: 3.0}
    assert values(wh.fact()) == {20240105: 1.0, 20240205: 3.0}


def test_a_rebuild_leaves_no_old_month_whatever_the_session_says(spark):
    wh = Warehouse.fresh(spark)
    wh.replace_fact(facts(spark, (20240105, 1.0)))
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        wh.replace_fact(facts(spark, (20240205, 2.0)))
    finally:
        spark.conf.set(name, before)
    assert values(wh.fact()) == {20240205: 2.0}


def loaded(spark, *rows):
    """Rows of (date_id, value, day of May 2024 on which it was loaded)."""
    rows = [(1, day, 2, value, datetime(2024, 5, at)) for day, value, at in rows]
    return spark.createDataFrame(rows, "location_id long, date_id int, variable_id long, value double, loaded_at timestamp")


def test_newer_rows_count_beside_the_stored_ones_until_they_are_settled(spark):
    wh = Warehouse.fresh(spark)
    wh.replace_fact(loaded(spark, (20240101, 1.0, 5), (20240101, 9.0, 4), (20240102, 2.0, 5), (20240103, 3.0, 5), (20240201, 4.0, 5)))
    early, month = wh.fact(), wh.folders["fact_weather_daily"]["202401"]
    wh.add_newer(loaded(spark, (20240101, 1.5, 6), (20240102, 7.0, 4), (20240104, 5.0, 6)))
    wh.add_newer(loaded(spark, (20240103, 2.5, 5), (20240104, 4.5, 6), (20240301, 6.0, 6)))
    expected = {20240101: 1.5, 20240102: 2.0, 20240103: 2.5, 20240104: 4.5, 20240201: 4.0, 20240301: 6.0}
    assert wh.folders["fact_weather_daily"]["202401"] == month
    for _ in range(2):  # before and after
        reopened = Warehouse(spark, wh.root)
        assert values(reopened.fact()) == expected and reopened.read("fact_weather_daily").count() == len(expected)
        assert values(wh.fact(within=spark.createDataFrame([(202401,)], "month_id int"))) == {k: v for k, v in expected.items() if k < 20240200}
        wh.settle_fact()
    assert set(wh.folders["fact_weather_daily"]) == {"202401", "202402", "202403"}
    assert early.count() == 5


def test_a_rewritten_month_has_no_newer_rows_left_and_many_additions_settle_themselves(spark, monkeypatch):
    monkeypatch.setattr("skyledger.sources.warehouse.MAX_NEWER", 2)
    wh = Warehouse.fresh(spark)
    wh.replace_fact(loaded(spark, (20240101, 1.0, 5)))
    wh.add_newer(loaded(spark, (20240101, 2.0, 6)))
    wh.replace_fact_months(loaded(spark, (20240101, 3.0, 1)))
    assert values(wh.fact()) == {20240101: 3.0}
    for value in (4.0, 5.0, 6.0):
        wh.add_newer(loaded(spark, (20240101, value, 7)))
    assert values(wh.fact()) == {20240101: 6.0} and set(wh.folders["fact_weather_daily"]) == {"202401"}


def snapshot(wh):
    """All tables as another session would read them."""
    wh = Warehouse(wh.spark, wh.root)
    return {table: sorted(map(str, wh.read(table).collect())) for table in wh.folders}


@pytest.fixture
def loadable(spark):
    days = ["2024-01-01", "2024-01-02"]
    return TableSet(spark).locations(("A", "X")).payloads((1, "A", "X", T0, body(days, {CODES[0]: [1.0, 2.0]}), None), (2, "B", "X", T0, None, "HTTP 500"))


def test_many_appends_are_merged_and_old_readers_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr("skyledger.sources.warehouse.MAX_FOLDERS", 3)
    wh = Warehouse.fresh(spark)
    row = spark.createDataFrame([(1, "A", "X", T0, "fetch", None)], "payload_id long, city string, country string, fetched_at timestamp, stage string, reason string")
    wh.append("quarantine", row)
    early = wh.read("quarantine")
    for _ in range(4):
        wh.append("quarantine", row)
    assert (early.count(), wh.read("quarantine").count(), len(wh.folders["quarantine"])) == (1, 5, 2)
