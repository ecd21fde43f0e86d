"""The merge into the stored fact equals a dictionary-based Python merge."""

from __future__ import annotations

import collections
import json
import math

import pytest

import brute
from helpers import norm
from skyledger import jobs
from skyledger.operators import series


def expected_upsert(tables_dir):
    con, codes, payloads, listed, stored_locs = brute.load_inputs(tables_dir)
    known = listed | stored_locs
    best = brute.best_values(brute.assess(payloads, codes, known), codes)
    stored = {(city, country, day.isoformat(), code): (None, *row) for (city, country, day, code), row in brute.stored_values(con).items()}
    out, outcomes = {}, collections.Counter()
    for (city, country, day, code), (order, value, fetched_at) in best.items():
        key = (city, country, day.isoformat(), code)
        month = int(day.strftime("%Y%m"))
        s = stored.get(key)
        fetched = fetched_at if fetched_at.tzinfo is None else fetched_at
        if s is not None and norm(s[2]) > norm(fetched):
            out[key] = (s[1], s[2])
            outcomes[(month, "kept")] += 1
        else:
            out[key] = (value, fetched_at)
            if s is None:
                outcomes[(month, "inserted")] += 1
            elif s[1] is None or s[1] != value:
                outcomes[(month, "updated")] += 1
            else:
                outcomes[(month, "unchanged")] += 1
    return out, outcomes


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_upsert_measurements_and_merge_report(spark, tables_dir):
    want, outcomes = expected_upsert(tables_dir)
    got = {
        (r.city, r.country, r.date.isoformat(), r.variable_code): norm((r.value, r.loaded_at))
        for r in jobs.upsert_measurements_job(spark, tables_dir).collect()
    }
    assert got == {k: norm(v) for k, v in want.items()}
    report = {
        (r.month_id, kind): getattr(r, kind)
        for r in jobs.merge_report_job(spark, tables_dir).collect()
        for kind in ("inserted", "updated", "unchanged", "kept")
    }
    assert {k: v for k, v in report.items() if v} == dict(outcomes)


def test_series_json_matches_nested_series(spark, tables_dir):
    doc = json.loads(jobs.series_json_job(spark, tables_dir).first()["document"])
    nested = jobs.nest_series_job(spark, tables_dir).collect()
    assert len(doc["series"]) == len(nested)
    for item, row in zip(doc["series"], nested):
        assert (item["city"], item["country"], item["variable"]) == (row.city, row.country, row.variable)
        assert [(p["date"], p["value"]) for p in item["data"]] == [(p.date.isoformat(), p.value) for p in row.data]


def test_a_large_series_result_is_split_into_documents(spark, tables_dir, monkeypatch):
    whole = json.loads(jobs.series_json_job(spark, tables_dir).first()["document"])["series"]
    monkeypatch.setattr(series, "DOCUMENT_CHARS", len(json.dumps(whole)) // 5)
    parts = [json.loads(r["document"])["series"] for r in jobs.series_json_job(spark, tables_dir).collect()]
    assert len(parts) > 2 and [item for part in parts for item in part] == whole


def test_quartiles_within_one_percent_of_rank(spark, tables_dir):
    exact = collections.defaultdict(list)
    for r in jobs.star_join_job(spark, tables_dir).where("value IS NOT NULL").collect():
        exact[(r.city, r.variable_code)].append(r.value)
    for r in jobs.period_quantiles_approx_job(spark, tables_dir).collect():
        values = sorted(exact[(r.city, r.variable)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            rank = math.ceil(q * n)
            lo = values[max(1, math.floor(rank - 0.01 * n)) - 1]
            hi = values[min(n, math.ceil(rank + 0.01 * n)) - 1]
            assert lo <= got <= hi
