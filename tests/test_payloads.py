"""The payload jobs equal a row-by-row Python reading of the same rules."""

from __future__ import annotations

import collections

import pytest

import brute
from helpers import norm
from skyledger import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    con, codes, payloads, listed, stored = brute.load_inputs(tables_dir)
    return tables_dir, codes, payloads, listed, stored


def test_parse_payloads_accepts_and_rejects_like_the_schema(spark, case):
    tables_dir, codes, payloads, _, _ = case
    got = {r["payload_id"]: r for r in jobs.parse_payloads_job(spark, tables_dir).collect()}
    assert len(got) == len({p[0] for p in payloads})
    for pid, city, country, fetched_at, body, error in payloads:
        reason, times, values = brute.parse(body, error, codes)
        row = got[pid]
        assert row["rejected"] == (reason is not None), (pid, reason, row["reason"])
        if reason is None:
            assert row["time"] == times
            assert {k: norm(v) for k, v in row["values"].items()} == {k: norm(v) for k, v in values.items()}
        else:
            assert row["reason"] and row["time"] is None and row["values"] is None


def test_validate_payloads_names_first_bad_array(spark, case):
    tables_dir, codes, payloads, _, _ = case
    got = {r["payload_id"]: r for r in jobs.validate_payloads_job(spark, tables_dir).collect()}
    want = {}
    for pid, city, country, fetched_at, body, error in payloads:
        reason, times, values = brute.parse(body, error, codes)
        if reason is not None:
            continue
        bad = next((c for c in codes if len(values[c]) != len(times)), None)
        want[pid] = (bad is None, bad, None if bad is None else len(values[bad]), None if bad is None else len(times))
    assert {k: (r["valid"], r["bad_code"], r["actual_length"], r["expected_length"]) for k, r in got.items()} == want


def test_status_quarantine_and_summary(spark, case):
    tables_dir, codes, payloads, listed, _ = case
    assessed = brute.assess(payloads, codes, listed)
    status = {r["payload_id"]: r for r in jobs.payload_status_job(spark, tables_dir).collect()}
    quarantine = {r["payload_id"]: r["stage"] for r in jobs.quarantine_payloads_job(spark, tables_dir).collect()}
    assert quarantine == {pid: a[1] for pid, a in assessed.items() if a[1] is not None}
    for pid, (row, stage, times, values) in assessed.items():
        s = status[pid]
        assert s["loaded"] == (stage is None)
        if stage is None:
            assert s["collected"] == len(times) * len(codes)
            assert s["upserted"] == sum(v is not None for c in codes for v in values[c])
        else:
            assert s["collected"] == 0 and s["upserted"] == 0
    summary = jobs.ingestion_stats_job(spark, tables_dir).first()
    failed = collections.OrderedDict()
    for pid in sorted(assessed):
        row, stage = assessed[pid][0], assessed[pid][1]
        if stage is not None:
            failed.setdefault(f"{row[1]}, {row[2]}", pid)
    assert summary["failed_locations"] == list(failed)
    assert summary["measurements_collected"] == sum(s["collected"] for s in status.values())


def test_to_long_and_drop_missing_counts(spark, case):
    tables_dir, codes, payloads, listed, _ = case
    assessed = brute.assess(payloads, codes, listed)
    ok = [a for a in assessed.values() if a[1] in (None, "resolve")]
    n_long = sum(len(a[2]) * len(codes) for a in ok)
    n_values = sum(v is not None for a in ok for c in codes for v in a[3][c])
    assert jobs.to_long_job(spark, tables_dir).count() == n_long
    assert jobs.drop_missing_job(spark, tables_dir).count() == n_values


def test_rebuild_facts_keeps_the_newest_candidate(spark, case):
    tables_dir, codes, payloads, listed, _ = case
    best = brute.best_values(brute.assess(payloads, codes, listed), codes)
    want = sorted(norm((k[0], k[1], k[2], k[3], v[1], v[2])) for k, v in best.items())
    rows = jobs.rebuild_facts_job(spark, tables_dir).select(
        "city", "country", "date", "variable_code", "value", "loaded_at"
    )
    got = sorted(norm(tuple(r)) for r in rows.collect())
    assert got == want


def test_revised_keys(spark, case):
    tables_dir, codes, payloads, listed, _ = case
    assessed = brute.assess(payloads, codes, listed)
    cands = collections.defaultdict(list)
    for pid, (row, stage, times, values) in assessed.items():
        if stage is None:
            for c in codes:
                for pos, (t, v) in enumerate(zip(times, values[c])):
                    if v is not None:
                        cands[(row[1], row[2], t, c)].append(((row[3], pid, pos), v))
    want = []
    for k, vs in cands.items():
        vs.sort()
        if len({v for _, v in vs}) > 1:
            want.append(norm((*k, vs[0][1], vs[-1][1], len(vs), len({v for _, v in vs}))))
    got = [norm(tuple(r)) for r in jobs.revised_keys_job(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want)
