"""Assertions on physical plans: pruning, broadcasts, shuffles, no Python."""

from __future__ import annotations

from skyledger import jobs
from skyledger.operators.star import Filter
from skyledger.sources.warehouse import Warehouse


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # run it, so AQE's final plan is shown
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytic_query_broadcasts_dimensions_and_pushes_date_bounds(spark, sf001):
    flt = Filter(codes=["rain_sum"], start="2020-01-01", end="2020-12-31")
    df = jobs.monthly_series_job(spark, sf001, flt)
    plan = plan_of(df)
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(date_id,20200101)" in formatted
    assert "LessThanOrEqual(date_id,20201231)" in formatted
    assert "Python" not in plan


def test_revised_keys_aggregates_before_each_shuffle(spark, sf001):
    df = jobs.revised_keys_job(spark, sf001)
    plan = plan_of(df)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert plan.count("Exchange hashpartitioning") == 1  # whole days move, never single values
    assert "partial_count" in formatted and "partial_min" in formatted


def test_late_revisions_shuffles_days_and_the_fact_once(spark, sf001):
    assert plan_of(jobs.late_revisions_job(spark, sf001)).count("Exchange hashpartitioning") == 2


def test_measurement_history_shuffles_days_once(spark, sf001, monkeypatch):
    kept = {}
    write = jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda df, name: write(kept.setdefault(name, df), name))
    jobs.measurement_history_job(spark, sf001)
    assert plan_of(kept["measurement_history"]).count("Exchange hashpartitioning") == 1


def test_daily_gaps_shuffles_once(spark, sf001):
    plan = plan_of(jobs.daily_gaps_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_payload_path_runs_in_the_jvm(spark, sf001):
    for job in (jobs.parse_payloads_job, jobs.to_long_job, jobs.payload_status_job):
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan


def optimized_plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_cards_and_reference_checks_read_the_fact_once(spark, sf001):
    for job in (jobs.kpi_cards_job, jobs.check_foreign_keys_job):
        scans = [line for line in optimized_plan(job(spark, sf001)) if "Relation" in line and "loaded_at" in line]
        assert len(scans) == 1, job.__name__


def test_series_are_not_sorted_before_they_are_grouped(spark, sf001):
    for job, sorts in ((jobs.nest_series_job, 1), (jobs.monthly_series_nested_job, 1), (jobs.series_totals_job, 0)):
        assert sum("Sort [" in line for line in optimized_plan(job(spark, sf001))) == sorts, job.__name__


def test_a_merge_shuffles_whole_days_and_the_stored_fact_once(spark, sf001, monkeypatch):
    merged, write = [], Warehouse.replace_fact_months
    monkeypatch.setattr(Warehouse, "replace_fact_months", lambda wh, rows, *args, **options: merged.append(rows) or write(wh, rows, *args, **options))
    jobs.run_ingestion_job(spark, sf001)
    plan = plan_of(merged[0])
    assert plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan


def test_partitions_of_climate_reports_are_not_merged(spark, sf001):
    for job in (jobs.daily_anomalies_job, jobs.climate_indices_job):
        assert "REPARTITION_BY_NUM" in plan_of(job(spark, sf001)), job.__name__
