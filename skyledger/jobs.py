"""One entry per query: a function of (spark, tables_dir) returning a DataFrame.

tables_dir holds the stored tables as Parquet (variable_catalog, dim_variable,
location_list, dim_location, fact_weather_daily, payloads). Filters default
to "not given", so each query covers its whole tables; the library functions
they call take the filters as parameters.

Jobs that write (loads, merges, repairs) work on a fresh warehouse created
in the shared folder named by spark.checkpoint.dir, seeded with the stored
tables, so running a job never modifies tables_dir.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import utc_day
from .functions.partitions import spread
from .operators import catalog, climate, kpis, quality, retries, revisions, screening, series, stats
from .operators import dimensions, merge
from .operators import payloads as pl
from .operators.star import Filter, star_join
from .plans import corrections, ingest
from .plans import dashboard as dash
from .settings import DEFAULT_LOOKBACK_DAYS
from .sources import locations as loc
from .sources.payloads import array_column, catalog_codes, distinct_payloads, parse_bodies, parsed_view
from .sources.tables import Tables, read_table
from .sources.warehouse import Warehouse, stage

ALL = Filter()


def _joined(spark: SparkSession, tables_dir: str, flt: Filter = ALL) -> DataFrame:
    t = Tables(spark, tables_dir)
    return star_join(t.fact_weather_daily, t.dim_location, t.dim_variable, flt)


# -- analytic queries over the stored star tables ------------------------------


def star_join_job(spark, tables_dir):
    return _joined(spark, tables_dir)


def filter_by_city_job(spark, tables_dir, cities=None):
    return _joined(spark, tables_dir, Filter(cities=cities))


def filter_by_variable_job(spark, tables_dir, codes=None):
    return _joined(spark, tables_dir, Filter(codes=codes))


def filter_by_date_job(spark, tables_dir, start=None, end=None):
    return _joined(spark, tables_dir, Filter(start=start, end=end))


def filter_measurements_job(spark, tables_dir, flt: Filter = ALL):
    return _joined(spark, tables_dir, flt)


def daily_series_job(spark, tables_dir, flt: Filter = ALL):
    return series.daily_series(_joined(spark, tables_dir, flt))


def monthly_series_job(spark, tables_dir, flt: Filter = ALL):
    return series.monthly_series(_joined(spark, tables_dir, flt))


def nest_series_job(spark, tables_dir, flt: Filter = ALL):
    return series.nest_series(series.series_points(_joined(spark, tables_dir, flt)))


def nest_series_by_country_job(spark, tables_dir, flt: Filter = ALL):
    return series.nest_series_by_country(series.series_points(_joined(spark, tables_dir, flt)))


def monthly_series_nested_job(spark, tables_dir, flt: Filter = ALL):
    return series.nest_series(series.series_points(_joined(spark, tables_dir, flt), "monthly"))


def series_json_job(spark, tables_dir, flt: Filter = ALL, aggregation: str = "daily"):
    return series.series_documents(series.nest_series(series.series_points(_joined(spark, tables_dir, flt), aggregation)))


def year_over_year_job(spark, tables_dir, flt: Filter = ALL):
    return series.year_over_year(_joined(spark, tables_dir, flt))


def wide_daily_job(spark, tables_dir):
    """Write the flat table and return it."""
    codes = catalog_codes(Tables(spark, tables_dir).variable_catalog)
    return stage(series.wide_daily(_joined(spark, tables_dir), codes), "wide_daily")


def climate_indices_job(spark, tables_dir):
    """Yearly counts of frost, ice, summer and tropical days, heaviest rain and longest spells."""
    return climate.climate_indices(_joined(spark, tables_dir, Filter(codes=[climate.LOWEST, climate.HIGHEST, climate.RAIN])))


def daily_anomalies_job(spark, tables_dir):
    """Each value's departure from what is normal for its location and time of year."""
    return climate.daily_anomalies(_joined(spark, tables_dir), catalog_codes(Tables(spark, tables_dir).variable_catalog))


def forecast_temperature_job(spark, tables_dir):
    """The coming week's mean temperatures, and the latest known week's as a test."""
    return climate.forecast_temperature(_joined(spark, tables_dir, Filter(codes=[climate.MEAN])))


def series_totals_job(spark, tables_dir, flt: Filter = ALL, aggregation: str = "daily"):
    return series.series_totals(series.series_points(_joined(spark, tables_dir, flt), aggregation))


def period_stats_job(spark, tables_dir, flt: Filter = ALL):
    return stats.period_stats(_joined(spark, tables_dir, flt))


def period_stats_by_country_job(spark, tables_dir, flt: Filter = ALL):
    return stats.period_stats_by_country(_joined(spark, tables_dir, flt))


def period_quantiles_approx_job(spark, tables_dir, flt: Filter = ALL):
    return stats.period_quantiles_approx(_joined(spark, tables_dir, flt))


def kpi_extremes_job(spark, tables_dir, flt: Filter = ALL):
    return kpis.kpi_extremes(stats.period_stats(_joined(spark, tables_dir, flt)))


def kpi_totals_job(spark, tables_dir, flt: Filter = ALL):
    return kpis.kpi_totals(stats.period_stats(_joined(spark, tables_dir, flt)))


def kpi_cards_job(spark, tables_dir, flt: Filter = ALL):
    return kpis.kpi_cards(stats.period_stats(_joined(spark, tables_dir, flt)))


def rank_by_average_job(spark, tables_dir, flt: Filter = ALL):
    return kpis.rank_by_average(stats.period_stats(_joined(spark, tables_dir, flt)))


def list_locations_job(spark, tables_dir):
    return catalog.list_locations(Tables(spark, tables_dir).dim_location)


def list_variables_job(spark, tables_dir):
    return catalog.list_variables(Tables(spark, tables_dir).dim_variable)


def variables_by_category_job(spark, tables_dir):
    return catalog.variables_by_category(Tables(spark, tables_dir).dim_variable)


def describe_variables_job(spark, tables_dir, codes=None):
    """Describe the requested codes; by default the whole catalogue, in order."""
    t = Tables(spark, tables_dir)
    if codes is None:
        codes = catalog_codes(t.variable_catalog)
    return catalog.describe_variables(t.dim_variable, codes)


def warehouse_counts_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return catalog.warehouse_counts(t.dim_location, t.dim_variable, t.fact_weather_daily)


def check_foreign_keys_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return quality.check_foreign_keys(t.fact_weather_daily, t.dim_location, t.dim_variable)


def check_constraints_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return quality.check_constraints(t.dim_location, t.dim_variable, t.fact_weather_daily)


def data_freshness_job(spark, tables_dir):
    return quality.data_freshness(_joined(spark, tables_dir))


def daily_gaps_job(spark, tables_dir):
    return quality.daily_gaps(_joined(spark, tables_dir))


def monthly_completeness_job(spark, tables_dir):
    return quality.monthly_completeness(_joined(spark, tables_dir))


def dashboard_job(spark, tables_dir, flt: Filter | None = None, aggregation: str = "monthly"):
    return dash.dashboard(Tables(spark, tables_dir), flt or ALL, aggregation).as_rows()


# -- the location list and request planning ------------------------------------


def read_locations_job(spark, tables_dir):
    return loc.read_locations(Tables(spark, tables_dir).location_list)


def select_locations_job(spark, tables_dir, cities=None):
    return loc.select_locations(loc.read_locations(Tables(spark, tables_dir).location_list), cities)


def _today():
    return dt.datetime.now(dt.timezone.utc).date()


def plan_requests_job(spark, tables_dir, start="2020-01-01", end=None):
    t = Tables(spark, tables_dir)
    return loc.plan_requests(t.location_list, catalog_codes(t.variable_catalog), start, end or _today())


def plan_refresh_requests_job(spark, tables_dir, as_of=None, lookback_days=DEFAULT_LOOKBACK_DAYS):
    t = Tables(spark, tables_dir)
    return loc.plan_refresh_requests(
        t.location_list, catalog_codes(t.variable_catalog), as_of or _today(), lookback_days
    )


def seed_variables_job(spark, tables_dir):
    wh = ingest.open_warehouse(spark, tables_dir, tables=("dim_variable",))
    ingest.seed_variable_dimension(wh, Tables(spark, tables_dir).variable_catalog)
    return wh.read("dim_variable")


def upsert_locations_job(spark, tables_dir):
    wh = ingest.open_warehouse(spark, tables_dir, tables=("dim_location",))
    ingest.upsert_location_dimension(wh, Tables(spark, tables_dir).location_list)
    return wh.read("dim_location")


def location_changes_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return dimensions.location_changes(t.location_list, t.dim_location)


# -- payloads: parse, validate, reshape, resolve ---------------------------------


def _assessed(spark, tables_dir, distinct=True, with_ids=False):
    t = Tables(spark, tables_dir)
    codes = catalog_codes(t.variable_catalog)
    payloads = spread(distinct_payloads(t.payloads) if distinct else t.payloads)
    parsed = parse_bodies(payloads, codes)
    if with_ids:
        dim_location = dimensions.upsert_locations(t.location_list, t.dim_location)
        seeded = dimensions.seed_variables(t.variable_catalog, t.dim_variable)
        vids = {r["code"]: r["variable_id"] for r in seeded.where(F.col("code").isin(codes)).collect()}
        keys = dim_location.select("city", "country", "location_id")
    else:
        vids = None
        keys = loc.latest_entries(t.location_list).select("city", "country")
    # The verdicts are staged: later filters on them would otherwise be pushed
    # below the parse and re-parse every body once per reference.
    # The days hold all values, so the arrays that they were zipped from are left out.
    assessed = pl.assess_payloads(parsed, codes, keys, vids).drop("time", *[array_column(i) for i in range(len(codes))])
    return stage(assessed, "assessed"), codes, vids


def parse_payloads_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    codes = catalog_codes(t.variable_catalog)
    return parsed_view(parse_bodies(spread(distinct_payloads(t.payloads)), codes), codes)


def validate_payloads_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    codes = catalog_codes(t.variable_catalog)
    # Staged so the filter on the parse result cannot be pushed into the parse.
    parsed = stage(parse_bodies(spread(distinct_payloads(t.payloads)), codes), "parsed")
    return ingest.validate(Warehouse.fresh(spark), parsed, codes)


def to_long_job(spark, tables_dir):
    assessed, codes, _ = _assessed(spark, tables_dir)
    return pl.to_long(assessed, codes)


def drop_missing_job(spark, tables_dir):
    assessed, codes, _ = _assessed(spark, tables_dir)
    return pl.drop_missing(pl.to_long(assessed, codes))


def resolve_keys_job(spark, tables_dir):
    assessed, codes, vids = _assessed(spark, tables_dir, with_ids=True)
    return pl.resolve_keys(assessed, codes, vids)


def quarantine_payloads_job(spark, tables_dir):
    assessed, _, _ = _assessed(spark, tables_dir, distinct=False)
    wh = Warehouse.fresh(spark)
    ingest.quarantine(wh, assessed)
    return wh.read("quarantine")


def payload_status_job(spark, tables_dir):
    assessed, _, _ = _assessed(spark, tables_dir, distinct=False)
    return pl.payload_status(assessed).select(*pl.STATUS_COLUMNS)


def ingestion_stats_job(spark, tables_dir):
    assessed, _, _ = _assessed(spark, tables_dir, distinct=False)
    entries = Tables(spark, tables_dir).location_list
    return pl.ingestion_stats(pl.payload_status(assessed), entries)


def revised_keys_job(spark, tables_dir):
    assessed, codes, _ = _assessed(spark, tables_dir, distinct=True)
    return merge.revised_keys(pl.candidate_days(assessed, codes), codes)


def screen_measurements_job(spark, tables_dir):
    """Days with physically impossible values in landed payloads."""
    assessed, codes, _ = _assessed(spark, tables_dir)
    return screening.screen_measurements(assessed, codes)


def measurement_history_job(spark, tables_dir):
    """Write every value that each measurement has had, and return the table."""
    assessed, codes, vids = _assessed(spark, tables_dir, with_ids=True)
    return stage(revisions.measurement_history(pl.candidate_days(assessed, codes), codes), "measurement_history")


def late_revisions_job(spark, tables_dir):
    """Revisions that arrived after a newer state of their measurement."""
    assessed, codes, vids = _assessed(spark, tables_dir, with_ids=True)
    days = pl.candidate_days(assessed, codes, revisions.LOCATION_DAY)
    return revisions.late_revisions(days, codes, vids, Tables(spark, tables_dir).fact_weather_daily)


def plan_retries_job(spark, tables_dir):
    """Requests for exactly the days that failed and that no other payload delivered."""
    assessed, codes, _ = _assessed(spark, tables_dir, distinct=False)
    return retries.plan_retries(assessed, Tables(spark, tables_dir).location_list, codes)


# -- loads and repairs that write a warehouse ------------------------------------


def run_ingestion_job(spark, tables_dir, cities=None):
    wh = ingest.open_warehouse(spark, tables_dir)
    return ingest.run_ingestion(wh, Tables(spark, tables_dir), cities).summary


def upsert_measurements_job(spark, tables_dir):
    wh = ingest.open_warehouse(spark, tables_dir)
    result = ingest.run_ingestion(wh, Tables(spark, tables_dir))
    return ingest.touched_rows(wh, result.merged)


def merge_report_job(spark, tables_dir):
    wh = ingest.open_warehouse(spark, tables_dir)
    result = ingest.run_ingestion(wh, Tables(spark, tables_dir))
    return merge.merge_report(result.merged)


def init_warehouse_job(spark, tables_dir):
    from .sources.warehouse import init_warehouse

    wh = ingest.open_warehouse(spark, tables_dir)
    return init_warehouse(wh)


def calendar_dimension_job(spark, tables_dir):
    """Complete the stored calendar and name what is wrong in it."""
    wh = Warehouse.fresh(spark)
    wh.create_if_missing("dim_date", read_table(spark, tables_dir, "stored_calendar"))
    calendar = ingest.complete_calendar(wh)
    return calendar.withColumn("date_id", F.col("date_id").cast("long"))


def load_throughput_job(spark, tables_dir):
    """Measurements merged per second by a refresh of the busiest fetch day."""
    return ingest.load_throughput(ingest.open_warehouse(spark, tables_dir), Tables(spark, tables_dir))


def withdraw_payloads_job(spark, tables_dir, first="2022-04-01", last="2022-04-30"):
    """Load all payloads, then take those fetched in a period back out of the fact."""
    t = Tables(spark, tables_dir)
    wh = ingest.open_warehouse(spark, tables_dir)
    base = wh.fact()
    result = ingest.run_ingestion(wh, t)
    codes = catalog_codes(t.variable_catalog)
    cands = pl.candidates(result.assessed, codes, ingest.variable_ids(wh, codes))
    return corrections.withdraw(wh, cands, base, first, last)


def add_variable_job(spark, tables_dir, code="precipitation_hours", name="Hours with precipitation", unit="h", category="precipitation"):
    """Register a variable and load its values from the payloads already landed."""
    return corrections.add_variable(ingest.open_warehouse(spark, tables_dir), Tables(spark, tables_dir), code, name, unit, category)


def dedupe_facts_job(spark, tables_dir):
    from .plans.repair import dedupe_facts

    wh = ingest.open_warehouse(spark, tables_dir)
    return dedupe_facts(wh)


def rebuild_facts_job(spark, tables_dir):
    wh = ingest.open_warehouse(spark, tables_dir)
    return ingest.rebuild_facts(wh, Tables(spark, tables_dir))


def _last_fetch_day(tables: Tables) -> dt.date:
    return tables.payloads.agg(F.max(utc_day(F.col("fetched_at"))).alias("d")).first()["d"]


def refresh_lookback_job(spark, tables_dir, as_of=None, lookback_days=DEFAULT_LOOKBACK_DAYS):
    """Refresh as of the latest fetch day in the payloads unless as_of is given."""
    t = Tables(spark, tables_dir)
    wh = ingest.open_warehouse(spark, tables_dir)
    rows, _ = ingest.refresh_lookback(wh, t, as_of or _last_fetch_day(t), lookback_days)
    return rows


def replay_daily_refreshes_job(spark, tables_dir, first=None, last=None, lookback_days=DEFAULT_LOOKBACK_DAYS):
    """Replay the refreshes of the last week of fetch days unless a range is given."""
    t = Tables(spark, tables_dir)
    last = last or _last_fetch_day(t)
    first = first or (last - dt.timedelta(days=6))
    wh = ingest.open_warehouse(spark, tables_dir)
    return ingest.replay_daily_refreshes(wh, t, first, last, lookback_days)


def ingest_entry_job(spark, tables_dir, since=None, until=None, cities=None):
    wh = ingest.open_warehouse(spark, tables_dir)
    return ingest.ingest_entry(wh, Tables(spark, tables_dir), since, until, cities)
