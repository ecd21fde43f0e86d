"""Physically impossible values in landed payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.payloads import array_column

TEMPERATURES = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "apparent_temperature_mean"]
AMOUNTS = ["precipitation_sum", "rain_sum", "snowfall_sum", "windspeed_10m_max", "shortwave_radiation_sum", "sunshine_duration"]
ABSOLUTE_ZERO = -273.15
SECONDS_A_DAY = 86400


def screen_measurements(assessed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Days of valid payloads that break a rule, with the names of the rules they break.

    Values are judged as received, each day alone, so the days are never unfolded into single values. A null breaks
    no rule, nor does a variable that the catalogue lacks.
    """
    at = {c: F.col("day")[array_column(i)] for i, c in enumerate(codes)}
    value = lambda code: at.get(code, F.lit(None).cast("double"))
    lowest, mean, highest = value("temperature_2m_min"), value("temperature_2m_mean"), value("temperature_2m_max")

    def any_of(conditions: list[Column]) -> Column:
        return F.coalesce(F.greatest(*conditions), F.lit(False))  # of the conditions that are not null

    rules = {
        "absolute_zero": [value(c) < ABSOLUTE_ZERO for c in TEMPERATURES],
        "temperature_order": [lowest > mean, lowest > highest, mean > highest],
        "negative": [value(c) < 0 for c in AMOUNTS],
        "rain_above_total": [value("rain_sum") > value("precipitation_sum")] * 2,
        "sunshine_above_day": [value("sunshine_duration") > SECONDS_A_DAY] * 2,
    }
    valid = assessed.where(F.col("stage").isNull() | (F.col("stage") == "resolve"))
    days = valid.select("payload_id", "city", "country", "fetched_at", F.posexplode("days").alias("pos", "day"))
    problems = F.array_compact(F.array(*[F.when(any_of(conditions), F.lit(name)) for name, conditions in rules.items()]))
    found = days.select("payload_id", F.col("pos").cast("int").alias("pos"), "city", "country", "fetched_at", F.col("day")["time"].alias("date"), problems.alias("problems"))
    return found.where(F.size("problems") > 0)
