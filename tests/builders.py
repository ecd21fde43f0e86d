"""Small tables built in the tests, written as Parquet in a fresh folder.

All cities, coordinates, payload bodies and values here are made up.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from skyledger import schemas

CODES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "apparent_temperature_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "windspeed_10m_max",
    "shortwave_radiation_sum",
    "sunshine_duration",
]
CATEGORIES = ["temperature"] * 4 + ["precipitation"] * 3 + ["wind"] + ["radiation"] * 2
T0 = dt.datetime(2024, 1, 1, 3, 0)


def catalog_rows():
    return [(i + 1, c, c.replace("_", " "), "u", CATEGORIES[i], None) for i, c in enumerate(CODES)]


def body(times, values=None, **extra):
    """A response document; values maps code -> list (default: all null)."""
    daily = {"time": times}
    for c in CODES:
        daily[c] = (values or {}).get(c, [None] * len(times))
    doc = {"latitude": 1.0, "longitude": 2.0, "timezone": "UTC", "daily": daily}
    doc.update(extra)
    return json.dumps(doc)


def same_values(times, v):
    return {c: list(v) for c in CODES}


class TableSet:
    def __init__(self, spark):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
        self.write("variable_catalog", catalog_rows())
        self.write("dim_variable", [])
        self.write("dim_location", [])
        self.write("fact_weather_daily", [])
        self.write("location_list", [])
        self.write("payloads", [])

    def write(self, name, rows):
        schema = {
            "variable_catalog": schemas.VARIABLE_CATALOG,
            "dim_variable": schemas.DIM_VARIABLE,
            "dim_location": schemas.DIM_LOCATION,
            "fact_weather_daily": schemas.FACT_WEATHER_DAILY,
            "payloads": schemas.PAYLOADS,
        }.get(name)
        if name == "location_list":
            schema = "entry_id long, city string, country string, latitude double, longitude double, timezone string, listed_at timestamp"
        self.spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{self.dir}/{name}.parquet")
        return self

    def locations(self, *keys):
        rows = [(i + 1, city, country, 1.0, 2.0, "UTC", T0) for i, (city, country) in enumerate(keys)]
        return self.write("location_list", rows)

    def payloads(self, *rows):
        """rows: (payload_id, city, country, fetched_at, body, error)."""
        out = [
            (pid, city, country, dt.date(2024, 1, 1), dt.date(2024, 1, 2), fetched, b, err)
            for pid, city, country, fetched, b, err in rows
        ]
        return self.write("payloads", out)
