"""Declared schemas of the stored tables and of the job inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


DIM_LOCATION = _schema(
    ("location_id", LongType(), False),
    ("city", StringType(), False),
    ("country", StringType(), False),
    ("latitude", DecimalType(8, 5), False),
    ("longitude", DecimalType(8, 5), False),
    ("timezone", StringType(), False),
    ("created_at", TimestampType(), False),
)

DIM_VARIABLE = _schema(
    ("variable_id", LongType(), False),
    ("code", StringType(), False),
    ("name", StringType(), False),
    ("unit", StringType(), False),
    ("category", StringType(), False),
    ("description", StringType(), True),
)

DIM_DATE = _schema(
    ("date_id", IntegerType(), False),
    ("date", DateType(), False),
    ("year", ShortType(), False),
    ("quarter", ShortType(), False),
    ("month", ShortType(), False),
    ("month_name", StringType(), False),
    ("day", ShortType(), False),
    ("day_of_week", ShortType(), False),
    ("day_name", StringType(), False),
    ("is_weekend", BooleanType(), False),
)

FACT_WEATHER_DAILY = _schema(
    ("location_id", LongType(), False),
    ("date_id", IntegerType(), False),
    ("variable_id", LongType(), False),
    ("value", DoubleType(), True),
    ("loaded_at", TimestampType(), False),
)

# The stored fact carries its partition column on disk.
FACT_PARTITION_COLUMN = "month_id"

VARIABLE_CATALOG = _schema(
    ("catalog_pos", IntegerType(), False),
    ("code", StringType(), False),
    ("name", StringType(), False),
    ("unit", StringType(), False),
    ("category", StringType(), False),
    ("description", StringType(), True),
)

LOCATION_LIST = _schema(
    ("entry_id", LongType(), True),
    ("city", StringType(), True),
    ("country", StringType(), True),
    ("timezone", StringType(), True),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
    ("listed_at", TimestampType(), True),
)

PAYLOADS = _schema(
    ("payload_id", LongType(), False),
    ("city", StringType(), False),
    ("country", StringType(), False),
    ("start_date", DateType(), False),
    ("end_date", DateType(), False),
    ("fetched_at", TimestampType(), False),
    ("body", StringType(), True),
    ("error", StringType(), True),
)

QUARANTINE = _schema(
    ("payload_id", LongType(), False),
    ("city", StringType(), False),
    ("country", StringType(), False),
    ("fetched_at", TimestampType(), False),
    ("stage", StringType(), False),
    ("reason", StringType(), True),
)

PAYLOAD_STATUS = _schema(
    ("payload_id", LongType(), False),
    ("city", StringType(), False),
    ("country", StringType(), False),
    ("fetched_at", TimestampType(), False),
    ("label", StringType(), False),
    ("loaded", BooleanType(), False),
    ("collected", LongType(), False),
    ("upserted", LongType(), False),
)

STREAM_STATUS = _schema(
    ("payload_id", LongType(), False),
    ("city", StringType(), False),
    ("country", StringType(), False),
    ("fetched_at", TimestampType(), False),
    ("stage", StringType(), True),
    ("reason", StringType(), True),
    ("loaded", BooleanType(), False),
    ("collected", LongType(), False),
    ("upserted", LongType(), False),
    ("listed", BooleanType(), False),
    ("n_collected", LongType(), False),
    ("n_values", LongType(), False),
)

# What each load did: one row per run.
LOAD_RUNS = _schema(
    ("locations", LongType(), True),
    ("measurements_collected", LongType(), True),
    ("measurements_upserted", LongType(), True),
    ("failed_locations", ArrayType(StringType()), True),
)

# Monthly means of the fact, kept current by the stream.
MONTHLY_MEANS = _schema(
    ("location_id", LongType(), True),
    ("variable_id", LongType(), True),
    ("month_id", IntegerType(), True),
    ("value", DoubleType(), True),
    ("n_days", LongType(), True),
)

# Keys written by each micro-batch of the stream, partitioned by batch_id.
STREAM_TOUCHED = _schema(
    ("location_id", LongType(), True),
    ("date_id", IntegerType(), True),
    ("variable_id", LongType(), True),
    ("batch_id", LongType(), True),
)

SERIES_POINT = StructType([StructField("date", DateType()), StructField("value", DoubleType())])
SERIES_DATA = ArrayType(SERIES_POINT)

STAR_TABLES = {
    "dim_location": DIM_LOCATION,
    "dim_date": DIM_DATE,
    "dim_variable": DIM_VARIABLE,
    "fact_weather_daily": FACT_WEATHER_DAILY,
}
