"""Reading the stored tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

DECLARED = {
    "variable_catalog": schemas.VARIABLE_CATALOG,
    "dim_variable": schemas.DIM_VARIABLE,
    "location_list": schemas.LOCATION_LIST,
    "dim_location": schemas.DIM_LOCATION,
    "fact_weather_daily": schemas.FACT_WEATHER_DAILY,
    "payloads": schemas.PAYLOADS,
    "stored_calendar": schemas.DIM_DATE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared column order.

    Columns are selected by name, so the scan reads only what the plan uses
    (Catalyst prunes the rest) and the column order is the declared one.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = DECLARED.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one folder: tables.fact_weather_daily, ..."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
