"""The Parquet star schema on disk: layout, creation, safe rewrites.

Layout under one root folder:
  <table>/v=<version>/...                   written once, never changed
  fact_weather_daily/v=<version>/month_id=YYYYMM/
  _tables/version=<n>/                      which folders make up each table since change n
  runs/<run id>/...                         staged outputs of a run

A table is the list of folders that the newest change names: one per month for the
fact, and one per write for a table that rows were appended to. Writers only ever add
folders. What a load writes becomes visible all at once, when its change is recorded
by one small file at its end. So a load that fails at any point leaves every table
as it was, and whoever reads a table keeps the version that they opened. Folders that no
change names any more can be removed once nobody reads them. One writer at a time is assumed.

A fact month may also have folders of newer rows, each added by one small load. Readers see the
latest row of each key. So such a load costs what it brings, not what the month already holds.
Now and then these rows are settled: the month is written anew, and its readers merge nothing.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..functions.partitions import location_share, shuffle_partitions

FACT = "fact_weather_daily"

# Declared schemas of the warehouse tables; the fact carries month_id.
WAREHOUSE_SCHEMAS = {
    **schemas.STAR_TABLES,
    FACT: StructType([*schemas.FACT_WEATHER_DAILY.fields, StructField("month_id", IntegerType(), True)]),
    "quarantine": schemas.QUARANTINE,
    "payload_status": schemas.STREAM_STATUS,
    "stream_touched": schemas.STREAM_TOUCHED,
    "load_runs": schemas.LOAD_RUNS,
    "payloads": schemas.PAYLOADS,
    "monthly_means": schemas.MONTHLY_MEANS,
}
FACT_COLUMNS = [f.name for f in schemas.FACT_WEATHER_DAILY.fields]
# A table with more folders than this is written anew by the next append.
MAX_FOLDERS = 50
# A fact month with more folders of newer rows than this is settled.
MAX_NEWER = 10
CHANGES = "version long, table string, part string, path string"
NEWER = "added"  # which addition a row came with; null in months as first written
WITH_NEWER = StructType([*WAREHOUSE_SCHEMAS[FACT].fields, StructField(NEWER, LongType(), True)])
FACT_SORT = ["month_id", "variable_id", "location_id", "date_id"]


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir)."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs stage their tables there")
    return path.rstrip("/")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.folders: dict[str, dict[str, str]] = {}  # by table and part, the folder that holds it
        self._changing = False
        self.refresh()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse folder inside the shared checkpoint folder."""
        return cls(spark, f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def staging(self, name: str) -> str:
        """A new folder for each staged table, so that a later load never touches what an earlier one returned."""
        return f"{self.root}/runs/{uuid.uuid4().hex[:12]}/{name}"

    # -- changes -------------------------------------------------------------

    def refresh(self) -> None:
        """Take up what other sessions have changed. The list has a row per table and per fact month."""
        try:
            changes = self.spark.read.schema(CHANGES).parquet(self.path("_tables"))
        except AnalysisException:  # no change yet
            return
        self.version = changes.agg(F.max("version").alias("v")).first()["v"] or 0
        self.folders = {}
        for r in changes.where(F.col("version") == self.version).collect():
            parts = self.folders.setdefault(r["table"], {})
            if r["path"] is not None:
                parts[r["part"]] = r["path"]

    @contextmanager
    def changes(self) -> Iterator[None]:
        """Whatever is written inside becomes visible to others together at the end, or not at all."""
        if self._changing:  # part of a larger change
            yield
            return
        self.refresh()
        before = {table: dict(parts) for table, parts in self.folders.items()}
        self._changing = True
        try:
            yield
            if self.folders != before:
                self._publish()
        except BaseException:
            self.folders = before
            raise
        finally:
            self._changing = False

    def _publish(self) -> None:
        rows = [(self.version + 1, table, part, path) for table, parts in self.folders.items() for part, path in (parts or {None: None}).items()]
        self.spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").partitionBy("version").parquet(self.path("_tables"))
        self.version += 1

    def _write(self, table: str, rows: DataFrame) -> str:
        folder = f"{table}/v=n{uuid.uuid4().hex[:12]}"
        if table == FACT:
            write_by_month(rows, self.path(folder), "error", FACT_SORT)
        else:
            rows.write.parquet(self.path(folder))
        return folder

    def _months(self, folder: str) -> dict[str, str]:
        """The fact months in a folder, at most one per calendar month."""
        months = self.spark.read.schema(WAREHOUSE_SCHEMAS[FACT]).parquet(self.path(folder)).select("month_id").distinct().collect()
        return {str(r["month_id"]): f"{folder}/month_id={r['month_id']}" for r in months}

    # -- reading -------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return table in self.folders

    def read(self, table: str) -> DataFrame:
        """A table as it is now, with its declared schema. Later changes do not alter what was read."""
        return self.fact() if table == FACT else self._scan(table, self.folders[table].values(), WAREHOUSE_SCHEMAS[table])

    def _scan(self, table: str, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self.path(folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths).select(*schema.names)

    def fact(self, within: DataFrame | None = None) -> DataFrame:
        """The stored measurements. within: only those that match a row of it in all its columns, which must be part of the key."""
        schema, parts = WAREHOUSE_SCHEMAS[FACT], self.folders[FACT]
        unsettled = self._unsettled()
        matching = lambda rows: rows if within is None else rows.join(within, within.columns, "left_semi").select(*rows.columns)
        settled = [path for part, path in parts.items() if month_of(part) not in unsettled]
        rows = matching(self._scan(FACT, settled, schema))
        if not unsettled:
            return rows
        several = [path for part, path in parts.items() if month_of(part) in unsettled]
        latest = latest_rows(matching(self._scan(FACT, several, WITH_NEWER)))
        return rows.unionByName(latest) if settled else latest

    def _unsettled(self) -> set[str]:
        return {month_of(part) for part in self.folders.get(FACT, {}) if part != month_of(part)}

    # -- writing -------------------------------------------------------------

    def create_if_missing(self, table: str, rows: DataFrame | None = None) -> None:
        """Write `rows` (or an empty table) as `table` unless it exists."""
        with self.changes():
            if table in self.folders:
                return
            self.folders[table] = {}
            if rows is not None:
                self.replace_fact(rows) if table == FACT else self.replace_table(table, rows)

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """The table holds exactly these rows from now on; they may come from the table itself."""
        with self.changes():
            self.folders[table] = {"all": self._write(table, rows)}

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table, which is made if missing; returns them as written."""
        with self.changes():
            parts = self.folders.setdefault(table, {})
            folder = self._write(table, rows)
            parts[folder] = folder
            if len(parts) > MAX_FOLDERS:
                self.replace_table(table, self.read(table))
        return self.spark.read.schema(rows.schema).parquet(self.path(folder))

    def replace_fact(self, rows: DataFrame, placed: bool = False) -> None:
        """The fact holds exactly these rows from now on. placed: as in by_month."""
        with self.changes():
            self.folders[FACT] = self._months(self._write(FACT, by_month(rows, placed).select(*FACT_COLUMNS, "month_id")))

    def replace_fact_months(self, rows: DataFrame, months: Iterable[int] = (), placed: bool = False) -> DataFrame:
        """Replace the months present in `rows`, and empty those of `months` without a row; return the rows as written.

        `rows` must hold the complete new content of each month it covers. Columns that
        the fact does not have are written along, for whoever asks what the change did. placed: as in by_month.
        """
        with self.changes():
            folder = self._write(FACT, by_month(rows, placed))
            new = self._months(folder)
            gone = set(new) | set(map(str, months))
            self.folders[FACT] = {part: path for part, path in self.folders.get(FACT, {}).items() if month_of(part) not in gone} | new
        return self.spark.read.schema(with_month(rows).schema).parquet(self.path(folder))

    def add_newer(self, rows: DataFrame, placed: bool = False) -> DataFrame:
        """Add rows, one per key, that take the place of stored ones unless those were loaded later; return them as written.

        Nothing stored is read or written anew. placed: as in by_month.
        """
        with self.changes():
            parts = self.folders.setdefault(FACT, {})
            turn = 1 + max((int(part.split("+")[1]) for part in parts if "+" in part), default=0)
            rows = by_month(rows, placed).select(*FACT_COLUMNS, "month_id", F.lit(turn).cast("long").alias(NEWER))
            folder = self._write(FACT, rows)
            parts.update({f"{month}+{turn}": path for month, path in self._months(folder).items()})
            if max(Counter(map(month_of, parts)).values(), default=0) > MAX_NEWER + 1:
                self.settle_fact()
        return self.spark.read.schema(rows.schema).parquet(self.path(folder)).drop(NEWER)

    def settle_fact(self) -> None:
        """Write each month with newer rows anew, with the latest row of each key."""
        months = self._unsettled()
        if months:
            several = [path for part, path in self.folders[FACT].items() if month_of(part) in months]
            self.replace_fact_months(latest_rows(self._scan(FACT, several, WITH_NEWER)), placed=True)


def month_of(part: str) -> str:
    """The month of a part of the fact: 202401 is the month itself, 202401+3 the third addition of newer rows."""
    return part.split("+")[0]


def latest_rows(rows: DataFrame) -> DataFrame:
    """The row of each key that was loaded last; of those loaded at the same time, the one added last.

    If both are equal, the greater value wins and a null loses. Rows are shuffled once and then lie `placed`.
    """
    n = shuffle_partitions(rows)
    best = F.max(F.struct("loaded_at", NEWER, F.col("value").isNotNull().alias("has_value"), "value")).alias("best")
    near = rows.withColumn("share", location_share(n)).repartition(n, "month_id", "share")
    latest = near.groupBy("month_id", "share", "variable_id", "location_id", "date_id").agg(best)
    return latest.select("location_id", "date_id", "variable_id", "best.value", "best.loaded_at", "month_id")


def with_month(rows: DataFrame) -> DataFrame:
    """Fact rows with the month that they are stored under."""
    return rows if "month_id" in rows.columns else rows.withColumn("month_id", (F.col("date_id") / 100).cast("int"))


def by_month(rows: DataFrame, placed: bool = False) -> DataFrame:
    """Fact rows with their month, range-partitioned for write_by_month.

    A large month spreads over several tasks and files instead of one, and
    each task writes few months (not one file per month per task). Rows that
    are `placed` already lie in few partitions per month and are not moved again.
    """
    rows = with_month(rows)
    return rows if placed else rows.repartitionByRange(shuffle_partitions(rows), *FACT_SORT)


def write_by_month(rows: DataFrame, path: str, mode: str, order: list[str]) -> None:
    """Write rows where they lie, partitioned by month_id; files are sorted on `order` for min/max pruning."""
    rows.sortWithinPartitions(*order).write.mode(mode).partitionBy("month_id").parquet(path)


def init_warehouse(wh: Warehouse) -> DataFrame:
    """Create any missing star table (empty, declared schema); report row counts.

    Existing tables are never overwritten or touched; running it again
    changes nothing.
    """
    for table in schemas.STAR_TABLES:
        wh.create_if_missing(table)
    counts = None
    for table in schemas.STAR_TABLES:
        c = wh.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# The same query in DuckDB SQL: row counts after creating the missing (empty) calendar.
INIT_WAREHOUSE_SQL = """
SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
UNION ALL SELECT 'dim_date', 0
UNION ALL SELECT 'dim_variable', count(*) FROM dim_variable
UNION ALL SELECT 'fact_weather_daily', count(*) FROM fact_weather_daily
"""


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder in the shared folder and read it back.

    This cuts the lineage: later steps read the written rows instead of
    recomputing (and re-parsing) them, also after a lost executor.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/stage-{uuid.uuid4().hex[:12]}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
