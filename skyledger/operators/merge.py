"""Merging candidate measurements into the fact: newest revision wins.

The rule is a total order, so it does not depend on the order in which
payloads arrive or on how they are batched: the best candidate of a key has
the greatest (fetched_at, payload_id, pos); it replaces the stored row
unless the stored loaded_at is later (new wins a tie). Nulls are never
candidates, so a null never erases a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key, month_key
from ..functions.partitions import location_share, shuffle_partitions
from ..sources.payloads import array_column
from .payloads import PLACE_DAY

ID_KEY = ["location_id", "date_id", "variable_id"]
NATURAL_KEY = ["city", "country", "date", "variable_code"]


def merge_days(days: DataFrame, stored: DataFrame | None, codes: Sequence[str], variable_ids: Mapping[str, int]) -> DataFrame:
    """Merge the candidates in held_days with the stored rows of their months.

    `stored` may repeat keys, and is None if nothing is stored. The result holds one row per key of either side, with:
      value, loaded_at  the row to keep;
      outcome           'inserted', 'updated', 'unchanged', 'kept' for keys
                        with a candidate, 'stored' for keys without one.

    Both sides are shuffled once and together, a day of a payload as one row. Each month is dealt
    over a few partitions by location, so the result can be written by month as it lies.
    """
    names = [array_column(i) for i in range(len(codes))]
    place = ["month_id", "share", "location_id", "date_id"]
    n = shuffle_partitions(days)
    share = location_share(n)
    date_id = date_key(F.col("date"))
    new = days.select(month_key(date_id).alias("month_id"), share, "location_id", date_id.alias("date_id"), "fetched_at", "payload_id", "pos", *names)
    order = lambda v: F.when(F.col(v).isNotNull(), F.struct("fetched_at", "payload_id", "pos", F.col(v).alias("value")))
    best = [F.max(order(v)).alias(v) for v in names]
    if stored is None:  # no sets to collect, which is most of the work where they are empty
        no_facts = F.array().cast("array<struct<variable_id: long, loaded_at: timestamp, has_value: boolean, value: double>>")
        merged = new.repartition(n, "month_id", "share").groupBy(*place).agg(*best).withColumn("facts", no_facts)
    else:
        fact = F.struct("variable_id", "loaded_at", F.col("value").isNotNull().alias("has_value"), "value")
        old = stored.select(month_key(F.col("date_id")).alias("month_id"), share, "location_id", "date_id", fact.alias("fact"))
        rows = new.unionByName(old, allowMissingColumns=True).repartition(n, "month_id", "share")
        merged = rows.groupBy(*place).agg(F.collect_set("fact").alias("facts"), *best)
    latest = lambda variable: F.array_max(F.filter("facts", lambda f: f["variable_id"] == variable))
    ids = [F.lit(variable_ids[c]).cast("long") for c in codes]
    cell = lambda variable, best, fact: F.struct(variable.alias("variable_id"), best.alias("best"), fact.alias("fact"))
    no_candidate = F.lit(None).cast(merged.schema[names[0]].dataType)
    # Variables that the payloads do not bring keep their latest stored row.
    others = F.array_distinct(F.transform(F.filter("facts", lambda f: ~f["variable_id"].isin(*ids)), lambda f: latest(f["variable_id"])))
    cells = F.concat(
        F.array(*[cell(i, F.col(v), latest(i)) for i, v in zip(ids, names)]), F.transform(others, lambda f: cell(f["variable_id"], no_candidate, f))
    )
    found = merged.select(*place, F.inline(cells)).where("best is not null or fact is not null")
    stored_wins = F.col("best").isNull() | F.coalesce(F.col("fact.loaded_at") > F.col("best.fetched_at"), F.lit(False))
    outcome = (
        F.when(F.col("best").isNull(), F.lit("stored"))
        .when(F.col("fact").isNull(), F.lit("inserted"))
        .when(stored_wins, F.lit("kept"))
        .when(F.col("fact.value").isNull() | (F.col("fact.value") != F.col("best.value")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return found.select(
        *ID_KEY,
        "month_id",
        F.when(stored_wins, F.col("fact.value")).otherwise(F.col("best.value")).alias("value"),
        F.when(stored_wins, F.col("fact.loaded_at")).otherwise(F.col("best.fetched_at")).alias("loaded_at"),
        outcome.alias("outcome"),
    )


def merge_report(merged: DataFrame) -> DataFrame:
    """Per month with candidate keys: inserted, updated, unchanged, kept."""
    def n(kind):
        return F.count_if(F.col("outcome") == kind).alias(kind)

    return (
        merged.where(F.col("outcome") != "stored")
        .groupBy("month_id")
        .agg(n("inserted"), n("updated"), n("unchanged"), n("kept"))
        .orderBy("month_id")
    )


def revised_keys(days: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keys whose candidates disagree: first and final value, and counts.

    `days` are the candidate_days of distinct payloads (each payload_id once). They are
    grouped as they are, all variables of a day at once, so neither the shuffle
    nor the sort of a task ever holds a row per value.
    """
    cells = []
    for i, code in enumerate(codes):
        value = F.col(array_column(i)) + F.lit(0.0)  # -0.0 and 0.0 are the same value
        order = F.when(value.isNotNull(), F.struct("fetched_at", "payload_id", "pos", value.alias("value")))
        cells.append(
            F.struct(
                F.lit(code).alias("variable_code"),
                F.min(order)["value"].alias("first_value"),
                F.max(order)["value"].alias("final_value"),
                F.count(value).alias("n_candidates"),
                F.size(F.collect_set(value)).cast("long").alias("n_distinct"),
            ).alias(array_column(i))
        )
    per_day = days.groupBy(*PLACE_DAY).agg(*cells)
    return per_day.select(*PLACE_DAY, F.inline(F.array(*[array_column(i) for i in range(len(codes))]))).where(F.col("n_distinct") > 1)
