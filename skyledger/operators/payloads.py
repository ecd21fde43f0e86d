"""From parsed payloads to long measurements, with a verdict per payload.

A payload passes four stages in order: fetch (no error), parse (the body
fits the response schema), validate (every value array as long as `time`)
and resolve (the location is known and no non-null value falls outside the
calendar). The first stage that stops it is its quarantine stage. All the
checks are array expressions on the wide row and a broadcast lookup of the
location, so assessing payloads never shuffles them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key, month_key
from ..functions.joins import dimension, small_side
from ..functions.partitions import shuffle_partitions
from ..functions.text import location_label
from ..settings import CALENDAR_END, CALENDAR_START
from ..sources.payloads import array_column

DAY = "d"  # the zipped per-day struct: d.time, d.v0 .. d.v{n-1}


def length_check(codes: Sequence[str]) -> Column:
    """First array (in catalogue order) whose length differs from time's.

    A struct (code, actual_length) or null when every length matches.
    """
    n = F.size("time")
    return F.coalesce(
        *[
            F.when(
                F.size(array_column(i)) != n,
                F.struct(F.lit(c).alias("code"), F.size(array_column(i)).alias("length")),
            )
            for i, c in enumerate(codes)
        ]
    )


def length_message(bad: Column) -> Column:
    return F.format_string("array %s has %d values, expected %d", bad["code"], bad["length"], F.size("time"))


def invalid_payloads(parsed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Quarantine rows of the accepted payloads that validation rejects, with the message."""
    bad = length_check(codes)
    rejected = parsed.where(F.col("parse_reason").isNull() & bad.isNotNull())
    return rejected.select(
        "payload_id", "city", "country", "fetched_at", F.lit("validate").alias("stage"), length_message(bad).alias("reason")
    )


def validate_payloads(parsed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Per accepted payload: valid, and the first offending array if not."""
    bad = length_check(codes)
    return parsed.where(F.col("parse_reason").isNull()).select(
        "payload_id",
        bad.isNull().alias("valid"),
        bad["code"].alias("bad_code"),
        bad["length"].cast("int").alias("actual_length"),
        F.when(bad.isNotNull(), F.size("time")).cast("int").alias("expected_length"),
    )


def _days(n_codes: int) -> Column:
    """time and the value arrays zipped into one array of per-day structs."""
    return F.arrays_zip(F.col("time"), *[F.col(array_column(i)) for i in range(n_codes)])


def assess_payloads(
    parsed: DataFrame,
    codes: Sequence[str],
    locations: DataFrame,
    variable_ids: Mapping[str, int] | None = None,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
    listed_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the verdict of every payload row: stage, reason, ids and counts.

    `locations` holds the known (city, country) keys, with location_id when
    ids are wanted. `variable_ids` maps catalogue codes to variable_id; a
    code without an id fails a payload that has a non-null value for it.
    Added columns: location_id, stage ('fetch', 'parse', 'validate',
    'resolve' or null when it loads), reason, loaded, collected, upserted
    and `days`, the zipped per-day array the long rows are exploded from;
    with `listed_keys` (city, country of the location list) also `listed`,
    and the raw counts n_collected and n_values for judged_by_list.
    """
    n = len(codes)
    keys = locations.select(
        "city",
        "country",
        (F.col("location_id") if "location_id" in locations.columns else F.lit(0).cast("long")).alias(
            "location_id"
        ),
    )
    rows = parsed.join(small_side(keys), ["city", "country"], "left").withColumn("days", _days(n))

    def any_value(d: Column, idx: Sequence[int]) -> Column:
        if not idx:
            return F.lit(False)
        out = d[array_column(idx[0])].isNotNull()
        for i in idx[1:]:
            out = out | d[array_column(i)].isNotNull()
        return out

    all_idx = list(range(n))
    outside = F.exists(
        "days",
        lambda d: (
            (d["time"] < F.lit(calendar_start)) | (d["time"] > F.lit(calendar_end))
        )
        & any_value(d, all_idx),
    )
    unknown_idx = [] if variable_ids is None else [i for i, c in enumerate(codes) if c not in variable_ids]
    unknown_var = F.exists("days", lambda d: any_value(d, unknown_idx)) if unknown_idx else F.lit(False)

    bad_len = length_check(codes)
    parse_failed = F.col("parse_reason").isNotNull()
    stage = (
        F.when(F.col("error").isNotNull(), F.lit("fetch"))
        .when(parse_failed, F.lit("parse"))
        .when(bad_len.isNotNull(), F.lit("validate"))
        .when(F.col("location_id").isNull() | outside | unknown_var, F.lit("resolve"))
    )
    reason = (
        F.when(F.col("error").isNotNull(), F.col("parse_reason"))
        .when(parse_failed, F.col("parse_reason"))
        .when(
            bad_len.isNotNull(),
            length_message(bad_len),
        )
        .when(F.col("location_id").isNull(), F.lit("unknown location"))
        .when(outside, F.lit("a value is dated outside the calendar"))
        .when(unknown_var, F.lit("a variable is not in the variable dimension"))
    )
    loaded = stage.isNull()
    listed = F.lit(True)
    if listed_keys is not None:
        rows = rows.join(
            dimension(listed_keys.select("city", "country").distinct().withColumn("_listed", F.lit(True))),
            ["city", "country"],
            "left",
        )
        listed = F.coalesce(F.col("_listed"), F.lit(False))
    non_null = F.aggregate(
        "days",
        F.lit(0).cast("long"),
        lambda acc, d: acc
        + sum((F.when(d[array_column(i)].isNotNull(), 1).otherwise(0) for i in all_idx), F.lit(0)),
    )
    return rows.select(
        *parsed.columns,
        F.when(loaded, F.col("location_id")).alias("location_id"),
        "days",
        stage.alias("stage"),
        reason.alias("reason"),
        loaded.alias("loaded"),
        F.when(loaded, F.size("time") * F.lit(n)).otherwise(0).cast("long").alias("collected"),
        F.when(loaded, non_null).otherwise(0).cast("long").alias("upserted"),
        listed.alias("listed"),
        F.coalesce(F.size("time") * F.lit(n), F.lit(0)).cast("long").alias("n_collected"),
        F.coalesce(non_null, F.lit(0)).cast("long").alias("n_values"),
    )


def days_within(assessed: DataFrame, codes: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Verdicts in which only the values dated first to last count."""
    days = F.filter("days", lambda d: d["time"].between(F.lit(first), F.lit(last)))
    within = assessed.withColumn("days", days)
    n_values = F.aggregate("days", F.lit(0), lambda n, d: n + sum((d[array_column(i)].isNotNull().cast("int") for i in range(len(codes))), F.lit(0)))
    return within.withColumns(
        {
            "collected": F.when(F.col("loaded"), F.size("days") * F.lit(len(codes))).otherwise(0).cast("long"),
            "upserted": F.when(F.col("loaded"), n_values).otherwise(0).cast("long"),
        }
    )


def judged_by_list(assessed: DataFrame) -> DataFrame:
    """Verdicts with locations judged against the location list only.

    A load resolves locations against the location dimension (stored and
    listed keys); the quarantine and the run summary of the payload table
    itself count a payload whose location is not listed as failed at the
    resolve stage. Needs the listed, n_collected and n_values columns.
    """
    early = F.col("stage").isin("fetch", "parse", "validate")
    stage = F.when(early, F.col("stage")).when(~F.col("listed"), F.lit("resolve")).otherwise(F.col("stage"))
    reason = (
        F.when(early, F.col("reason"))
        .when(~F.col("listed"), F.lit("location not in the location list"))
        .otherwise(F.col("reason"))
    )
    loaded = stage.isNull()
    return assessed.withColumns(
        {
            "stage": stage,
            "reason": reason,
            "loaded": loaded,
            "collected": F.when(loaded, F.col("n_collected")).otherwise(F.lit(0).cast("long")),
            "upserted": F.when(loaded, F.col("n_values")).otherwise(F.lit(0).cast("long")),
        }
    )


def day_rows(assessed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per day position of each row: pos, date and a column for each code."""
    carried = [c for c in assessed.columns if c in KEEP_ON_LONG]
    exploded = assessed.select(*carried, F.posexplode("days").alias("pos", DAY))
    values = [F.col(DAY)[array_column(i)].alias(array_column(i)) for i in range(len(codes))]
    return exploded.select(*carried, F.col("pos").cast("int").alias("pos"), F.col(DAY)["time"].alias("date"), *values)


def unfold(days: DataFrame, codes: Sequence[str], variable_ids: Mapping[str, int] | None = None) -> DataFrame:
    """One row per code of each day row, with variable_code, value and variable_id."""
    per_code = []
    for i, c in enumerate(codes):
        vid = None if variable_ids is None else variable_ids.get(c)
        per_code.append(
            F.struct(
                F.lit(c).alias("variable_code"),
                F.col(array_column(i)).alias("value"),
                F.lit(vid).cast("long").alias("variable_id"),
            )
        )
    arrays = {array_column(i) for i in range(len(codes))}
    return days.select(*[c for c in days.columns if c not in arrays], F.inline(F.array(*per_code)))


def long_rows(assessed: DataFrame, codes: Sequence[str], variable_ids: Mapping[str, int] | None = None) -> DataFrame:
    """One row per day position and catalogue code of each row, nulls kept.

    posexplode of the zipped days gives (pos, day); each day then unfolds
    into one row per code with inline. Both are generators over small
    structs, so a long payload costs time linear in its length.
    """
    return unfold(day_rows(assessed, codes), codes, variable_ids)


KEEP_ON_LONG = ("payload_id", "city", "country", "fetched_at", "location_id", "loaded")

TO_LONG_COLUMNS = ["payload_id", "pos", "variable_code", "city", "country", "fetched_at", "date", "value"]


def to_long(assessed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Long rows of payloads that parse and validate (resolve is not applied)."""
    ok = assessed.where(F.col("stage").isNull() | (F.col("stage") == "resolve"))
    return long_rows(ok, codes).select(*TO_LONG_COLUMNS)


def drop_missing(long: DataFrame) -> DataFrame:
    """Long rows with a value (null values never reach the fact)."""
    return long.where(F.col("value").isNotNull())


def resolve_keys(assessed: DataFrame, codes: Sequence[str], variable_ids: Mapping[str, int]) -> DataFrame:
    """Long rows of validated payloads with surrogate ids and date keys.

    `failed` marks every row of a payload that resolve rejects; its ids are
    then null.
    """
    ok = assessed.where(F.col("stage").isNull() | (F.col("stage") == "resolve"))
    rows = long_rows(ok, codes, variable_ids)
    failed = ~F.col("loaded")
    return rows.select(
        "payload_id",
        "pos",
        "variable_code",
        F.when(~failed, F.col("location_id")).alias("location_id"),
        date_key(F.col("date")).alias("date_id"),
        F.when(~failed, F.col("variable_id")).alias("variable_id"),
        "value",
        failed.alias("failed"),
    )


PLACE_DAY = ("city", "country", "date")


def candidate_days(assessed: DataFrame, codes: Sequence[str], near: Sequence[str] = PLACE_DAY, spread: int = 1) -> DataFrame:
    """Day rows of loadable payloads that hold a value, with those equal in `near` in one partition.

    Candidates are brought together while a day is still one row, which is far less than its single values
    with their keys. Groupings, windows and joins by `near` (and more columns) need no further shuffle.
    spread: how many times the session's number of partitions, for a caller that unfolds the days.
    """
    return held_days(assessed, codes).repartition(spread * shuffle_partitions(assessed), *near)


def held_days(assessed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Day rows of loadable payloads that hold a value, where they are."""
    days = day_rows(assessed.where(F.col("loaded")), codes)
    return days.where(F.coalesce(*[array_column(i) for i in range(len(codes))]).isNotNull())


def candidate_months(assessed: DataFrame, codes: Sequence[str]) -> list[int]:
    """The months (yyyyMM) that candidates fall in, at most one per calendar month."""
    held = F.filter("days", lambda d: F.coalesce(*[d[array_column(i)] for i in range(len(codes))]).isNotNull())
    months = F.array_distinct(F.transform(held, lambda d: month_key(date_key(d["time"]))))
    return [r["m"] for r in assessed.where("loaded").select(F.explode(months).alias("m")).distinct().collect()]


def candidates(assessed: DataFrame, codes: Sequence[str], variable_ids: Mapping[str, int] | None = None) -> DataFrame:
    """Non-null values of loadable payloads: what a merge may write. Those of one PLACE_DAY are in one partition."""
    days = candidate_days(assessed, codes, spread=4)
    return unfold(days, codes, variable_ids).where(F.col("value").isNotNull())


STATUS_COLUMNS = ["payload_id", "city", "country", "fetched_at", "label", "loaded", "collected", "upserted"]


def payload_status(assessed: DataFrame) -> DataFrame:
    """One row per distinct payload_id: loads or not, and its two counts.

    Copies of a payload are identical, so the narrow status rows are
    de-duplicated instead of the (large) bodies.
    """
    return (
        assessed.select(
            "payload_id",
            "city",
            "country",
            "fetched_at",
            location_label(F.col("city"), F.col("country")).alias("label"),
            "loaded",
            "collected",
            "upserted",
        )
        .dropDuplicates(["payload_id"])
    )


QUARANTINE_COLUMNS = ["payload_id", "city", "country", "fetched_at", "stage", "reason"]


def quarantine_payloads(assessed: DataFrame) -> DataFrame:
    """One row per distinct payload_id that cannot be loaded, with its stage."""
    return assessed.where(~F.col("loaded")).select(*QUARANTINE_COLUMNS).dropDuplicates(["payload_id"])


def ingestion_stats(status: DataFrame, entries: DataFrame) -> DataFrame:
    """The run summary from payload_status rows and the location list.

    Status rows are first reduced per label (sums, and the smallest failed
    payload_id); the distinct (city, country) keys of the list are tagged
    and unioned in, and one aggregate yields the row. failed_locations lists
    each failing label once, ordered by that smallest payload_id; it has one
    entry per failing location, so it is bounded by the location dimension.
    """
    per_label = status.groupBy("label").agg(
        F.min(F.when(~F.col("loaded"), F.col("payload_id"))).alias("first_failed"),
        F.sum("collected").alias("collected"),
        F.sum("upserted").alias("upserted"),
    )
    keys = entries.select("city", "country").distinct()
    rows = per_label.select(
        F.lit(False).alias("is_key"), "label", "first_failed", "collected", "upserted"
    ).unionByName(
        keys.select(
            F.lit(True).alias("is_key"),
            F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("long").alias("first_failed"),
            F.lit(None).cast("long").alias("collected"),
            F.lit(None).cast("long").alias("upserted"),
        )
    )
    failed = F.sort_array(
        F.collect_list(F.when(F.col("first_failed").isNotNull(), F.struct("first_failed", "label")))
    )
    return rows.agg(
        F.count_if("is_key").alias("locations"),
        F.coalesce(F.sum("collected"), F.lit(0)).cast("long").alias("measurements_collected"),
        F.coalesce(F.sum("upserted"), F.lit(0)).cast("long").alias("measurements_upserted"),
        F.transform(failed, lambda x: x["label"]).alias("failed_locations"),
    )
