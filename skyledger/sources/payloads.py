"""Parsing landed archive responses (one JSON body per payload row).

A body is one JSON object: header fields (latitude, longitude, timezone, ...)
and `daily`, an object with a `time` array of yyyy-MM-dd strings and one
array per catalogue variable, parallel to `time`.

Parsing is from_json with a schema built from the catalogue codes, first
with the value arrays typed as doubles and, only for bodies that fail that,
again with the arrays as text (see parse_bodies). The header coordinates are
read as doubles, so a string there marks the record as corrupt. Everything
runs inside the JVM as column expressions: no Python touches a body.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import BROADCAST_MAX_ROWS

# A value text is accepted when it reads wholly as a decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A time element must be exactly yyyy-MM-dd (and then name a real date).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CORRUPT = "_corrupt_record"


def catalog_codes(variable_catalog: DataFrame) -> list[str]:
    """The catalogue codes in catalog_pos order.

    The catalogue is a small fixed dimension (one row per measured variable);
    its codes name the arrays of a payload, so they are needed on the driver
    to build the parse schema.
    """
    rows = variable_catalog.select("catalog_pos", "code").collect()
    return [r["code"] for r in sorted(rows, key=lambda r: r["catalog_pos"])]


def array_column(i: int) -> str:
    """Internal name of the i-th catalogue array (codes may hold any text)."""
    return f"v{i}"


def _body_schema(codes: Sequence[str], value_type: str, time_type: str) -> str:
    arrays = ", ".join(
        f"`{c.replace('`', '``')}`: array<{time_type if c == 'time' else value_type}>" for c in ["time", *codes]
    )
    # As a variant, a time zone still tells whether it was a string or a number.
    body = f"struct<latitude: double, longitude: double, timezone: variant, daily: struct<{arrays}>>"
    return f"struct<bodies: array<{body}>, {CORRUPT}: string>"


def _read(schema: str, opts: dict[str, str]) -> Column:
    """The body as the only element of an array, so that anything behind the first object shows."""
    return F.from_json(F.concat(F.lit('{"bodies":['), F.col("body"), F.lit("]}")), schema, opts)


def _exists(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def parse_bodies(payloads: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Typed header and arrays of each payload row, or a rejection reason.

    Output columns: the payload's own columns except body, then
    `parse_reason` (null when accepted), latitude, longitude, timezone,
    `time` array<date> and v0..v{n-1} array<double> in catalogue order. The
    parsed columns are null when the payload is rejected. One row per input
    row (no de-duplication).

    A body is first read with the value arrays typed as doubles, which takes
    every body whose values are numbers or null without touching single
    values. Only a body that fails that reading (a numeric string, junk, a
    broken document) is read again with the arrays as text, and its values
    are checked one by one: a text that reads wholly as a decimal number is
    converted, anything else rejects the payload.
    """
    opts = {"columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    # An explicit date pattern turns off the lenient fallback that would
    # read "2024-01" as a date; a time that does not match makes the record
    # corrupt, so the payload takes the checked text path below.
    typed = _read(_body_schema(codes, "double", "date"), {**opts, "dateFormat": "yyyy-MM-dd"})
    keep = [c for c in payloads.columns if c != "body"]
    first = payloads.select(*keep, "body", typed.alias("t"))
    exact = F.col("t")[CORRUPT].isNull() & (F.size("t.bodies") == 1)
    loose = F.when(~exact & F.col("body").isNotNull(), _read(_body_schema(codes, "string", "string"), opts))
    read = first.select(*keep, F.col("body").isNull().alias("_no_body"), exact.alias("_exact"), "t", loose.alias("s"))
    broken = ~F.col("_exact") & (F.col("s")[CORRUPT].isNotNull() | (F.size("s.bodies") != 1))
    both = read.select(*keep, "_no_body", "_exact", broken.alias("_broken"), F.get("t.bodies", F.lit(0)).alias("t"), F.get("s.bodies", F.lit(0)).alias("s"))

    is_exact = F.col("_exact")

    def field(name):
        return F.when(is_exact, F.col("t")[name]).otherwise(F.col("s")[name])

    daily_t, daily_s = F.col("t")["daily"], F.col("s")["daily"]
    daily_missing = F.when(is_exact, daily_t.isNull()).otherwise(daily_s.isNull())
    time_t, time_s = daily_t["time"], daily_s["time"]
    text_arrays = [daily_s[c] for c in codes]
    # Each branch is tested on its own type (array<double> or array<string>).
    missing = [F.when(is_exact, daily_t[c].isNull()).otherwise(daily_s[c].isNull()) for c in codes]

    bad_date = F.when(is_exact, _exists(time_t, lambda t: t.isNull())).otherwise(
        _exists(
            time_s,
            lambda t: t.isNull() | ~t.rlike(DATE_PATTERN) | F.try_to_date(t, "yyyy-MM-dd").isNull(),
        )
    )
    zone = field("timezone")
    checks = [
        (F.col("error").isNotNull(), F.concat(F.lit("fetch failed: "), F.col("error"))),
        (F.col("_no_body"), F.lit("no body")),
        (F.col("_broken"), F.lit("malformed JSON or a field of the wrong type")),
        (field("latitude").isNull(), F.lit("latitude missing")),
        (field("longitude").isNull(), F.lit("longitude missing")),
        (zone.isNull() | (F.schema_of_variant(zone) != "STRING"), F.lit("timezone missing or not a string")),
        (daily_missing, F.lit("daily missing")),
        (F.when(is_exact, time_t.isNull()).otherwise(time_s.isNull()), F.lit("time missing")),
    ]
    checks += [(m, F.lit(f"array {c} missing")) for c, m in zip(codes, missing)]
    checks.append((bad_date, F.lit("time holds a null, malformed or impossible date")))
    checks += [
        (
            ~is_exact & _exists(arr, lambda v: v.isNotNull() & ~v.rlike(NUMBER_PATTERN)),
            F.lit(f"array {c} holds a value that is not a number"),
        )
        for c, arr in zip(codes, text_arrays)
    ]
    reason = F.coalesce(*[F.when(cond, msg) for cond, msg in checks])

    ok = reason.isNull()
    values = [
        F.when(is_exact, daily_t[c]).otherwise(F.transform(daily_s[c], lambda v: v.try_cast("double")))
        for c in codes
    ]
    return both.select(
        *keep,
        reason.alias("parse_reason"),
        F.when(ok, field("latitude")).alias("latitude"),
        F.when(ok, field("longitude")).alias("longitude"),
        F.when(ok, F.variant_get(zone, "$", "string")).alias("timezone"),
        F.when(
            ok,
            F.when(is_exact, time_t).otherwise(F.transform(time_s, lambda t: F.try_to_date(t, "yyyy-MM-dd"))),
        ).alias("time"),
        *[F.when(ok, v).alias(array_column(i)) for i, v in enumerate(values)],
    )


def parsed_view(parsed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """The parse result in its published shape (values as a code -> array map)."""
    values = F.map_from_arrays(
        F.array(*[F.lit(c) for c in codes]),
        F.array(*[F.col(array_column(i)) for i in range(len(codes))]),
    )
    rejected = F.col("parse_reason").isNotNull()
    return parsed.select(
        "payload_id",
        "city",
        "country",
        "fetched_at",
        rejected.alias("rejected"),
        F.col("parse_reason").alias("reason"),
        "latitude",
        "longitude",
        "timezone",
        "time",
        F.when(~rejected, values).alias("values"),
    )


def distinct_payloads(payloads: DataFrame, max_repeated: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per payload_id (rows equal in payload_id are identical copies).

    Copies are rare, so the bodies are not shuffled to find them: the ids
    that occur more than once are found from the payload_id column alone,
    and when that set is small enough to broadcast (checked), only the rows
    with those ids are de-duplicated; every other row passes through
    unshuffled. A large set falls back to a plain dropDuplicates.
    """
    repeated_ids = (
        payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("payload_id")
    )
    if repeated_ids.limit(max_repeated + 1).count() > max_repeated:
        return payloads.dropDuplicates(["payload_id"])
    ids = F.broadcast(repeated_ids)
    once = payloads.join(ids, "payload_id", "left_anti")
    copies = payloads.join(ids, "payload_id", "left_semi").dropDuplicates(["payload_id"])
    return once.unionByName(copies)
