"""What revisions did to a measurement: those kept out, as a newer state had arrived before, and every value it has had."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.partitions import shuffle_partitions
from ..sources.payloads import array_column
from .payloads import PLACE_DAY

LOCATION_DAY = ("location_id", "date")
# Payloads of one block are compared one by one; of earlier blocks only the latest fetch counts.
BLOCK = 4096


def late_revisions(days: DataFrame, codes: Sequence[str], variable_ids: Mapping[str, int], stored: DataFrame, block: int = BLOCK) -> DataFrame:
    """Keys with a candidate that was kept out, the value that stays, and the latest one kept out.

    days are the candidate_days of distinct payloads, near by LOCATION_DAY, stored the fact before the load. Payloads
    arrive in payload_id order; a candidate is kept out if an earlier one of its key, or the stored row, is newer. All
    variables of a day are judged at once, each in its own column, block by block of payload_ids.
    """
    names = [array_column(i) for i in range(len(codes))]
    place = [*LOCATION_DAY, "city", "country"]
    # A payload may repeat a date: its last value counts.
    last = [F.max(F.when(F.col(v).isNotNull(), F.struct("pos", F.col(v).alias("value"))))["value"].alias(v) for v in names]
    known = days.groupBy(*place, "payload_id", "fetched_at").agg(*last).withColumn("block", F.floor(F.col("payload_id") / block))
    latest = F.struct("loaded_at", F.col("value").isNotNull().alias("has_value"), "value")
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    facts = stored.select("location_id", day.alias("date"), "variable_id", latest.alias("latest")).where("date is not null")
    facts = facts.repartition(shuffle_partitions(stored), *LOCATION_DAY).groupBy(*LOCATION_DAY).agg(
        *[F.max(F.when(F.col("variable_id") == variable_ids[c], F.col("latest"))).alias(f"s_{v}") for c, v in zip(codes, names)]
    )
    # Merged, not broadcast: the fact is large, however small its files are.
    rows = known.join(facts.hint("merge"), [*LOCATION_DAY], "left")

    earlier = Window.partitionBy(*LOCATION_DAY).orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(*LOCATION_DAY, "block").orderBy("payload_id").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{name}_{v}": F.max(F.when(F.col(v).isNotNull(), F.col("fetched_at"))).over(w) for v in names for name, w in (("b", earlier), ("w", in_block))}
    cells = []
    for code, v in zip(codes, names):
        order = F.when(F.col(v).isNotNull(), F.struct("fetched_at", "payload_id", F.col(v).alias("value")))
        late = F.col(v).isNotNull() & F.coalesce(F.greatest(f"b_{v}", f"w_{v}", F.col(f"s_{v}")["loaded_at"]) > F.col("fetched_at"), F.lit(False))
        cells.append(
            F.struct(
                F.lit(code).alias("variable_code"), F.max(order).alias("best"), F.max(F.when(late, order)).alias("kept_out"),
                F.count_if(late).alias("n_kept_out"), F.max(f"s_{v}").alias("stored"),
            ).alias(v)
        )
    found = rows.withColumns(before).groupBy(*place).agg(*cells).select(*place, F.inline(F.array(*names)))
    stays = F.coalesce(F.col("stored.loaded_at") > F.col("best.fetched_at"), F.lit(False))
    return found.where("n_kept_out > 0").select(
        "city", "country", "date", "variable_code",
        F.when(stays, F.col("stored.value")).otherwise(F.col("best.value")).alias("value"),
        F.when(stays, F.col("stored.loaded_at")).otherwise(F.col("best.fetched_at")).alias("loaded_at"),
        "n_kept_out", F.col("kept_out.value").alias("late_value"), F.col("kept_out.fetched_at").alias("late_fetched_at"),
    )


def measurement_history(days: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Every value that each measurement has had, with the time from valid_from until before valid_to that it held.

    days are the candidate_days of distinct payloads. At any moment the candidate fetched last counts; valid_to is null
    for the value known now. Fetching the same value again starts no new row. All variables of a day are followed at
    once, each in its own column, and only their changes become rows.
    """
    names = [array_column(i) for i in range(len(codes))]
    last = [F.max(F.when(F.col(v).isNotNull(), F.struct("payload_id", "pos", F.col(v).alias("value"))))["value"].alias(v) for v in names]
    known = days.groupBy(*PLACE_DAY, "fetched_at").agg(*last)

    in_time = Window.partitionBy(*PLACE_DAY).orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy(*PLACE_DAY).orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
    states = known.withColumns({f"b_{v}": F.last(v, True).over(in_time) for v in names})
    changed = {v: F.col(v).isNotNull() & (F.col(f"b_{v}").isNull() | (F.col(f"b_{v}") != F.col(v))) for v in names}
    changes = states.select(*PLACE_DAY, "fetched_at", *[F.when(changed[v], F.col(v)).alias(v) for v in names])
    until = {f"u_{v}": F.last(F.when(F.col(v).isNotNull(), F.col("fetched_at")), True).over(back) for v in names}
    cells = [
        F.struct(F.lit(c).alias("variable_code"), F.col(v).alias("value"), F.col("fetched_at").alias("valid_from"), F.col(f"u_{v}").alias("valid_to"))
        for c, v in zip(codes, names)
    ]
    return changes.withColumns(until).select(*PLACE_DAY, F.inline(F.array(*cells))).where("value is not null")
