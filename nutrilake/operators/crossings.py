"""When in the day a client's intake passes the calorie target."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import MICRO, micro_sum, micro_to_double, round_half_away

ORDER = ("timestamp", "log_id")


def first_crossings(log: DataFrame, targets: Callable[[DataFrame], DataFrame], scope: Sequence[str] = ()) -> DataFrame:
    """Per client and day the first entry, by time and log id, after which the calories eaten so far are above the target.

    ``targets`` adds ``daily_calorie_target`` to rows of ``user_id`` and ``date``. Running calories are rounded to one
    decimal before they are compared; null calories add nothing, entries without a time are left out.

    The running total is first taken over the minutes of a day, at most 1440 rows however much an account
    logs. Only minutes in which the total can pass the target are then looked at entry by entry.
    """
    day = [*scope, "user_id", "date"]
    entries = log.filter(F.col("timestamp").isNotNull()).select(
        *day, *ORDER, (F.hour("timestamp") * 60 + F.minute("timestamp")).alias("_minute"), F.coalesce("calories", F.lit(0.0)).alias("_eaten"))
    minutes = entries.groupBy(*day, "_minute").agg(
        micro_sum(F.col("_eaten")).alias("_sum"), micro_sum(F.greatest("_eaten", F.lit(0.0))).alias("_most"))
    by_day = Window.partitionBy(*day)
    total = F.sum("_sum").over(by_day.orderBy("_minute"))
    held = targets(minutes.select("user_id", "date").distinct()).filter(F.col("daily_calorie_target").isNotNull())
    target = F.col("daily_calorie_target")
    passed = F.when(round_half_away(micro_to_double(F.col("_total")), 1) > target, F.col("_minute"))
    before = F.col("_total") - F.col("_sum")
    open_minutes = (minutes.withColumn("_total", total).join(held, ["user_id", "date"])
                    .withColumn("_passed", F.min(passed).over(by_day))
                    .filter((before + F.col("_most") >= (target - 0.1) * MICRO)
                            & (F.coalesce("_passed", "_minute") >= F.col("_minute")))
                    .select(*day, "_minute", before.alias("_before"), "daily_calorie_target"))
    within = Window.partitionBy(*day, "_minute").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    running = round_half_away(micro_to_double(F.col("_before") + micro_sum(F.col("_eaten")).over(within)), 1)
    over = (entries.join(open_minutes, [*day, "_minute"]).withColumn("running_calories", running)
            .filter(F.col("running_calories") > target))
    result = F.struct(*ORDER, "running_calories", "daily_calorie_target")
    return (over.groupBy(*day).agg(F.min(result).alias("_first"))
                .select(*day, "_first.log_id", "_first.timestamp", "_first.running_calories", "_first.daily_calorie_target"))
