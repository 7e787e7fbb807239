"""Weekly client report and compliance summaries.

The plan is aggregate-before-join: the cleaned log is reduced to client-day
totals (partial aggregation on the map side), then to one row per client,
and only then joined to the client table.  Sums are exact decimals so the
rounded one-decimal values do not depend on partitioning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.functions.numeric import exact_sum, micro_sum, micro_to_double, round_half_away, trunc_long

MEASURES = ("calories", "protein_g", "carbs_g", "fat_g")
DAILY_COLUMNS = ["user_id", "date", "entries", "flagged_entries", "daily_calories",
                 "daily_protein_g", "daily_carbs_g", "daily_fat_g"]
REPORT_COLUMNS = [
    "user_id", "gender", "age", "goal", "activity_level", "daily_calorie_target",
    "weekly_calories", "avg_daily_calories", "weekly_protein_g", "weekly_carbs_g",
    "weekly_fat_g", "days_logged", "weekly_calorie_target", "weekly_calorie_delta",
    "goal_status", "macro_protein_pct", "macro_carbs_pct", "macro_fat_pct",
    "data_quality_mismatch_pct", "feedback_message", "week_processed",
]
SUMMARY_METRICS = [
    "total_users", "avg_daily_kcal", "avg_daily_target", "avg_weekly_delta",
    "users_on_track", "users_in_surplus", "users_in_deficit", "compliance_rate_pct",
    "avg_days_logged", "compliance_rag", "week_processed",
]
# Status labels and the on-track band (share of the weekly target).
ON_TRACK, SURPLUS, DEFICIT = "on_track", "surplus", "deficit"
ON_TRACK_BAND_DIVISOR = 10
# Red-amber-green thresholds on the rounded compliance rate (inclusive).
GREEN_AT, AMBER_AT = 40, 20


def batch_stamp(when: _dt.datetime | None = None) -> str:
    """The run's clock time as text; resolve once and pass to every table of the run."""
    return (when or _dt.datetime.now()).strftime("%Y-%m-%d %H:%M:%S")


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values, from an exact sum; null when there are none."""
    n = F.count(c)
    return F.when(n > 0, exact_sum(c).cast("double") / n)


def daily_sums(clean_log: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per client and day: entry and flag counts and exact sums in micro-units.

    A null date is one group of its own per client.
    """
    return clean_log.groupBy(*scope, "user_id", "date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("macro_mismatch")).alias("flagged_entries"),
        *[micro_sum(F.col(m)).alias(f"_sum_{m}") for m in MEASURES],
    )


def daily_totals(clean_log: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per client and day totals of the cleaned log, as doubles, not rounded."""
    d = daily_sums(clean_log, scope)
    names = {"calories": "daily_calories", "protein_g": "daily_protein_g",
             "carbs_g": "daily_carbs_g", "fat_g": "daily_fat_g"}
    return d.select(*scope, "user_id", "date", "entries", "flagged_entries",
                    *[micro_to_double(F.col(f"_sum_{m}")).alias(names[m]) for m in MEASURES])


def weekly_totals(daily: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per client: rounded weekly sums, mean daily calories, days logged, mismatch share.

    The mean divides by the days whose calorie total is not null; days
    logged counts distinct non-null dates (the day rows are already unique).
    """
    g = daily.groupBy(*scope, "user_id").agg(
        *[F.sum(f"_sum_{m}").alias(f"_w_{m}") for m in MEASURES],
        F.count("_sum_calories").alias("_days_with_calories"),
        F.count("date").alias("days_logged"),
        F.sum("entries").alias("_entries"),
        F.sum("flagged_entries").alias("_flagged"),
    )
    w_cal = micro_to_double(F.col("_w_calories"))
    return g.select(
        *scope, "user_id",
        round_half_away(w_cal, 1).alias("weekly_calories"),
        round_half_away(F.when(F.col("_days_with_calories") > 0,
                               w_cal / F.col("_days_with_calories")), 1).alias("avg_daily_calories"),
        round_half_away(micro_to_double(F.col("_w_protein_g")), 1).alias("weekly_protein_g"),
        round_half_away(micro_to_double(F.col("_w_carbs_g")), 1).alias("weekly_carbs_g"),
        round_half_away(micro_to_double(F.col("_w_fat_g")), 1).alias("weekly_fat_g"),
        "days_logged",
        round_half_away(F.col("_flagged") * 100.0 / F.col("_entries"), 1).alias("data_quality_mismatch_pct"),
    )


def goal_status(weekly: Column, target: Column) -> Column:
    """'on_track' within +/- a tenth of the target (inclusive), else surplus or deficit."""
    return (F.when(F.abs(weekly - target) <= target / ON_TRACK_BAND_DIVISOR, F.lit(ON_TRACK))
             .when(weekly > target, F.lit(SURPLUS))
             .otherwise(F.lit(DEFICIT)))


def macro_share(part: Column, p: Column, c: Column, f: Column) -> Column:
    """A macro's share of macro energy in percent, 1 dp; null when that energy is 0 or null."""
    energy = p * 4 + c * 4 + f * 9
    return round_half_away(part * 100.0 / F.nullif(energy, F.lit(0.0)), 1)


def feedback_message(status: Column, delta: Column, avg_daily: Column, target: Column,
                     goal: Column) -> Column:
    """The client's weekly sentence; null when any value it uses is null."""
    d = F.abs(trunc_long(delta)).cast("string")
    a = trunc_long(avg_daily).cast("string")
    t = target.cast("string")
    g = F.translate(goal, "_", " ")
    on_track = F.concat(F.lit("Great week! You averaged "), a, F.lit(" kcal/day against your "), t,
                        F.lit(" kcal target. You are on track with your "), g, F.lit(" goal."))
    surplus = F.concat(F.lit("You consumed "), d, F.lit(" kcal more than your weekly target ("), a,
                       F.lit(" kcal/day vs "), t,
                       F.lit(" kcal target). Consider reducing portion sizes to support your "), g,
                       F.lit(" goal."))
    deficit = F.concat(F.lit("You consumed "), d, F.lit(" kcal less than your weekly target ("), a,
                       F.lit(" kcal/day vs "), t,
                       F.lit(" kcal target). Try to increase your intake to fuel your "), g,
                       F.lit(" goal."))
    return (F.when(status == ON_TRACK, on_track)
             .when(status == SURPLUS, surplus)
             .otherwise(deficit))


def join_weekly_totals(clients: DataFrame, weekly: DataFrame, scope: Sequence[str] = (),
                       carry: Sequence[str] = ()) -> DataFrame:
    """Client rows left-joined to per-client weekly totals on ``user_id`` (and scope).

    Clients without entries keep their row with null measures; totals of
    users without a client row drop out; a repeated client row repeats.
    The totals side is one row per client, so the join never meets a hot key.
    """
    c = clients.select(*scope, *carry, "user_id", "gender", "age", "goal", "activity_level",
                       "daily_calorie_target")
    return c.join(weekly, [*scope, "user_id"], "left")


def weekly_target_delta(df: DataFrame, days: int = 7) -> DataFrame:
    """Add the weekly target (``days`` x daily target) and weekly calories minus it, 1 dp."""
    target = F.col("daily_calorie_target") * days
    return (df.withColumn("weekly_calorie_target", target)
              .withColumn("weekly_calorie_delta", round_half_away(F.col("weekly_calories") - target, 1)))


def stamp_batch(df: DataFrame, processed_at: str | None = None) -> DataFrame:
    """Add ``week_processed``: the run's clock time, resolved once and shared by the run's tables."""
    return df.withColumn("week_processed", F.lit(processed_at or batch_stamp()))


def compliance_rag(rate: Column, green: float = GREEN_AT, amber: float = AMBER_AT) -> Column:
    """'GREEN' at or above ``green``, 'AMBER' at or above ``amber``, else 'RED' (on the rounded rate)."""
    return (F.when(rate >= green, F.lit("GREEN"))
             .when(rate >= amber, F.lit("AMBER"))
             .otherwise(F.lit("RED")))


def weekly_report(clients: DataFrame, clean_log: DataFrame, processed_at: str,
                  scope: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """One report row per cleaned client row, with that client's week of food.

    Clients without entries keep their row with null measures and status
    'deficit'; entries of users without a client row drop out.  ``carry``
    names extra client columns to keep (after the scope columns).
    """
    weekly = weekly_totals(daily_sums(clean_log, scope), scope)
    j = weekly_target_delta(join_weekly_totals(clients, weekly, scope, carry))
    W = F.col("weekly_calories")
    T = F.col("weekly_calorie_target")
    P, C, Fa = F.col("weekly_protein_g"), F.col("weekly_carbs_g"), F.col("weekly_fat_g")
    j = (j.withColumn("goal_status", goal_status(W, T))
          .withColumn("macro_protein_pct", macro_share(P * 4, P, C, Fa))
          .withColumn("macro_carbs_pct", macro_share(C * 4, P, C, Fa))
          .withColumn("macro_fat_pct", macro_share(Fa * 9, P, C, Fa)))
    j = (j.withColumn("feedback_message",
                      feedback_message(F.col("goal_status"), F.col("weekly_calorie_delta"),
                                       F.col("avg_daily_calories"), F.col("daily_calorie_target"),
                                       F.col("goal")))
          .transform(stamp_batch, processed_at))
    return j.select(*scope, *carry, *REPORT_COLUMNS)


def compliance_summary(report: DataFrame, by: str = "goal", processed_at: str | None = None,
                       scope: Sequence[str] = (), green: float = GREEN_AT,
                       amber: float = AMBER_AT) -> DataFrame:
    """Per group of ``by``: counts, rounded means, status counts, compliance and its rating.

    Null ``by`` values form their own group.  ``processed_at`` defaults to the
    report's own stamp (the same batch).
    """
    status = F.col("goal_status")
    on = F.count_if(status == ON_TRACK)
    total = F.count(F.lit(1))
    rate = round_half_away(on * 100.0 / total, 1)
    g = report.groupBy(*scope, by).agg(
        total.alias("total_users"),
        round_half_away(exact_mean(F.col("avg_daily_calories")), 0).alias("avg_daily_kcal"),
        round_half_away(exact_mean(F.col("daily_calorie_target")), 0).alias("avg_daily_target"),
        round_half_away(exact_mean(F.col("weekly_calorie_delta")), 0).alias("avg_weekly_delta"),
        on.alias("users_on_track"),
        F.count_if(status == SURPLUS).alias("users_in_surplus"),
        F.count_if(status == DEFICIT).alias("users_in_deficit"),
        rate.alias("compliance_rate_pct"),
        round_half_away(exact_mean(F.col("days_logged")), 1).alias("avg_days_logged"),
        F.max("week_processed").alias("_stamp"),
    )
    rag = compliance_rag(F.col("compliance_rate_pct"), green, amber)
    stamp = F.lit(processed_at) if processed_at is not None else F.col("_stamp")
    return g.select(*scope, by, *SUMMARY_METRICS[:-2], rag.alias("compliance_rag"),
                    stamp.alias("week_processed"))


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


