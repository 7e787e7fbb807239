"""Coaching insights over the cleaned log and the weekly report.

Aggregations are taken at the finest useful grain first (client x food,
client x day) so that the shuffle carries reduced rows; food names are
normalised once per distinct raw name and joined back.  Top-k lists use ``row_number() <= k``,
which Spark plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import exact_sum, round_half_away
from nutrilake.functions.text import join_food_names, with_food_name
from nutrilake.operators.reports import ON_TRACK, exact_mean


def clean_label(c: Column) -> Column:
    """Label compared after trimming white space and lower-casing."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def user_goals(raw_clients: DataFrame) -> DataFrame:
    """Distinct (user_id, goal) pairs of the client export; null goal kept."""
    return raw_clients.select("user_id", "goal").distinct()


def macro_split_by_goal(report: DataFrame) -> DataFrame:
    """Per goal: clients with a macro split and the unrounded mean shares."""
    has = (F.col("macro_protein_pct").isNotNull() & F.col("macro_carbs_pct").isNotNull()
           & F.col("macro_fat_pct").isNotNull())
    return report.groupBy("goal").agg(
        F.count_if(has).alias("clients_with_split"),
        *[exact_mean(F.when(has, F.col(f"macro_{m}_pct"))).alias(f"avg_{m}_pct")
          for m in ("protein", "carbs", "fat")])


def meal_type_energy_split(clean_log: DataFrame) -> DataFrame:
    """Per meal type: entries, total and mean calories, share of all logged energy."""
    g = clean_log.groupBy(clean_label(F.col("meal_type")).alias("meal_type")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(exact_sum(F.col("calories")), F.lit(0).cast("decimal(28,6)")).alias("_total"),
        exact_mean(F.col("calories")).alias("mean_calories"))
    grand = F.sum("_total").over(Window.partitionBy())
    return g.select("meal_type", "entries", F.col("_total").cast("double").alias("total_calories"),
                    "mean_calories",
                    F.when(grand != 0, F.col("_total").cast("double") * 100.0 / grand.cast("double"))
                    .alias("energy_share_pct"))


def weekday_intake_profile(daily: DataFrame) -> DataFrame:
    """Per weekday: client-days, entries and mean daily calories (from client-day totals)."""
    d = daily.filter(F.col("date").isNotNull())
    return d.groupBy(F.date_format("date", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("client_days"),
        F.sum("entries").alias("entries"),
        exact_mean(F.col("daily_calories")).alias("mean_daily_calories"))


def hourly_logging_profile(clean_log: DataFrame) -> DataFrame:
    """Entries and distinct clients per hour of day and meal type."""
    return (clean_log.filter(F.col("hour").isNotNull())
                     .groupBy("hour", clean_label(F.col("meal_type")).alias("meal_type"))
                     .agg(F.count(F.lit(1)).alias("entries"),
                          F.count_distinct("user_id").alias("distinct_users")))


def user_food_counts(clean_log: DataFrame, raw_log: DataFrame | None = None) -> DataFrame:
    """Entries per (client, normal food name); raw names are reduced before normalising.

    ``raw_log``, the log before cleaning, lists the food names without cleaning it a second time.
    """
    per_raw = (clean_log.filter(F.col("food_item").isNotNull())
                        .groupBy("user_id", "food_item").agg(F.count(F.lit(1)).alias("_n")))
    named = join_food_names(per_raw, raw_log)
    return named.groupBy("user_id", "food_name").agg(F.sum("_n").alias("entries"))


def top_foods_per_goal(clean_log: DataFrame, raw_clients: DataFrame, k: int = 10,
                       raw_log: DataFrame | None = None) -> DataFrame:
    """The ``k`` most logged foods of each goal, ties broken by name."""
    per_goal = (user_food_counts(clean_log, raw_log).join(user_goals(raw_clients), "user_id")
                .groupBy("goal", "food_name")
                .agg(F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("users")))
    w = Window.partitionBy("goal").orderBy(F.col("entries").desc(), F.col("food_name").asc())
    ranked = per_goal.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("goal", "rank", "food_name", "entries", "users")


def target_gap_leaders(report: DataFrame, k: int = 20) -> DataFrame:
    """Per goal, the ``k`` report rows furthest from their weekly target."""
    rows = report.filter(F.col("weekly_calorie_delta").isNotNull())
    w = Window.partitionBy("goal").orderBy(F.abs("weekly_calorie_delta").desc(), F.col("user_id").asc(),
                                           F.col("daily_calorie_target").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "goal", "rank", "user_id", "daily_calorie_target", "weekly_calorie_delta", "goal_status")


def intake_consistency(daily: DataFrame) -> DataFrame:
    """Per client with two or more logged days: mean, sample deviation and variation of daily calories."""
    d = daily.filter(F.col("date").isNotNull() & F.col("daily_calories").isNotNull())
    g = d.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"),
                                 F.avg("daily_calories").alias("mean_daily_calories"),
                                 F.stddev_samp("daily_calories").alias("stddev_daily_calories"))
    return g.filter(F.col("days") >= 2).withColumn(
        "cv", F.when(F.col("mean_daily_calories") != 0,
                     F.col("stddev_daily_calories") / F.col("mean_daily_calories")))


def food_item_profile(clean_log: DataFrame, raw_log: DataFrame | None = None) -> DataFrame:
    """Per normal food name: entries, clients, mean energy and macros, mismatch share.

    Measures are summed per food alone. Clients are counted from bare (food, client) pairs, which
    ``raw_log``, the log before cleaning, holds as well: cleaning removes repeats of a pair, never its last row.
    """
    measures = ("calories", "protein_g", "carbs_g", "fat_g")
    known = F.col("food_item").isNotNull()
    per_raw = clean_log.filter(known).groupBy("food_item").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("macro_mismatch")).alias("_bad"),
        *[exact_sum(F.col(m)).alias(f"_s_{m}") for m in measures],
        *[F.count(m).alias(f"_c_{m}") for m in measures])
    g = with_food_name(per_raw).groupBy("food_name").agg(
        F.sum("_n").alias("entries"), F.sum("_bad").alias("_bad"),
        *[F.sum(f"_s_{m}").alias(f"_s_{m}") for m in measures],
        *[F.sum(f"_c_{m}").alias(f"_c_{m}") for m in measures])
    pairs = (clean_log if raw_log is None else raw_log).filter(known).select("food_item", "user_id").distinct()
    users = join_food_names(pairs, raw_log).groupBy("food_name").agg(F.count_distinct("user_id").alias("users"))
    means = [F.when(F.col(f"_c_{m}") > 0, F.col(f"_s_{m}").cast("double") / F.col(f"_c_{m}"))
             .alias(f"mean_{m}") for m in measures]
    return g.join(users, "food_name").select("food_name", "entries", "users", *means,
                                             (F.col("_bad") * 100.0 / F.col("entries")).alias("mismatch_pct"))


def tenure_cohort_compliance(report_with_join: DataFrame) -> DataFrame:
    """Compliance by join month (yyyy-MM) of the clean join date."""
    on = F.count_if(F.col("goal_status") == ON_TRACK)
    total = F.count(F.lit(1))
    return report_with_join.groupBy(F.date_format("join_date", "yyyy-MM").alias("join_month")).agg(
        total.alias("total_users"), on.alias("users_on_track"),
        round_half_away(on * 100.0 / total, 1).alias("compliance_rate_pct"),
        round_half_away(exact_mean(F.col("avg_daily_calories")), 0).alias("avg_daily_kcal"))
