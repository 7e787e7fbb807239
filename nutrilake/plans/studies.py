"""Studies of how clients eat, whether it helps them, and which of their measurements to doubt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import micro_sum, micro_to_double, nan_to_null, round_half_away
from nutrilake.functions.text import join_food_names
from nutrilake.operators.reports import exact_mean
from nutrilake.plans import jobs
from nutrilake.plans.followup import ARRIVAL, last_lines
from nutrilake.plans.uploads import UploadBatch, reports_by_week
from nutrilake.sources import tables
from nutrilake.sources.layers import LayerStore

MEASURES = ("height_cm", "weight_kg")
CELL = ("age_from", "gender", "goal")
RELEASED = ("days_logged", "avg_daily_calories", "macro_protein_pct", "macro_carbs_pct", "macro_fat_pct", "goal_status")


def occasions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Eating occasions of the cleaned ``log``: entries at most ``gap_minutes`` (1 or more) after the one before them belong together.

    Entries of one minute always do, so they are summed up first; an account has few minutes, however much it logs.
    An occasion's totals are the running totals at its end less those before its start, so one sort by client and
    time serves every step.
    """
    minutes = log.filter("timestamp IS NOT NULL").groupBy(
        "user_id", F.to_date("timestamp"), F.hour("timestamp"), F.minute("timestamp")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"), micro_sum(F.col("calories")).alias("sum"))
    in_order = Window.partitionBy("user_id").orderBy("first")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    apart = 60 * gap_minutes
    marked = minutes.select(
        "user_id", "first", "last", "n", "sum", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("next"),
        F.sum("n").over(so_far).alias("all_n"), F.sum("sum").over(so_far).alias("all_sum"), F.count("sum").over(so_far).alias("all_known"))
    starts = F.col("before").isNull() | (F.timestamp_diff("SECOND", "before", "first") > apart)
    ends = F.col("next").isNull() | (F.timestamp_diff("SECOND", "last", "next") > apart)
    at_start = F.last(F.when(starts, F.struct(
        "first", "before", (F.col("all_n") - F.col("n")).alias("n"), (F.col("all_sum") - F.coalesce("sum", F.lit(0))).alias("sum"),
        (F.col("all_known") - F.col("sum").isNotNull().cast("int")).alias("known"))), ignorenulls=True).over(so_far)
    found = marked.select("*", at_start.alias("start"), ends.alias("ends")).filter("ends")
    eaten = F.when(F.col("all_known") > F.col("start.known"), F.col("all_sum") - F.coalesce("start.sum", F.lit(0)))
    return found.select("user_id", F.col("start.first").alias("started_at"), F.col("last").alias("ended_at"),
                        (F.col("all_n") - F.col("start.n")).alias("entries"), micro_to_double(eaten).alias("calories"),
                        (F.timestamp_diff("SECOND", "start.before", "start.first") / 3600).alias("hours_without_food"))


def eating_occasions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's eating occasions and the hours without food before them."""
    return occasions(jobs.weekly_inputs(spark, folder)[1])


def food_pairs(log: DataFrame, one_in: int = 200) -> DataFrame:
    """Pairs of foods that are together in at least one of ``one_in`` baskets, a client's different foods of a day.

    Such a pair's foods are each in as many baskets, and few foods are. Pairs are made of those
    only, so the length of a basket is bounded whatever an account logs.
    """
    named = log.filter("date IS NOT NULL AND food_item IS NOT NULL").select("user_id", "date", "food_item").distinct()
    foods = join_food_names(named).select("user_id", "date", "food_name").distinct().persist()
    total = foods.select("user_id", "date").distinct().count()
    often = foods.groupBy("food_name").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") * one_in >= total)
    baskets = foods.join(often, "food_name").groupBy("user_id", "date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("food_name").alias("food"), "baskets"))).alias("foods"))
    pairs = (baskets.select("foods", F.posexplode("foods").alias("at", "a"))
             .select("a", F.explode(F.slice("foods", F.col("at") + 2, F.size("foods"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets_both")).filter(F.col("baskets_both") * one_in >= total))
    return pairs.select(F.col("a.food").alias("food_a"), F.col("b.food").alias("food_b"), "baskets_both",
                        F.col("a.baskets").alias("baskets_a"), F.col("b.baskets").alias("baskets_b"),
                        (F.col("baskets_both") * float(total) / (F.col("a.baskets") * F.col("b.baskets"))).alias("lift"))


def foods_eaten_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of foods often eaten on the same day, and how much more often than by chance."""
    return food_pairs(jobs.weekly_inputs(spark, folder)[1])


def adherence_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Clients' weight change from one week to the next, by goal and by how the second week went."""
    weeks = last_lines(reports_by_week(UploadBatch(spark, folder), carry=("weight_kg", *ARRIVAL)))
    before = weeks.select("user_id", F.date_add("week_start", 7).alias("week_start"), F.col("weight_kg").alias("_before"))
    change = F.col("weight_kg") - F.col("_before")
    changes = (weeks.join(before, ["user_id", "week_start"]).withColumn("_change", change)
               .filter("_change IS NOT NULL AND weekly_calorie_delta IS NOT NULL"))
    return changes.groupBy("goal", "goal_status").agg(
        F.count(F.lit(1)).alias("client_weeks"), round_half_away(exact_mean(F.col("_change")), 6).alias("mean_change_kg"),
        F.count_if(F.col("_change") < 0).alias("lost_weight"), F.count_if(F.col("_change") > 0).alias("gained_weight"))


def far_values(profiles: DataFrame, limit: float = 6.0) -> DataFrame:
    """Heights and weights more than ``limit`` times as far from their gender's median as is usual for it.

    Usual is the median distance; a gender without any spread lists nothing.
    """
    gender = F.lower(F.trim("gender"))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), nan_to_null(F.col(m)).alias("value")) for m in MEASURES]))
    rows = (profiles.select("user_id", gender.alias("gender"), values.alias("_v"))
            .select("user_id", "_v.measure", "gender", "_v.value").filter("value IS NOT NULL"))

    def with_median(rows: DataFrame, column: str, name: str) -> DataFrame:
        medians = rows.groupBy(F.col("measure").alias("_m"), F.col("gender").alias("_g")).agg(F.median(column).alias(name))
        same = (F.col("measure") == F.col("_m")) & F.col("gender").eqNullSafe(F.col("_g"))
        return rows.join(medians, same).drop("_m", "_g")

    rows = with_median(rows, "value", "group_median").withColumn("_far", F.abs(F.col("value") - F.col("group_median")))
    rows = with_median(rows, "_far", "group_deviation")
    return (rows.filter((F.col("group_deviation") > 0) & (F.col("_far") > limit * F.col("group_deviation")))
                .select("user_id", "measure", "gender", "value", "group_median", "group_deviation").distinct())


def implausible_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Heights and weights that are probably typed in another unit."""
    return far_values(tables.member_profiles(spark, folder))


def anonymous(report: DataFrame, k: int = 5) -> DataFrame:
    """Report rows without ids, of those ages (in tens), genders and goals that at least ``k`` clients share."""
    rows = report.select("user_id", (F.floor(F.col("age") / 10) * 10).alias("age_from"), F.lower(F.trim("gender")).alias("gender"),
                         "goal", *RELEASED).distinct()
    cells = (rows.select("user_id", *CELL).distinct().groupBy(*[F.col(c).alias(f"_{c}") for c in CELL])
             .agg(F.count(F.lit(1)).alias("_clients")).filter(F.col("_clients") >= k))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CELL]
    return rows.join(cells, same[0] & same[1] & same[2], "left_semi").select(*CELL, *RELEASED)


def research_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``analytics.research_extract``: weekly results that can't be traced to a client.

    Rows are stored in the order of their values, so that their places tell nothing either.
    """
    extract = anonymous(jobs.report_of(spark, folder))
    return LayerStore.of(spark, folder).overwrite(extract, "analytics", "research_extract", sort_by=[*CELL, *RELEASED])
