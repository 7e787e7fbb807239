"""Jobs over the numbered exports of the client profiles (the ``profile_exports`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import round_half_away
from nutrilake.operators import cleaning, reports
from nutrilake.plans import jobs
from nutrilake.sources.layers import LayerStore
from nutrilake.sources.tables import read_table

PROFILE = ["closed", "age", "gender", "weight_kg", "height_cm", "goal", "activity_level", "join_date"]


def profile_versions(exports: DataFrame) -> DataFrame:
    """One row per version of each client's profile with the period in which it held.

    Exports that repeat the values of the one before them belong to its
    version; a return to earlier values is a new version.
    """
    w = Window.partitionBy("user_id").orderBy("export_no")
    values = F.struct(*PROFILE)
    first = exports.withColumn("_new", ~F.lag(values).over(w).eqNullSafe(values)).filter("_new")
    until = F.lead("exported_at").over(w)
    return first.select("user_id", F.row_number().over(w).cast("bigint").alias("version_no"),
                        F.col("exported_at").alias("valid_from"), until.alias("valid_to"),
                        F.lead("export_no").over(w).isNull().alias("is_current"), *PROFILE)


def member_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``staging.client_history``: every version of every profile, with its validity period."""
    versions = profile_versions(read_table(spark, folder, "profile_exports"))
    return LayerStore.of(spark, folder).overwrite(versions, "staging", "client_history")


def targets_in_force(days: DataFrame, exports: DataFrame) -> DataFrame:
    """``days`` (``user_id, date`` and more) with ``export_no``, ``goal`` and ``daily_calorie_target`` of the profile in force.

    That is the client's highest-numbered export up to the end of the day.
    A day joins only its own client's exports, a handful, and is reduced to one row again.
    """
    profiles = cleaning.clean_clients(exports).select(
        F.col("user_id").alias("_user"), F.to_date("exported_at").alias("_from"),
        "export_no", "goal", "daily_calorie_target")
    found = days.join(profiles, (F.col("user_id") == F.col("_user")) & (F.col("_from") <= F.col("date")), "left")
    held = F.max_by(F.struct("export_no", "goal", "daily_calorie_target"), "export_no")
    return found.groupBy(*days.columns).agg(held.alias("_p")).select(*days.columns, "_p.*")


def adherence(daily: DataFrame, exports: DataFrame) -> DataFrame:
    """Each client-day (``user_id, date, daily_calories``) against the target of the profile in force."""
    out = targets_in_force(daily, exports)
    target = F.col("daily_calorie_target")
    delta = F.col("calorie_delta")
    return (out.withColumn("calorie_delta", round_half_away(F.col("daily_calories") - target, 1))
               .withColumn("day_status", F.when(F.abs(delta) <= target / reports.ON_TRACK_BAND_DIVISOR, reports.ON_TRACK)
                           .when(delta > 0, reports.SURPLUS).when(delta.isNotNull(), reports.DEFICIT)))


def daily_target_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's daily intake against the calorie target that was in force on that day."""
    daily = jobs.daily_intake_totals(spark, folder).select("user_id", "date", "daily_calories").dropna()
    return adherence(daily, read_table(spark, folder, "profile_exports"))
