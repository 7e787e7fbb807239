"""Data-quality profiles, audits and quarantine reports.

Every check is one or two aggregations.  Hot keys are reduced before any
join: a client with a third of all log rows contributes one row per task to
the shuffle, never its raw rows to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import exact_sum, round_half_even
from nutrilake.functions.text import with_food_name
from nutrilake.operators import cleaning


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row (union, then collapse)."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return union.agg(*[F.max(c).alias(c) for c in cols])


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and percentage (half-even, 1 dp) of each column that has any null."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot(["_rows"], df.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count",
        round_half_even(F.col("null_count") * 100.0 / F.col("_rows"), 1).alias("null_pct"))


def value_ranges(clean_clients: DataFrame, clean_log: DataFrame) -> DataFrame:
    """Minimum, maximum (as text) and non-null count of target, join date and log date."""
    def measure(df: DataFrame, name: str, col: str, text) -> DataFrame:
        return df.agg(text(F.min(col)).alias("min_value"), text(F.max(col)).alias("max_value"),
                      F.count(col).alias("non_null")).select(F.lit(name).alias("measure"), "*")
    def as_text(c):
        return c.cast("string")

    def as_day(c):
        return F.date_format(c, "yyyy-MM-dd")

    return (measure(clean_clients, "daily_calorie_target", "daily_calorie_target", as_text)
            .unionByName(measure(clean_clients, "join_date", "join_date", as_day))
            .unionByName(measure(clean_log, "log_date", "date", as_day)))


def cleaning_audit(raw_clients: DataFrame, clean_clients: DataFrame, raw_log: DataFrame,
                   clean_log: DataFrame) -> DataFrame:
    """Values imputed, repeats removed and rows repaired, with their shares (half-even, 1 dp)."""
    rc = raw_clients.agg(F.count_if(F.col("height_cm").isNull()).alias("heights_missing"),
                         F.count("height_cm").alias("_raw_heights"),
                         F.count_if(F.col("activity_level").isNull()).alias("activity_filled"))
    cc = clean_clients.agg(F.count("height_cm").alias("_clean_heights"))
    rl = raw_log.agg(F.count(F.lit(1)).alias("raw_log_rows"))
    cl = clean_log.agg(F.count(F.lit(1)).alias("_clean_rows"),
                       F.count_if(F.col("macro_mismatch")).alias("rows_repaired"))
    row = one_row(rc, cc, rl, cl)
    removed = F.col("raw_log_rows") - F.col("_clean_rows")
    def share(n, d):
        return round_half_even(F.when(d != 0, n * 100.0 / d), 1)

    return row.select(
        "heights_missing", (F.col("_clean_heights") - F.col("_raw_heights")).alias("heights_filled"),
        "activity_filled", "raw_log_rows", removed.alias("duplicates_removed"),
        share(removed, F.col("raw_log_rows")).alias("duplicates_removed_pct"),
        "rows_repaired", share(F.col("rows_repaired"), F.col("_clean_rows")).alias("rows_repaired_pct"))


def raw_daily_intake_profile(raw_log: DataFrame) -> DataFrame:
    """Mean, min and max calories per client-day of the raw log (days by timestamp text)."""
    days = (raw_log.filter(F.col("timestamp").isNotNull())
                   .groupBy("user_id", F.substring("timestamp", 1, 10).alias("_day"))
                   .agg(F.coalesce(exact_sum(F.col("calories")), F.lit(0).cast("decimal(28,6)")).alias("_kcal")))
    return days.agg(F.count(F.lit(1)).alias("client_days"),
                    (F.sum("_kcal").cast("double") / F.count(F.lit(1))).alias("mean_daily_kcal"),
                    F.min("_kcal").cast("double").alias("min_daily_kcal"),
                    F.max("_kcal").cast("double").alias("max_daily_kcal"))


def raw_mismatch_rate(raw_log: DataFrame, tol: float = cleaning.MISMATCH_TOLERANCE) -> DataFrame:
    """Share of raw rows whose calories differ from unrounded macro energy by more than ``tol``."""
    energy = F.col("protein_g") * 4 + F.col("carbs_g") * 4 + F.col("fat_g") * 9
    bad = F.coalesce(F.abs(F.col("calories") - energy) > tol, F.lit(False))
    return raw_log.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(bad).alias("mismatched_rows")) \
                  .withColumn("mismatch_pct",
                              F.when(F.col("raw_rows") > 0, F.col("mismatched_rows") * 100.0 / F.col("raw_rows")))


def unknown_users(raw_log: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """Distinct log user_ids without any client row (both sides reduced to ids first)."""
    log_ids = raw_log.select("user_id").distinct()
    client_ids = raw_clients.select("user_id").distinct()
    return log_ids.join(client_ids, "user_id", "left_anti")


def unknown_user_rows(raw_log: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """Raw log rows of unknown users (the quarantine).

    The unknown ids are hashed and the log passes by them unsorted, so a task needs memory for
    its ids only, however much a single account logs.
    """
    return raw_log.join(unknown_users(raw_log, raw_clients).hint("shuffle_hash"), "user_id", "left_semi")


def unknown_user_summary(unknown_rows: DataFrame) -> DataFrame:
    """Per unknown user: rows, distinct log ids, first and last timestamp text, calories."""
    return unknown_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("log_id").alias("distinct_log_ids"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        exact_sum(F.col("calories")).cast("double").alias("total_calories"))


def repeat_submission_summary(raw_log: DataFrame) -> DataFrame:
    """Per client: rows the deduplication removes, and how many carried other ids or calories.

    Identical copies are first collapsed per (keys, log_id) with a count,
    so a group of copies costs one row per task; the window then orders
    only the distinct log ids of each repeat group.
    """
    keys = list(cleaning.DEDUP_KEYS)
    per_id = raw_log.groupBy(*keys, "log_id").agg(F.count(F.lit(1)).alias("_copies"),
                                                  F.first("calories").alias("calories"))
    w = Window.partitionBy(*keys).orderBy("log_id")
    ranked = (per_id.withColumn("_rn", F.row_number().over(w))
                    .withColumn("_kept_cal", F.first("calories").over(w)))
    later = F.col("_rn") > 1
    per_group = ranked.groupBy(*keys).agg(
        (F.sum("_copies") - 1).alias("_removed"),
        F.sum(F.when(later, F.col("_copies")).otherwise(0)).alias("_removed_ids"),
        F.sum(F.when(later & ~F.col("calories").eqNullSafe(F.col("_kept_cal")), F.col("_copies"))
               .otherwise(0)).alias("_changed"))
    return (per_group.filter(F.col("_removed") > 0)
                     .groupBy("user_id").agg(
                         F.sum("_removed").alias("removed_rows"),
                         F.sum("_removed_ids").alias("removed_distinct_ids"),
                         F.sum("_changed").alias("changed_calories"),
                         F.count(F.lit(1)).alias("groups_affected")))


def late_entries(raw_log: DataFrame, week_start: str) -> DataFrame:
    """Distinct log ids dated outside the week starting ``week_start`` (days outside, signed)."""
    start = F.to_date(F.lit(week_start))
    end = F.date_add(start, 6)
    ts = cleaning.try_parse_timestamp(F.col("timestamp"))
    rows = raw_log.dropDuplicates(["log_id"]).select("log_id", "user_id", ts.alias("timestamp"))
    day = F.to_date("timestamp")
    outside = (F.when(day < start, F.datediff(day, start))
                .when(day > end, F.datediff(day, end)))
    return rows.withColumn("days_outside", outside.cast("int")).filter(F.col("days_outside").isNotNull())


def duplicate_profiles(raw_clients: DataFrame) -> DataFrame:
    """Clients on more than one row: row count, distinct rows and the columns that disagree."""
    cols = raw_clients.columns
    repeated = raw_clients.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    rows = raw_clients.join(repeated.select("user_id"), "user_id", "left_semi")
    n = F.count(F.lit(1))
    differs = {c: ((F.count(c) > 0) & (F.count(c) < n)) | (F.min(c) != F.max(c))
               for c in cols if c != "user_id"}
    g = rows.groupBy("user_id").agg(
        n.alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.array_sort(F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()])))
        .alias("conflicting_columns"))
    return g.select("user_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"),
                    "conflicting_columns")


def food_name_variants(raw_log: DataFrame) -> DataFrame:
    """Normal food names with two or more raw spellings (the normal form runs on distinct names)."""
    raw = (raw_log.filter(F.col("food_item").isNotNull())
                  .groupBy("food_item").agg(F.count(F.lit(1)).alias("_rows")))
    named = with_food_name(raw, "food_item", "normalized_name")
    g = named.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list("food_item")).alias("spelling_list"),
        F.sum("_rows").alias("raw_rows"))
    return g.filter(F.col("spellings") >= 2)


def clients_without_logs(raw_clients: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Distinct client ids with no log entry at all, with their profile row counts."""
    logged = raw_log.select("user_id").distinct()
    return (raw_clients.join(logged, "user_id", "left_anti")
                       .groupBy("user_id").agg(F.count(F.lit(1)).alias("profile_rows")))
