"""Cleaning of the raw client table and the raw food log.

Every function takes an optional ``scope``: extra key columns (such as
``week_start``) that partition the data into independent batches.  With an
empty scope the whole input is one batch; with ``("week_start",)`` many
weeks are cleaned at once and nothing (means, duplicates) crosses weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import exact_sum, nan_to_null, round_half_even
from nutrilake.operators import targets

# Activity level given to clients who left it empty.
ACTIVITY_DEFAULT = "moderate"
# Text formats of the uploads.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A repeat submission repeats these three values; the lowest log id is kept.
DEDUP_KEYS = ("user_id", "timestamp", "food_item")
# Energy per gram of protein, carbohydrate and fat (Atwater factors).
ATWATER = (4, 4, 9)
# Logged and macro-derived energy may differ by this many kcal.
MISMATCH_TOLERANCE = 20.0

CLEAN_CLIENT_COLUMNS = [
    "user_id", "age", "gender", "weight_kg", "height_cm", "goal",
    "activity_level", "join_date", "daily_calorie_target",
]
CLEAN_LOG_COLUMNS = [
    "log_id", "user_id", "timestamp", "meal_type", "food_item", "calories",
    "protein_g", "carbs_g", "fat_g", "calories_from_macros", "macro_mismatch",
    "date", "hour", "weekday",
]


def impute_group_mean(df: DataFrame, col: str = "height_cm", by: str = "gender",
                      scope: Sequence[str] = (), dp: int = 1) -> DataFrame:
    """Fill nulls in ``col`` with the mean of its ``by`` group, then round the column.

    Only when the batch has at least one null is anything changed: the nulls
    take their group's mean (exact sum over count, repeated rows counted
    again) and then the whole column is rounded half-to-even to ``dp``
    decimals.  A null key, or a group without any value, stays null.

    The group statistics are one small aggregate joined back on the group
    key (null-safe), so no window ever moves all clients of a gender into
    one task; adaptive execution broadcasts the aggregate at run time.
    """
    keys = [*scope, by]
    per_group = df.groupBy(*keys).agg(
        exact_sum(F.col(col)).alias("_sum"),
        F.count(col).alias("_n"),
        F.count_if(F.col(col).isNull()).alias("_nulls"),
    )
    batch = Window.partitionBy(*scope) if scope else Window.partitionBy()
    stats = per_group.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.when(F.col(by).isNotNull() & (F.col("_n") > 0),
               F.col("_sum").cast("double") / F.col("_n")).alias("_mean"),
        (F.sum("_nulls").over(batch) > 0).alias("_any_null"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = df.join(stats, cond, "left")
    filled = F.when(F.col("_any_null"),
                    round_half_even(F.coalesce(F.col(col), F.col("_mean")), dp)
                    ).otherwise(F.col(col))
    return joined.select(*[filled.alias(c) if c == col else F.col(c) for c in df.columns])


def fill_default(df: DataFrame, col: str = "activity_level", value: str = ACTIVITY_DEFAULT) -> DataFrame:
    """Replace nulls in ``col`` with a constant."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def parse_date(df: DataFrame, col: str = "join_date", fmt: str = DATE_FORMAT) -> DataFrame:
    """Parse a date string in place; null stays null, malformed text fails the job."""
    return df.withColumn(col, F.to_date(F.col(col), fmt))


def clean_clients(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Raw client rows -> staging client rows with a daily calorie target.

    One output row per input row; other columns pass through unchanged and
    ``daily_calorie_target`` is appended.
    """
    df = raw
    for c in ("weight_kg", "height_cm"):
        if dict(df.dtypes).get(c) == "double":
            df = df.withColumn(c, nan_to_null(F.col(c)))
    return (df.transform(impute_group_mean, "height_cm", "gender", scope)
              .transform(fill_default, "activity_level", ACTIVITY_DEFAULT)
              .transform(parse_date, "join_date")
              .withColumn("daily_calorie_target", targets.calorie_target()))


def dedup_keep_first(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order_by: str = "log_id",
                     scope: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key; null keys compare equal.

    Planned as ``row_number() == 1``, which Spark runs as a partial group
    limit before the shuffle and a final one after it, so a hot key or a
    large group of identical copies is cut down on the map side.
    """
    w = Window.partitionBy(*scope, *keys).orderBy(F.col(order_by).asc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def macro_calories(df: DataFrame, factors: Sequence[float] = ATWATER,
                   out: str = "calories_from_macros") -> DataFrame:
    """Energy implied by the macronutrients, rounded half-to-even to 1 dp."""
    p, c, f = factors
    energy = F.col("protein_g") * p + F.col("carbs_g") * c + F.col("fat_g") * f
    return df.withColumn(out, round_half_even(energy, 1))


def flag_mismatch(df: DataFrame, tol: float = MISMATCH_TOLERANCE) -> DataFrame:
    """True when logged and implied energy differ by strictly more than ``tol``; never null."""
    diff = F.abs(F.col("calories") - F.col("calories_from_macros"))
    return df.withColumn("macro_mismatch", F.coalesce(diff > tol, F.lit(False)))


def repair_calories(df: DataFrame) -> DataFrame:
    """Overwrite logged calories with the implied energy on flagged rows."""
    return df.withColumn(
        "calories",
        F.when(F.col("macro_mismatch"), F.col("calories_from_macros")).otherwise(F.col("calories")))


def timestamp_parts(df: DataFrame, col: str = "timestamp", fmt: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Parse the timestamp (no time zone) and add ``date``, ``hour`` and English ``weekday``."""
    ts = F.to_timestamp_ntz(F.col(col), F.lit(fmt))
    return (df.withColumn(col, ts)
              .withColumn("date", F.to_date(F.col(col)))
              .withColumn("hour", F.hour(F.col(col)))
              .withColumn("weekday", F.date_format(F.col(col), "EEEE")))


def try_parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT):
    """Timestamp without time zone, or null when the text does not parse.

    ``try_to_timestamp`` decides whether the text parses; the value itself is
    parsed without a time zone, so no session zone can shift it.
    """
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def clean_rows(df: DataFrame, tol: float = MISMATCH_TOLERANCE,
               factors: Sequence[float] = ATWATER) -> DataFrame:
    """Row-local part of log cleaning: macro energy, flag, repair and date parts."""
    for c in ("calories", "protein_g", "carbs_g", "fat_g"):
        df = df.withColumn(c, nan_to_null(F.col(c)))
    return (df.transform(macro_calories, factors)
              .transform(flag_mismatch, tol)
              .transform(repair_calories)
              .transform(timestamp_parts))


def clean_log(raw: DataFrame, scope: Sequence[str] = (), tol: float = MISMATCH_TOLERANCE,
              factors: Sequence[float] = ATWATER) -> DataFrame:
    """Raw log rows -> staging log rows: deduplicate, then repair and add date parts."""
    return clean_rows(dedup_keep_first(raw, DEDUP_KEYS, "log_id", scope), tol, factors)
