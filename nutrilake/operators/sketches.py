"""Bounded-error summaries: distinct counts, quantiles, heavy hitters, samples.

Each sketch is mergeable, so it is built per task and combined in the
shuffle: distinct clients use HyperLogLog sketches (unioned across the raw
spellings of a food), quantiles use Spark's Greenwald-Khanna summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.functions.hashing import uniform
from nutrilake.functions.text import with_food_name

# HyperLogLog register count exponent: relative standard error about 0.8%.
HLL_LG_K = 14
# Rank accuracy parameter of the quantile summary (error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_food(raw_log: DataFrame) -> DataFrame:
    """Estimated distinct clients per normal food name (never 0, never above its entries)."""
    per_raw = (raw_log.filter(F.col("food_item").isNotNull())
                      .groupBy("food_item").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sk"),
                                                F.count(F.lit(1)).alias("_n")))
    named = with_food_name(per_raw)
    g = named.groupBy("food_name").agg(F.hll_union_agg("_sk").alias("_sk"), F.sum("_n").alias("_n"))
    est = F.hll_sketch_estimate("_sk")
    return g.select("food_name", F.least(F.greatest(est, F.lit(1)), F.col("_n")).cast("bigint").alias("est_users"))


def approx_daily_quantiles(daily: DataFrame, goals: DataFrame) -> DataFrame:
    """Per goal: client-days and approximate 10th, 50th and 90th percentile of daily calories."""
    d = daily.filter(F.col("date").isNotNull() & F.col("daily_calories").isNotNull())
    g = d.join(goals, "user_id").groupBy("goal").agg(
        F.count(F.lit(1)).alias("client_days"),
        F.percentile_approx("daily_calories", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return g.select("goal", "client_days", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def frequent_foods(clean_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Foods with at least ``min_share`` of all cleaned entries, with their counts and shares.

    Counts are exact (a hash aggregate with map-side combine costs one row
    per food per task), which is within any error bound; the total N is the
    sum over the aggregated rows, so the log is scanned once.
    """
    per_raw = clean_log.groupBy("food_item").agg(F.count(F.lit(1)).alias("_n"))
    named = with_food_name(per_raw).groupBy("food_name").agg(F.sum("_n").alias("est_entries")).persist()
    total = named.agg(F.sum("est_entries")).first()[0] or 0
    return (named.filter(F.col("food_name").isNotNull() & (F.col("est_entries") >= F.lit(total * min_share)))
                 .select("food_name", "est_entries",
                         (F.col("est_entries") * 100.0 / F.lit(float(total))).alias("est_share_pct")))


def stratified_sample(raw_clients: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Distinct (goal, user_id) pairs, each kept with probability ``fraction`` by a repeatable hash."""
    # The draw depends only on the pair, so filtering first and then removing
    # repeats keeps the same pairs while shuffling only the sampled rows.
    kept = raw_clients.select("goal", "user_id").filter(uniform(seed, "sample", F.col("user_id"), F.col("goal")) < fraction)
    return kept.distinct()
