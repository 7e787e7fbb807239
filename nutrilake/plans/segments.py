"""Compliance of client segments, in SQL over the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators.reports import AMBER_AT, GREEN_AT
from nutrilake.plans import jobs
from nutrilake.sources.tables import sql_over_frames

# One pass over the report gives all four levels. Means come from exact sums, like those of the summary per goal.
COMPLIANCE_BY_SEGMENT_SQL = f"""
WITH segments AS (
  SELECT
    CASE GROUPING_ID(goal, activity_level)
      WHEN 0 THEN 'goal_activity' WHEN 1 THEN 'goal' WHEN 2 THEN 'activity' ELSE 'all' END AS level,
    goal,
    activity_level,
    COUNT(*) AS total_users,
    ROUND(CAST(SUM(CAST(avg_daily_calories AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(avg_daily_calories), 0), 0) AS avg_daily_kcal,
    ROUND(CAST(SUM(CAST(daily_calorie_target AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(daily_calorie_target), 0), 0) AS avg_daily_target,
    ROUND(CAST(SUM(CAST(weekly_calorie_delta AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(weekly_calorie_delta), 0), 0) AS avg_weekly_delta,
    COUNT(*) FILTER (WHERE goal_status = 'on_track') AS users_on_track,
    COUNT(*) FILTER (WHERE goal_status = 'surplus') AS users_in_surplus,
    COUNT(*) FILTER (WHERE goal_status = 'deficit') AS users_in_deficit,
    ROUND(COUNT(*) FILTER (WHERE goal_status = 'on_track') * 100E0 / NULLIF(COUNT(*), 0) * 10, 0) / 10 AS compliance_rate_pct,
    ROUND(CAST(SUM(CAST(days_logged AS DECIMAL(18, 6))) AS DOUBLE) / NULLIF(COUNT(days_logged), 0) * 10, 0) / 10 AS avg_days_logged
  FROM {{report}}
  GROUP BY GROUPING SETS ((goal, activity_level), (goal), (activity_level), ())
)
SELECT *,
  CASE WHEN compliance_rate_pct >= {GREEN_AT} THEN 'GREEN' WHEN compliance_rate_pct >= {AMBER_AT} THEN 'AMBER' ELSE 'RED' END
    AS compliance_rag
FROM segments
"""


def compliance_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance by goal, by activity level, by both and overall; ``level`` says by which."""
    return sql_over_frames(spark, COMPLIANCE_BY_SEGMENT_SQL, report=jobs.weekly_nutrition_report(spark, folder))
