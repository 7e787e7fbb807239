"""The weekly job: cleaning, report and summary against reference SQL and a worked example."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nutrilake.functions.numeric import micro_sum, micro_to_double
from nutrilake.operators import cleaning, reports
from nutrilake.plans import jobs

CLIENT_SCHEMA = ("user_id string, age bigint, gender string, weight_kg double, height_cm double, "
                 "goal string, activity_level string, join_date string")
LOG_SCHEMA = ("log_id string, user_id string, timestamp string, meal_type string, food_item string, "
              "calories double, protein_g double, carbs_g double, fat_g double")

# Made up for the test: a worked example of five clients and eight log rows with hand-computed results.
GOLDEN_CLIENTS = [
    ("U1", 30, "male", 80.0, 180.0, "weight_loss", "moderate", "2023-01-10"),
    ("U2", 40, "female", 60.0, 165.0, "muscle_gain", "sedentary", "2023-02-10"),
    ("U3", 50, "male", 90.0, None, "maintenance", None, "2023-03-10"),
    ("U4", 25, "male", 70.0, 170.0, "maintenance", "active", "2023-04-10"),
    ("U5", 35, "female", 65.0, 160.0, "weight_loss", "light", "2023-05-10"),
]
GOLDEN_LOG = [
    ("L2", "U1", "2024-01-01 08:00:00", "breakfast", "oats", 505.0, 20.0, 60.0, 20.0),
    ("L1", "U1", "2024-01-01 08:00:00", "breakfast", "oats", 500.0, 20.0, 60.0, 20.0),
    ("L3", "U1", "2024-01-01 13:00:00", "lunch", "wrap", 620.0, 30.0, 75.0, 20.0),
    ("L4", "U1", "2024-01-02 19:00:00", "dinner", "curry", 720.1, 40.0, 90.0, 20.0),
    ("L5", "U2", "2024-01-03 13:00:00", "lunch", "feast", 15000.0, 750.0, 1875.0, 500.0),
    ("L6", "U3", "2024-01-07 16:00:00", "snack", "water", 0.0, 0.0, 0.0, 0.0),
    ("L7", "U5", "2024-01-04 13:00:00", "lunch", "feast", 10895.5, 545.0, 1362.0, 363.0),
    ("L8", "U9", "2024-01-05 08:00:00", "breakfast", "oats", 500.0, 20.0, 60.0, 20.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    clients = cleaning.clean_clients(spark.createDataFrame(GOLDEN_CLIENTS, CLIENT_SCHEMA))
    log = cleaning.clean_log(spark.createDataFrame(GOLDEN_LOG, LOG_SCHEMA))
    report = reports.weekly_report(clients, log, "2024-01-08 06:00:00")
    return clients, log, report


def test_golden_targets_and_imputation(golden):
    clients, _, _ = golden
    got = {r.user_id: (r.height_cm, r.activity_level, r.daily_calorie_target) for r in clients.collect()}
    assert got["U3"] == (175.0, "moderate", 2868)
    assert got["U1"][2] == 2373 and got["U2"][2] == 1908 and got["U4"][2] == 2933 and got["U5"][2] == 1415


def test_golden_log_cleaning(golden):
    _, log, _ = golden
    rows = {r.log_id: r for r in log.collect()}
    assert "L2" not in rows and "L1" in rows
    assert rows["L3"].macro_mismatch is False and rows["L3"].calories == 620.0
    assert rows["L4"].macro_mismatch is True and rows["L4"].calories == 700.0
    assert rows["L1"].weekday == "Monday" and rows["L1"].hour == 8
    assert rows["L8"].date == dt.date(2024, 1, 5)


def test_golden_report(golden):
    _, _, report = golden
    r = {x.user_id: x for x in report.collect()}
    assert set(r) == {"U1", "U2", "U3", "U4", "U5"}
    assert (r["U1"].weekly_calories, r["U1"].avg_daily_calories, r["U1"].days_logged) == (1820.0, 910.0, 2)
    assert (r["U1"].weekly_calorie_delta, r["U1"].goal_status) == (-14791.0, "deficit")
    assert (r["U1"].macro_protein_pct, r["U1"].macro_carbs_pct, r["U1"].macro_fat_pct) == (20.0, 50.0, 30.0)
    assert r["U1"].data_quality_mismatch_pct == 33.3
    assert (r["U2"].weekly_calorie_delta, r["U2"].goal_status) == (1644.0, "surplus")
    assert r["U3"].macro_protein_pct is None and r["U3"].goal_status == "deficit"
    assert r["U4"].weekly_calories is None and r["U4"].goal_status == "deficit"
    assert r["U4"].feedback_message is None and r["U4"].weekly_calorie_target == 20531
    assert (r["U5"].weekly_calorie_delta, r["U5"].goal_status) == (990.5, "on_track")
    assert r["U5"].feedback_message == (
        "Great week! You averaged 10895 kcal/day against your 1415 kcal target. "
        "You are on track with your weight loss goal.")


def test_golden_summary(golden):
    _, _, report = golden
    s = {x.goal: x for x in reports.compliance_summary(report, "goal").collect()}
    assert (s["maintenance"].total_users, s["maintenance"].avg_daily_kcal,
            s["maintenance"].avg_daily_target, s["maintenance"].avg_weekly_delta) == (2, 0.0, 2901.0, -20076.0)
    assert (s["maintenance"].users_in_deficit, s["maintenance"].compliance_rag) == (2, "RED")
    assert (s["weight_loss"].avg_daily_kcal, s["weight_loss"].avg_daily_target,
            s["weight_loss"].avg_weekly_delta) == (5903.0, 1894.0, -6900.0)
    assert (s["weight_loss"].compliance_rate_pct, s["weight_loss"].avg_days_logged,
            s["weight_loss"].compliance_rag) == (50.0, 1.5, "GREEN")
    assert s["muscle_gain"].users_in_surplus == 1
    for row in s.values():
        assert row.users_on_track + row.users_in_surplus + row.users_in_deficit == row.total_users
        assert row.week_processed == "2024-01-08 06:00:00"


def rounded(x: float, dp: int) -> float:
    """Half away from zero, on the scaled double."""
    return math.copysign(math.floor(abs(x * 10**dp) + 0.5), x) / 10**dp


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_and_summary_match_a_plain_computation(spark, folder_name):
    from tests.conftest import data_dir
    folder = f"{data_dir()}/{folder_name}"
    clients, log = (frame.collect() for frame in jobs.weekly_inputs(spark, folder))
    entries = defaultdict(list)
    for e in log:
        entries[e.user_id].append(e)
    want = []
    for c in clients:
        mine = entries[c.user_id]
        target = None if c.daily_calorie_target is None else c.daily_calorie_target * 7
        calories = [Decimal(str(e.calories)) for e in mine if e.calories is not None]
        days = {e.date for e in mine if e.date is not None}
        total = rounded(float(sum(calories)), 1) if calories else None
        off = None if total is None or target is None else total - target
        status = "deficit" if off is None else "on_track" if abs(off) <= target / 10 else "surplus" if off > 0 else "deficit"
        share = rounded(100 * sum(e.macro_mismatch for e in mine) / len(mine), 1) if mine else None
        want.append((c.user_id, c.goal, total, len(days) if mine else None, target,
                     None if off is None else rounded(off, 1), status, share))
    report = jobs.report_of(spark, folder, "stamp")
    got = [tuple(r) for r in report.select("user_id", "goal", "weekly_calories", "days_logged", "weekly_calorie_target",
                                           "weekly_calorie_delta", "goal_status", "data_quality_mismatch_pct").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    by_goal = defaultdict(Counter)
    for row in want:
        by_goal[row[1]][row[6]] += 1
    for r in reports.compliance_summary(report, "goal").collect():
        found = by_goal.pop(r.goal)
        assert (r.users_on_track, r.users_in_surplus, r.users_in_deficit) == (found["on_track"], found["surplus"], found["deficit"])
        assert r.total_users == found.total() and r.compliance_rate_pct == rounded(100 * found["on_track"] / found.total(), 1)
        assert r.compliance_rag == ("GREEN" if r.compliance_rate_pct >= 40 else "AMBER" if r.compliance_rate_pct >= 20 else "RED")
    assert not by_goal


def test_a_later_publish_leaves_earlier_results_readable(spark, sf0001):
    first = jobs.weekly_nutrition_report(spark, sf0001)
    jobs.goal_compliance_summary(spark, sf0001)
    assert first.count() == jobs.report_of(spark, sf0001).count()


def test_an_unfinished_write_leaves_the_table_as_it_was(spark, scratch):
    store = jobs.LayerStore(spark, scratch)
    store.overwrite(spark.range(3), "staging", "numbers")
    broken = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.overwrite(broken, "staging", "numbers")
    assert store.read("staging", "numbers").count() == 3


def test_sums_pass_the_64_bit_limit(spark):
    total = spark.range(4).select(micro_sum(F.lit(4e12)).alias("s")).select(micro_to_double(F.col("s"))).first()[0]
    assert total == 1.6e13


def test_published_tables_are_sorted_and_stamped(spark, sf0001):
    summary = jobs.goal_compliance_summary(spark, sf0001)
    goals = [r.goal for r in summary.collect()]
    assert goals == sorted(goals, key=lambda g: (g is None, g or ""))
    stored = jobs.LayerStore.of(spark, sf0001).read("analytics", "weekly_nutrition")
    users = [r.user_id for r in stored.collect()]
    assert users == sorted(users)
    assert {r.week_processed for r in summary.collect()} == {r.week_processed for r in stored.collect()}


def test_rounding_rules(spark):
    from nutrilake.functions.numeric import round_half_away, round_half_even
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.44999999999999996,), (7.1499999999999995,)], "x double")
    got = df.select(round_half_away(F.col("x"), 0).alias("a"), round_half_even(F.col("x"), 0).alias("e"),
                    round_half_away(F.col("x"), 1).alias("a1"), round_half_even(F.col("x"), 1).alias("e1")).collect()
    assert (got[0].a, got[0].e, got[1].a, got[1].e) == (3.0, 2.0, -3.0, -2.0)
    assert got[2].a1 == 0.5 and got[3].e1 == 7.2


def test_edge_rules(spark):
    # Made up for the test: odd genders, activity levels, goals and missing values.
    clients = spark.createDataFrame([
        ("A", 30, None, 70.0, None, "other", "extreme", None),
        ("B", 30, "Male", 70.0, 170.26, "maintenance", "light", "2023-01-01"),
        ("C", 30, "Male", 70.0, None, "maintenance", None, "2023-01-01"),
    ], CLIENT_SCHEMA)
    out = {r.user_id: r for r in cleaning.clean_clients(clients).collect()}
    assert out["A"].height_cm is None and out["A"].daily_calorie_target is None
    assert out["B"].height_cm == 170.3 and out["C"].height_cm == 170.3
    no_null = cleaning.clean_clients(clients.filter("user_id = 'B'")).collect()[0]
    assert no_null.height_cm == 170.26
    log = spark.createDataFrame([
        ("L1", "U", "2024-01-01 08:00:00", "x", None, 100.0, None, 1.0, 1.0),
        ("L2", "U", "2024-01-01 08:00:00", "x", None, 90.0, 1.0, 1.0, 1.0),
        ("L3", "U", None, "x", "tea", None, 1.0, 1.0, 1.0),
    ], LOG_SCHEMA)
    cl = {r.log_id: r for r in cleaning.clean_log(log).collect()}
    assert set(cl) == {"L1", "L3"}
    assert cl["L1"].macro_mismatch is False and cl["L1"].calories == 100.0
    assert cl["L3"].macro_mismatch is False and cl["L3"].date is None


def test_sql_over_frames(spark, golden):
    from nutrilake.sources.tables import sql_over_frames
    _, _, report = golden
    out = sql_over_frames(spark, "WITH r AS (SELECT * FROM {rep}) SELECT goal_status, count(*) AS n FROM r "
                          "GROUP BY goal_status", rep=report)
    assert {r.goal_status: r.n for r in out.collect()} == {"deficit": 3, "surplus": 1, "on_track": 1}
