"""Plan shapes and properties of the weekly job."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from nutrilake.operators import cleaning, reports
from nutrilake.plans import insights, jobs
from nutrilake.sources import tables, uploads
from tests.conftest import data_dir


def formatted_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return "\n".join(r[0] for r in spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect())


def test_report_plan_shape(spark):
    folder = f"{data_dir()}/sf0.01"
    plan = formatted_plan(spark, jobs.report_of(spark, folder, "stamp"))
    assert "EvalPython" not in plan
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*meal_entries\.parquet\]", plan)
    assert len(scans) == 1
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    keys = [re.sub(r"#\d+", "", s).replace(" ", "") for s in shuffles]
    # log rows are shuffled once, on the full meal key; the rest moves aggregates
    assert keys.count("user_id,timestamp,food_item,8") == 1
    assert len(keys) <= 5
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert "gender" not in spec
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_results_do_not_depend_on_partitioning(spark):
    folder = f"{data_dir()}/sf0.01"
    out = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        report = jobs.report_of(spark, folder, "stamp")
        out.append(sorted(tuple(r) for r in report.fillna(-1).fillna("").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert out[0] == out[1]


def test_dedup_is_idempotent_and_repairs_hold(spark):
    raw = tables.meal_entries(spark, f"{data_dir()}/odd")
    once = cleaning.dedup_keep_first(raw)
    twice = cleaning.dedup_keep_first(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    clean = cleaning.clean_log(raw)
    repaired = clean.filter("macro_mismatch")
    assert repaired.filter(F.abs(F.col("calories") - F.col("calories_from_macros")) > 20).count() == 0
    assert clean.filter(F.col("macro_mismatch").isNull()).count() == 0
    keys = clean.groupBy(*[F.col(k).cast("string") for k in cleaning.DEDUP_KEYS]).count()
    assert keys.filter("count > 1").count() == 0


def test_status_counts_sum_to_users(spark):
    report = jobs.report_of(spark, f"{data_dir()}/odd", "stamp")
    for r in reports.compliance_summary(report, "goal").collect():
        assert r.users_on_track + r.users_in_surplus + r.users_in_deficit == r.total_users


def test_food_insights_clean_the_log_once(spark):
    folder = f"{data_dir()}/sf0.01"
    for query in (insights.food_item_profile, insights.top_foods_per_goal):
        plan = re.sub(r"#\d+", "", formatted_plan(spark, query(spark, folder))).replace(" ", "")
        assert plan.count("hashpartitioning(user_id,timestamp,food_item,8)") == 1


def test_header_check_reads_first_lines_only(spark):
    plan = formatted_plan(spark, uploads.header_check(tables.upload_lines(spark, f"{data_dir()}/sf0.001")))
    assert "EqualTo(line_no,1)" in plan


def test_food_profile_keeps_no_sums_per_client(spark):
    plan = formatted_plan(spark, insights.food_item_profile(spark, f"{data_dir()}/sf0.001"))
    aggregates = re.findall(r"Keys \[\d+\]: \[([^\]]*)\]\nFunctions(?: \[\d+\])?: \[(.*)\]", plan)
    per_client = [functions for keys, functions in aggregates if "user_id" in keys]
    assert per_client and not any("sum" in functions for functions in per_client)
