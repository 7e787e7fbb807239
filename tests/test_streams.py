"""Streams over landing folders: arrival order and restarts do not change the result."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from nutrilake.operators import cleaning, reports
from nutrilake.plans.uploads import latest_profiles, UploadBatch, weekly_report_by_week
from nutrilake.sources import tables, uploads
from nutrilake.sources.layers import LayerStore
from nutrilake.streaming import meals
from nutrilake.streaming.uploads import stream_member_upserts, stream_weekly_uploads

LOG_SCHEMA = ("log_id string, user_id string, timestamp string, meal_type string, food_item string, "
              "calories double, protein_g double, carbs_g double, fat_g double")

# Made up for the test: a repeat (L9) arrives before its original (L1), an
# exact copy, a late-dated row, a null timestamp and a mismatched entry.
FIRST = [("L9", "U1", "2024-01-01 08:00:00", "lunch", "oats", 999.0, 20.0, 60.0, 20.0),
         ("L5", "U2", "2023-12-28 19:00:00", "Dinner", "soup", 300.0, 10.0, 40.0, 10.0)]
SECOND = [("L1", "U1", "2024-01-01 08:00:00", "lunch", "oats", 500.0, 20.0, 60.0, 20.0),
          ("L5", "U2", "2023-12-28 19:00:00", "Dinner", "soup", 300.0, 10.0, 40.0, 10.0)]
THIRD = [("L7", "U1", None, "snack", "tea", None, 0.0, 0.0, 0.0),
         ("L8", "U3", "2024-01-02 13:30:00", "lunch", "wrap", 420.0, 30.0, 40.0, 10.0)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("order", [(FIRST, SECOND, THIRD), (THIRD, SECOND, FIRST)])
def test_stream_equals_batch_with_restart(spark, scratch, order):
    landing = f"{scratch}/landing"
    store = LayerStore(spark, f"{scratch}/store")
    _land(spark, landing, order[0], "a")
    meals.stream_folder(spark, landing, "*.parquet", store)
    for i, rows in enumerate(order[1:]):
        _land(spark, landing, rows, f"b{i}")
    tables = meals.stream_folder(spark, landing, "*.parquet", store)
    everything = spark.createDataFrame(FIRST + SECOND + THIRD, LOG_SCHEMA)
    batch_log = cleaning.clean_log(everything).select(*cleaning.CLEAN_LOG_COLUMNS)
    assert _rows(tables.clean_log()) == _rows(batch_log)
    assert _rows(tables.daily_totals()) == _rows(reports.daily_totals(batch_log))
    alerts = {r.log_id: r for r in tables.alerts().collect()}
    assert set(alerts) == {r.log_id for r in batch_log.filter("macro_mismatch").collect()}
    counts = {(r.window_start.hour, r.meal_type): r.entries for r in tables.hourly_counts().collect()}
    assert counts == {(8, "lunch"): 1, (19, "dinner"): 1, (13, "lunch"): 1}


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    tables = meals.MealTables(LayerStore(spark, f"{scratch}/store"), buckets=4)
    first = spark.createDataFrame(FIRST, LOG_SCHEMA)
    second = spark.createDataFrame(SECOND + THIRD, LOG_SCHEMA)
    tables.apply(first, 0)
    tables.apply(second, 1)
    before = (_rows(tables.clean_log()), _rows(tables.daily_totals()), _rows(tables.hourly_counts()))
    tables.apply(second, 1)
    after = (_rows(tables.clean_log()), _rows(tables.daily_totals()), _rows(tables.hourly_counts()))
    assert before == after
    batch_log = cleaning.clean_log(spark.createDataFrame(FIRST + SECOND + THIRD, LOG_SCHEMA))
    assert before[0] == _rows(batch_log.select(*cleaning.CLEAN_LOG_COLUMNS))


def test_streams_over_different_folders_do_not_mix(spark):
    from nutrilake.plans import jobs
    from nutrilake.plans import uploads as U
    from nutrilake.streaming import uploads as stream_uploads
    from tests.conftest import data_dir
    for scale in ("sf0.001", "sf0.01"):
        folder = f"{data_dir()}/{scale}"
        _, log = jobs.weekly_inputs(spark, folder)
        assert meals.stream_meal_dedup(spark, folder).count() == log.count()
        latest = U.latest_member_profiles(spark, folder)
        assert latest.count() == U.UploadBatch(spark, folder).clients.select("user_id").distinct().count()
        streamed = stream_uploads.stream_member_upserts(spark, folder)
        assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, latest.collect()), key=str)


def test_weekly_stream_runs_again_when_the_clients_land_after_their_log(spark, sf0001, scratch):
    lines = tables.upload_lines(spark, sf0001)
    newest = uploads.file_check(lines).filter("accepted AND kind = 'foodlog'").orderBy("received_at", "file_name").tail(1)[0]
    week = newest.week_start.isoformat()
    late = F.col("file_name").contains("clients_") & F.col("file_name").contains(f"_{week}")
    store = LayerStore(spark, f"{scratch}/store")
    (lines.filter(~late).coalesce(1).write.parquet(f"{scratch}/landing/a.parquet"))
    before = stream_weekly_uploads(spark, f"{scratch}/landing", "*.parquet", store)
    assert before.count() == 0
    (lines.filter(late).coalesce(1).write.parquet(f"{scratch}/landing/b.parquet"))
    after = stream_weekly_uploads(spark, f"{scratch}/landing", "*.parquet", store)
    want = weekly_report_by_week(spark, sf0001).filter(F.col("week_start") == F.lit(newest.week_start))
    columns = ["user_id", "weekly_calories", "days_logged", "goal_status"]
    assert after.count() > 0
    assert sorted(map(repr, after.select(columns).collect())) == sorted(map(repr, want.select(columns).collect()))


def test_uploads_may_span_several_landing_files(spark, sf0001, scratch):
    lines = tables.upload_lines(spark, sf0001)
    store = LayerStore(spark, f"{scratch}/store")
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(3))
    for n in range(3):
        lines.filter(part == n).coalesce(1).write.parquet(f"{scratch}/landing/{n}.parquet")
        streamed = stream_member_upserts(spark, f"{scratch}/landing", "*.parquet", store)
    want = latest_profiles(UploadBatch(spark, sf0001).clients).select(streamed.columns)
    assert want.count() > 0
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, want.collect()))


def test_hourly_windows_ignore_the_session_zone(spark, scratch):
    # Made up for the test: an hour that clocks in New York skip that day.
    row = ("L1", "U1", "2024-03-10 02:30:00", "lunch", "oats", 400.0, 20.0, 60.0, 10.0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        meal_tables = meals.MealTables(LayerStore(spark, f"{scratch}/store"))
        meal_tables.apply(spark.createDataFrame([row], LOG_SCHEMA), 0)
        window = meal_tables.hourly_counts().select(F.col("window_start").cast("string"), F.col("window_end").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(window) == ("2024-03-10 02:00:00", "2024-03-10 03:00:00")


SESSION = """
import sys
from pyspark.sql import SparkSession
from nutrilake.streaming import meals, uploads
folder, root, checkpoints = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", root + "/warehouse").config("spark.checkpoint.dir", checkpoints).getOrCreate())
rows = meals.stream_meal_dedup(spark, folder).count(), uploads.stream_member_upserts(spark, folder).count()
print("rows", *rows)
"""


def _sessions(*arguments):
    running = [subprocess.Popen([sys.executable, "-c", SESSION, *args], stdout=subprocess.PIPE, text=True,
                                env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}) for args in arguments]
    out = [process.communicate(timeout=300)[0] for process in running]
    assert all(process.returncode == 0 for process in running)
    return [[int(n) for n in text.split("rows")[-1].split()] for text in out]


def test_new_sessions_resume_and_others_do_not_interfere(sf0001, scratch):
    def changes(name):
        return {path: os.listdir(path) for path in glob.glob(f"{scratch}/{name}/streams/*/*/state")}

    first, other = _sessions((sf0001, scratch, f"{scratch}/a"), (sf0001, scratch, f"{scratch}/b"))
    assert first == other and min(first) > 0
    before = changes("a")
    assert len(before) == 2
    assert _sessions((sf0001, scratch, f"{scratch}/a")) == [first]
    assert changes("a") == before                    # nothing was read again


def test_one_busy_day_is_written_by_many_tasks(spark, scratch):
    settings = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    before = {name: spark.conf.get(name) for name in settings}
    for name in settings:
        spark.conf.set(name, "64k")
    try:
        tables = meals.MealTables(LayerStore(spark, scratch), buckets=1)
        # Made up for the test: one client who logs 30,000 meals on one day.
        busy = spark.range(30_000).select(
            F.format_string("L%06d", "id").alias("log_id"), F.lit("U1").alias("user_id"),
            F.date_format(F.timestamp_seconds(F.lit(1_704_100_000) + F.col("id") % 20_000), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
            F.lit("lunch").alias("meal_type"), F.sha2(F.col("id").cast("string"), 256).alias("food_item"),
            *[F.lit(1.0).alias(c) for c in ("calories", "protein_g", "carbs_g", "fat_g")])
        tables.apply(busy, 0)
        files = tables.tables.read("log").select(F.input_file_name()).distinct().count()
    finally:
        for name in settings:
            spark.conf.set(name, before[name])
    assert files > 4
    assert tables.clean_log().count() == 30_000


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_target_crossings_follow_late_entries(spark, scratch, order):
    # Made up for the test: two profiles with known targets, an entry that arrives late, equal times and a refund.
    exports = spark.createDataFrame(
        [(1, "2023-12-01 00:00:00", False, "U1", 30, "male", 80.0, 180.0, "maintenance", "moderate", "2023-01-01"),
         (2, "2024-01-02 09:00:00", False, "U1", 30, "male", 80.0, 180.0, "weight_loss", "sedentary", "2023-01-01")],
        "export_no long, exported_at string, closed boolean, user_id string, age long, gender string, weight_kg double, "
        "height_cm double, goal string, activity_level string, join_date string").withColumn(
            "exported_at", F.col("exported_at").cast("timestamp_ntz"))

    def meal(log_id, user, time, kcal):
        return log_id, user, time, "lunch", log_id, kcal, 0.0, kcal / 4, 0.0

    batches = [[meal("L1", "U1", "2024-01-01 08:00:00", 2800.0), meal("L4", "U1", "2024-01-01 20:00:00", 100.0),
                meal("L5", "U1", "2024-01-02 08:00:00", 1000.0), meal("L7", "U1", "2024-01-02 08:00:10", 725.0),
                meal("L9", "U2", "2024-01-02 08:00:00", 9000.0)],
               [meal("L3", "U1", "2024-01-01 12:00:00", 74.0), meal("L6", "U1", "2024-01-02 08:00:10", -1.0),
                meal("L8", "U1", None, 5000.0)]]
    store = LayerStore(spark, scratch)
    for n in order:
        _land(spark, f"{scratch}/landing", batches[n], f"b{n}")
        found = meals.target_crossings(spark, exports, f"{scratch}/landing", "*.parquet", store)
    rows = {str(r.date): (r.log_id, r.running_calories, r.daily_calorie_target) for r in found.collect()}
    assert rows == {"2024-01-01": ("L3", 2874.0, 2873)}       # the second day ends exactly at its target, 1724


def _backlog(spark, scratch):
    """The stream's tables after one run over three files that had landed before it."""
    for n, rows in enumerate((FIRST, SECOND, THIRD)):
        _land(spark, f"{scratch}/landing", rows, f"b{n}")
    tables = meals.stream_folder(spark, f"{scratch}/landing", "*.parquet", LayerStore(spark, scratch))
    return tables, cleaning.clean_log(spark.createDataFrame(FIRST + SECOND + THIRD, LOG_SCHEMA))


def test_backlog_of_files_is_merged_in_one_change(spark, scratch):
    tables, log = _backlog(spark, scratch)
    assert tables.tables.next_change() == 1
    assert _rows(tables.daily_totals()) == _rows(reports.daily_totals(log))


def test_backlog_of_uploads_runs_each_week_once(spark, sf0001, scratch):
    lines = tables.upload_lines(spark, sf0001)
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(3))
    for n in range(3):
        lines.filter(part == n).coalesce(1).write.parquet(f"{scratch}/landing/{n}.parquet")
    stream_weekly_uploads(spark, f"{scratch}/landing", "*.parquet", LayerStore(spark, scratch))
    weeks = uploads.file_check(lines).filter("accepted AND kind = 'foodlog'").select("week_start").distinct().count()
    assert len(glob.glob(f"{scratch}/streams/weekly-uploads-*/analytics/weekly_nutrition/v*")) == weeks


def test_backlog_of_snapshots_is_merged_once(spark, sf0001, scratch):
    lines = tables.upload_lines(spark, sf0001)
    for n in range(2):
        lines.filter(F.col("line_no") % 2 == n).coalesce(1).write.parquet(f"{scratch}/landing/{n}.parquet")
    stream_member_upserts(spark, f"{scratch}/landing", "*.parquet", LayerStore(spark, scratch))
    assert len(glob.glob(f"{scratch}/streams/member-upserts-*/staging/clients_current/v*")) == 1


def test_backlog_gives_target_crossings_in_one_change(spark, sf0001, scratch):
    entries = tables.meal_entries(spark, sf0001)
    for n in range(2):
        entries.filter(F.pmod(F.xxhash64("log_id"), F.lit(2)) == n).coalesce(1).write.parquet(f"{scratch}/landing/{n}.parquet")
    exports = tables.read_table(spark, sf0001, "profile_exports")
    found = _rows(meals.target_crossings(spark, exports, f"{scratch}/landing", "*.parquet", LayerStore(spark, scratch)))
    assert len(glob.glob(f"{scratch}/streams/target-crossings-*/meals/state/v*")) == 1
    assert found and found == _rows(meals.stream_target_crossings(spark, sf0001))


def test_backlog_is_counted_by_hour_in_one_change(spark, scratch):
    tables, _ = _backlog(spark, scratch)
    assert tables.tables.next_change() == 1
    assert {(r.window_start.hour, r.meal_type, r.entries) for r in tables.hourly_counts().collect()} == {
        (8, "lunch", 1), (19, "dinner", 1), (13, "lunch", 1)}


def test_backlog_is_cleaned_in_one_change(spark, scratch):
    tables, log = _backlog(spark, scratch)
    assert tables.tables.next_change() == 1
    assert _rows(tables.clean_log()) == _rows(log.select(*cleaning.CLEAN_LOG_COLUMNS))


def test_backlog_is_checked_for_mismatches_in_one_change(spark, scratch):
    tables, log = _backlog(spark, scratch)
    assert tables.tables.next_change() == 1
    assert {r.log_id for r in tables.alerts().collect()} == {r.log_id for r in log.filter("macro_mismatch").collect()}
