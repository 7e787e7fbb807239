"""Multi-line uploads, client follow-up and profile history against plain computations."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest

from nutrilake.operators import contracts
from nutrilake.plans import followup, jobs, profiles, uploads
from nutrilake.sources import tables
from nutrilake.sources import uploads as upload_source
from nutrilake.sources.layers import LayerStore

TOKENS = {"", "NA", "NULL", "NaN", "N/A", "null", "None"}


def plain_records(lines: list[tuple[int, str]]) -> tuple[list[tuple[int, str]], bool]:
    """Records with their first line, character by character, and whether the file ends inside quotes."""
    found, inside, begins, i = [], False, True, 0
    for number, line in lines:
        if inside:
            found[-1] = (found[-1][0], found[-1][1] + "\n" + line)
        elif line == "":
            continue
        else:
            found.append((number, line))
            begins = True
        i = 0
        while i < len(line):
            if inside and line[i:i + 2] == '""':
                i += 1
            elif inside and line[i] == '"':
                inside = False
            elif not inside and begins and line[i] == '"':
                inside = True
            begins = not inside and line[i] == ","
            i += 1
    return found, inside


def test_records_over_several_lines(spark):
    # Made up for the test: broken lines, doubled quotes, stray quotes and blank lines.
    files = {
        "a": ['id,x,y', '1,"one', '', '  two, ""three""', '",4', '', '2,5" wide,6', '3,"a"",b', 'c",7', '4,"""', '"""",""'],
        "b": ['id,x', '1,"never closed', '2,"x"', '3,y'],
        "c": ['id,x', '"1","','","','"', '2,""', '3,"a","b', 'c","d', 'e"', ''],
    }
    rows = [(name, n, line, dt.datetime(2024, 1, 8)) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    placed = upload_source.place_in_records(
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp"))
    got = {(r.file_name, r.line_no): r.line for r in upload_source.joined_records(placed).collect()}
    cut = {r.file_name for r in placed.filter("cut_off").collect()}
    want = {}
    for name, lines in files.items():
        found, open_end = plain_records(list(enumerate(lines, 1)))
        assert open_end == (name in cut)
        want |= {} if open_end else {(name, n): text for n, text in found}
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_multiline_ingest_matches_a_plain_parse(spark, scale, request):
    folder = request.getfixturevalue(scale)
    files = defaultdict(list)
    for r in tables.read_table(spark, folder, "diary_lines").distinct().collect():
        files[r.file_name].append((r.line_no, r.line))
    want, rejected = [], set()
    for name, lines in files.items():
        found, open_end = plain_records(sorted(lines))
        header = found[0][1].split(",")
        if open_end or set(contracts.LOG_COLUMNS) - set(header):
            rejected.add(name)
            continue
        for number, text in found[1:]:
            fields = dict(zip(header, next(csv.reader(io.StringIO(text, newline="")))))
            want.append((name, number, *(None if fields[c] in TOKENS else fields[c]
                                         for c in ("log_id", "user_id", "timestamp", "meal_type", "food_item"))))
    got = uploads.ingest_multiline_uploads(spark, folder)
    assert sorted(map(str, (tuple(r)[:7] for r in got.collect()))) == sorted(map(str, want))
    listed = LayerStore.of(spark, folder).read("raw", "rejected_diaries")
    assert {r.file_name for r in listed.collect()} == rejected and rejected
    assert any("\n" in (r[6] or "") for r in want)


def last_rows(report) -> dict:
    last = {}
    for r in sorted(report.collect(), key=lambda r: (r.received_at, r.source_file, r.line_no)):
        last[r.user_id, r.week_start] = r
    return last


def test_macro_gap_and_dropoff(spark, sf001):
    report = last_rows(uploads.reports_by_week(uploads.UploadBatch(spark, sf001), carry=followup.ARRIVAL))
    shares = {"weight_loss": (0.3, 0.4, 0.3), "muscle_gain": (0.3, 0.5, 0.2)}
    gaps = {(r.user_id, r.week_start): r for r in followup.macro_target_gap(spark, sf001).collect()}
    assert set(gaps) == set(report)
    for key, r in report.items():
        for name, share, kcal in zip(("protein", "carbs", "fat"), shares.get(r.goal, (0.25, 0.5, 0.25)), (4, 4, 9)):
            target = None if r.weekly_calorie_target is None else share * r.weekly_calorie_target / kcal
            eaten = r[f"weekly_{name}_g"]
            assert gaps[key][f"{name}_target_g"] == (None if target is None else pytest.approx(target))
            assert gaps[key][f"{name}_gap_g"] == (None if None in (target, eaten) else pytest.approx(eaten - target))

    latest, week, want = max(w for _, w in report), dt.timedelta(days=7), {}
    days = {key: r.days_logged or 0 for key, r in report.items()}
    for user in {u for u, _ in report}:
        since = latest
        while (user, since) in days and (user, since - week) in days and days[user, since] < days[user, since - week]:
            since -= week
        if since < latest:
            want[user] = ((latest - since).days // 7, since, days[user, since], days[user, latest])
    assert {r.user_id: tuple(r)[1:] for r in followup.logging_dropoff(spark, sf001).collect()} == want and want


def test_restated_entries_count_in_their_own_week(spark, sf001):
    changes = followup.restate_weekly_reports(spark, sf001).collect()
    store = LayerStore.of(spark, sf001)
    batch = uploads.UploadBatch(spark, sf001)
    from nutrilake.operators import cleaning
    calories, days = defaultdict(float), defaultdict(set)
    for r in cleaning.clean_log(batch.log, scope=uploads.WEEK).select("user_id", "week_start", "date", "calories").collect():
        week = r.week_start if r.date is None else r.date - dt.timedelta(days=r.date.weekday())
        calories[r.user_id, week] += r.calories or 0
        days[r.user_id, week] |= {r.date} - {None}
    before = last_rows(uploads.reports_by_week(batch, carry=followup.ARRIVAL))
    changed = {(r.user_id, r.week_start): r for r in changes}
    assert len(changed) == len(changes) > 0
    for key, r in before.items():
        now = changed.get(key)
        assert (now.restated_days if now else r.days_logged) in (len(days[key]), None)
        assert ((now.restated_calories if now else r.weekly_calories) or 0) == pytest.approx(calories[key], abs=0.051)
        if now:
            assert (now.reported_calories, now.reported_days, now.reported_status) == (
                r.weekly_calories, r.days_logged, r.goal_status)
    corrected = last_rows(followup.WeeklyReports(store, uploads.reports_by_week(batch, carry=followup.ARRIVAL)).read())
    assert set(corrected) == set(before)
    for key, r in corrected.items():
        now = changed.get(key)
        assert (r.weekly_calories, r.days_logged, r.goal_status) == (
            (now.restated_calories, now.restated_days, now.restated_status) if now
            else (before[key].weekly_calories, before[key].days_logged, before[key].goal_status))


def test_corrected_reports_equal_a_full_recomputation(spark, sf0001):
    from nutrilake.operators import cleaning, reports
    batch = uploads.UploadBatch(spark, sf0001)
    full = reports.weekly_report(cleaning.clean_clients(batch.clients, scope=uploads.WEEK),
                                 followup.restated_log(cleaning.clean_log(batch.log, scope=uploads.WEEK)), "", uploads.WEEK)
    for _ in range(2):                                   # correcting twice changes nothing more
        stored = followup.corrected_weekly_reports(spark, sf0001)
        assert stored.columns == full.columns
        assert sorted(map(repr, stored.drop("week_processed").collect())) == sorted(
            map(repr, full.drop("week_processed").collect()))


def test_profile_history_and_daily_targets(spark, sf001):
    exports = defaultdict(list)
    for r in sorted(tables.read_table(spark, sf001, "profile_exports").collect(), key=lambda r: r.export_no):
        exports[r.user_id].append(r)
    want = {}
    for user, rows in exports.items():
        kept = [r for r, old in zip(rows, [None, *rows]) if old is None or any(r[c] != old[c] for c in profiles.PROFILE)]
        for n, (r, later) in enumerate(zip(kept, [*kept[1:], None]), 1):
            want[user, n] = (r.exported_at, later and later.exported_at, later is None, *(r[c] for c in profiles.PROFILE))
    assert {(r.user_id, r.version_no): tuple(r)[2:] for r in profiles.member_profile_history(spark, sf001).collect()} == want

    got = {(r.user_id, r.date): r for r in profiles.daily_target_adherence(spark, sf001).collect()}
    daily = jobs.daily_intake_totals(spark, sf001).filter("date IS NOT NULL AND daily_calories IS NOT NULL").collect()
    assert len(got) == len(daily)
    for d in daily:
        r = got[d.user_id, d.date]
        held = [e for e in exports.get(d.user_id, ()) if e.exported_at.date() <= d.date]
        assert (r.export_no, r.goal) == ((held[-1].export_no, held[-1].goal) if held else (None, None))
        if r.daily_calorie_target is None:
            assert r.calorie_delta is None and r.day_status is None
        else:
            gap = d.daily_calories - r.daily_calorie_target
            assert r.calorie_delta == pytest.approx(gap, abs=0.051)
            near = abs(r.calorie_delta) <= r.daily_calorie_target / 10
            assert r.day_status == ("on_track" if near else "surplus" if r.calorie_delta > 0 else "deficit")
