"""Upload parsing: a hand-made landing folder, and a brute-force parse of the real uploads."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from nutrilake.operators import contracts
from nutrilake.plans import insights, jobs
from nutrilake.plans import uploads as U
from nutrilake.sources import tables, uploads
from nutrilake.sources.layers import LayerStore
from nutrilake.sources.runs import Run
from tests.conftest import data_dir

LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"
T0 = dt.datetime(2024, 1, 8, 6, 0, 0)


def made_up_lines():
    # Made up for the test: reordered and extra columns, a file missing fat_g,
    # quoting, missing-value tokens and values that do not parse.
    c = "inbox/s1/clients_2024-01-01.csv"
    f = "inbox/s1/foodlog_week_2024-01-01.csv"
    r = "inbox/s1/foodlog_week_2024-01-01_resend.csv"
    rows = [
        (c, 1, "join_date,user_id,goal,gender,age,weight_kg,height_cm,activity_level,coach_id", T0),
        (c, 2, '2023-01-01,U1,weight_loss,male,41.0,"72,5",180,NA,C1', T0),
        (c, 3, "2023-01-01,U2,muscle_gain,female,30.5,60.0,,light,", T0),
        (c, 4, "", T0),
        (c, 5, "2023-01-01,U3,maintenance, male,abc,70,1.74,None,C2", T0),
        (f, 1, "log_id,user_id,timestamp,meal_type,food_item,calories,protein_g,carbs_g,fat_g,app_version", T0),
        (f, 2, 'L1,U1,2024-01-01 08:00:00,lunch,"Bagel ""everything"", cheese",12O.5,10,20,5,4.2', T0),
        (f, 3, "L2,U1,2024-01-01 09:00:00,Snack,tea,NaN,-1.5,+2,.5,", T0),
        (f, 4, "", T0),
        (r, 1, "log_id,user_id,timestamp,meal_type,food_item,calories,protein_g,carbs_g", T0 + dt.timedelta(days=2)),
        (r, 2, "L9,U1,2024-01-02 08:00:00,lunch,x,1,1,1", T0 + dt.timedelta(days=2)),
    ]
    return rows


@pytest.fixture()
def batch(spark):
    lines = spark.createDataFrame(made_up_lines(), LINES_SCHEMA)
    return U.UploadBatch(spark, lines=lines)


def test_file_check(batch):
    rows = {r.file_name: r for r in uploads.file_check(batch.lines).collect()}
    assert batch.check.exceptAll(uploads.file_check(batch.lines).drop("data_lines")).count() == 0
    assert batch.check.count() == len(rows)
    c = rows["inbox/s1/clients_2024-01-01.csv"]
    assert (c.kind, c.accepted, c.data_lines, list(c.extra_columns)) == ("clients", True, 3, ["coach_id"])
    assert c.week_start == dt.date(2024, 1, 1) and c.days_after_week == 0
    r = rows["inbox/s1/foodlog_week_2024-01-01_resend.csv"]
    assert (r.accepted, list(r.missing_columns), r.days_after_week) == (False, ["fat_g"], 2)
    assert batch.rejected() == [("inbox/s1/foodlog_week_2024-01-01_resend.csv", ["fat_g"])]


def test_binding_and_casts(batch):
    clients = {r.user_id: r for r in batch.clients.collect()}
    assert set(clients) == {"U1", "U2", "U3"}
    assert (clients["U1"].age, clients["U1"].weight_kg, clients["U1"].activity_level) == (41, None, None)
    assert (clients["U1"].height_cm, clients["U1"].coach_id) == (180.0, "C1")
    assert (clients["U2"].age, clients["U2"].height_cm, clients["U2"].coach_id) == (None, None, None)
    assert (clients["U3"].gender, clients["U3"].age, clients["U3"].height_cm) == (" male", None, 1.74)
    log = {r.log_id: r for r in batch.log.collect()}
    assert set(log) == {"L1", "L2"}
    assert log["L1"].food_item == 'Bagel "everything", cheese' and log["L1"].calories is None
    assert log["L1"].app_version == "4.2" and log["L2"].app_version is None
    assert (log["L2"].calories, log["L2"].protein_g, log["L2"].carbs_g, log["L2"].fat_g) == (None, -1.5, 2.0, 0.5)
    bad = sorted((r.line_no, r.column_name, r.raw_value) for r in
                 uploads.cast_failures(batch.client_text, "clients")
                 .unionByName(uploads.cast_failures(batch.log_text, "foodlog")).collect())
    assert bad == [(2, "calories", "12O.5"), (2, "weight_kg", "72,5"), (3, "age", "30.5"), (5, "age", "abc")]


def test_run_week_rejects_before_writing(spark, batch, scratch):
    from nutrilake.sources.layers import LayerStore
    store = LayerStore(spark, scratch)
    with pytest.raises(contracts.ContractError, match="fat_g"):
        U.run_week(spark, batch, "2024-01-01", store)
    assert not store.exists("raw", "clients")


def _brute_force_log(rows):
    tokens = {"", "NA", "NULL", "NaN", "N/A", "null", "None"}
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    out = []
    for name, lines in by_file.items():
        if "/foodlog_week_" not in name:
            continue
        lines.sort(key=lambda x: x.line_no)
        header = lines[0].line.split(",")
        if any(c not in header for c in contracts.LOG_COLUMNS):
            continue
        for ln in lines[1:]:
            if ln.line == "":
                continue
            fields = next(csv.reader([ln.line]))
            rec = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
            vals = []
            for c in contracts.LOG_COLUMNS:
                v = rec.get(c)
                v = None if v is None or v in tokens else v
                if v is not None and contracts.LOG_CONTRACT[c] == "double":
                    try:
                        ok = all(ch in "0123456789.+-" for ch in v)
                        v = float(v) if ok else None
                    except ValueError:
                        v = None
                vals.append(v)
            out.append((name, ln.line_no, *vals))
    return out


def test_ingest_matches_brute_force(spark):
    folder = f"{data_dir()}/sf0.01"
    raw = tables.upload_lines(spark, folder).collect()
    want = sorted(_brute_force_log(raw), key=lambda t: (t[0], t[1]))
    got = sorted((tuple(r) for r in U.UploadBatch(spark, folder).log
                  .select("source_file", "line_no", *contracts.LOG_COLUMNS).collect()), key=lambda t: (t[0], t[1]))
    assert len(got) == len(want)
    assert got == want


def test_multi_week_equals_single_weeks(spark):
    folder = f"{data_dir()}/sf0.01"
    batch = U.UploadBatch(spark, folder)
    multi = U.reports_by_week(batch, "stamp").drop("source_file")
    from nutrilake.operators import cleaning, reports
    weeks = [r.week_start for r in batch.check.filter("accepted").select("week_start").distinct().collect()]
    for week in weeks:
        c = batch.clients.filter(F.col("week_start") == week).drop("week_start")
        lg = batch.log.filter(F.col("week_start") == week).drop("week_start")
        single = reports.weekly_report(cleaning.clean_clients(c), cleaning.clean_log(lg), "stamp")
        part = multi.filter(F.col("week_start") == week).drop("week_start")
        assert part.exceptAll(single).count() == 0 and single.exceptAll(part).count() == 0


def test_latest_profiles_and_streaks_brute_force(spark):
    folder = f"{data_dir()}/sf0.01"
    batch = U.UploadBatch(spark, folder)
    rows = batch.clients.collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.source_file, r.line_no)):
        last[r.user_id] = r
    got = {r.user_id: r for r in U.latest_profiles(batch.clients).collect()}
    assert set(got) == set(last)
    for uid, r in last.items():
        assert (got[uid].weight_kg, got[uid].source_file, got[uid].activity_level) == (
            r.weight_kg, r.source_file, r.activity_level)
    days = {}
    for r in batch.log.select("user_id", "timestamp").collect():
        try:
            d = dt.datetime.strptime(r.timestamp, "%Y-%m-%d %H:%M:%S").date()
        except (TypeError, ValueError):
            continue
        days.setdefault(r.user_id, set()).add(d)
    streaks = {r.user_id: r for r in U.logging_streaks(spark, folder).collect()}
    for uid, ds in days.items():
        ordered = sorted(ds)
        best = (1, ordered[0], ordered[0])
        start = ordered[0]
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).days != 1:
                start = b
            length = (b - start).days + 1
            if length > best[0]:
                best = (length, start, b)
        s = streaks[uid]
        assert (s.active_days, s.longest_streak, s.streak_start, s.streak_end) == (len(ds), *best)


def test_off_track_streaks_brute_force(spark):
    folder = f"{data_dir()}/sf0.01"
    report = U.reports_by_week(U.UploadBatch(spark, folder), "stamp").collect()
    weeks = {}
    for r in report:
        key = (r.user_id, r.week_start)
        weeks[key] = weeks.get(key, True) and r.goal_status != "on_track"
    per_user = {}
    for (uid, wk), off in weeks.items():
        per_user.setdefault(uid, []).append((wk, off))
    got = {r.user_id: r for r in U.off_track_streaks(spark, folder).collect()}
    assert set(got) == set(per_user)
    for uid, items in per_user.items():
        items.sort()
        best, run = (0, None, None), None
        for wk, off in items:
            if not off:
                run = None
                continue
            if run and (wk - run[1]).days == 7:
                run = (run[0], wk)
            else:
                run = (wk, wk)
            length = (run[1] - run[0]).days // 7 + 1
            if length > best[0]:
                best = (length, run[0], run[1])
        g = got[uid]
        assert (g.weeks_reported, g.off_track_weeks) == (len(items), sum(o for _, o in items))
        assert (g.longest_off_track_run, g.run_start, g.run_end) == best
        assert g.on_track_last_week == (not items[-1][1])


def test_upload_latency(spark):
    folder = f"{data_dir()}/sf0.01"
    check = U.upload_file_check(spark, folder).collect()
    got = {(r.site, r.kind): r for r in U.upload_latency_by_site(spark, folder).collect()}
    assert sum(r.files for r in got.values()) == len(check)
    for (site, kind), r in got.items():
        mine = [c for c in check if c.kind == kind and c.file_name.startswith(site + "/")]
        assert r.max_days_after_week == max(c.days_after_week for c in mine)
        assert r.rejected_files == sum(not c.accepted for c in mine)


def test_week_over_week_and_weight_trend(spark):
    folder = f"{data_dir()}/sf0.01"
    batch = U.UploadBatch(spark, folder)
    report = U.reports_by_week(batch, "stamp").collect()
    weeks = {}
    for r in report:
        if r.data_quality_mismatch_pct is not None:
            weeks[(r.user_id, r.week_start)] = (r.weekly_calories, r.days_logged)
    got = {(r.user_id, r.week_start): r for r in U.week_over_week_change(spark, folder).collect()}
    assert set(got) == set(weeks)
    for (uid, wk), (cal, days) in weeks.items():
        prev = weeks.get((uid, wk - dt.timedelta(days=7)))
        g = got[(uid, wk)]
        assert (g.weekly_calories, g.days_logged) == (cal, days)
        assert g.prev_weekly_calories == (prev[0] if prev else None)
        if prev and cal is not None and prev[0] is not None:
            assert abs(g.calorie_change - (cal - prev[0])) <= 0.05 + 1e-9
    rows = sorted((r for r in batch.clients.collect() if r.weight_kg is not None),
                  key=lambda r: (r.received_at, r.source_file, r.line_no))
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    trend = {r.user_id: r for r in U.member_weight_trend(spark, folder).collect()}
    assert set(trend) == set(per_user)
    for uid, rs in per_user.items():
        t = trend[uid]
        assert (t.snapshots, t.first_weight_kg, t.last_weight_kg) == (
            len({r.source_file for r in rs}), rs[0].weight_kg, rs[-1].weight_kg)


def test_site_summary_and_trend_agree_with_weekly_reports(spark):
    folder = f"{data_dir()}/sf0.01"
    batch = U.UploadBatch(spark, folder)
    report = U.reports_by_week(batch, "stamp")
    site = {(r.site, r.week_start): r for r in U.site_weekly_summary(spark, folder).collect()}
    per_week = {r.week_start: r["count"] for r in report.groupBy("week_start").count().collect()}
    for (s, wk), r in site.items():
        assert r.clients == per_week.get(wk, 0)
        if r.clients:
            on = report.filter((F.col("week_start") == wk) & (F.col("goal_status") == "on_track")).count()
            assert abs(r.on_track_pct - 100.0 * on / r.clients) <= 0.05 + 1e-9
    files = {(r.week_start): r for r in batch.check.groupBy("week_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(r.files for r in site.values()) == sum(r.n for r in files.values())
    trend = U.goal_compliance_trend(spark, folder)
    totals = {r.week_start: r.t for r in trend.groupBy("week_start").agg(F.sum("total_users").alias("t")).collect()}
    assert totals == per_week


def test_weekly_batch_leaves_the_served_report_alone(spark, sf0001):
    def served():
        reads = (insights.member_report_lookup, insights.report_page, insights.read_goal_summary)
        return [read(spark, sf0001).collect() for read in reads]

    jobs.goal_compliance_summary(spark, sf0001)
    before = served()
    U.run_weekly_batch(spark, sf0001)
    assert before[0] and served() == before
    assert U.batch_store(spark, sf0001).read("analytics", "weekly_nutrition").count() > 0


def test_a_stopped_run_goes_on_at_its_first_unfinished_table(spark, sf0001, scratch, monkeypatch):
    store, batch = LayerStore(spark, f"{scratch}/store"), U.UploadBatch(spark, sf0001)
    whole = U.run_week(spark, batch, U.DEFAULT_WEEK, LayerStore(spark, f"{scratch}/whole"))
    clean = U.cleaning.clean_log

    def stop(raw):
        raise InterruptedError

    monkeypatch.setattr(U.cleaning, "clean_log", stop)
    with pytest.raises(InterruptedError):
        U.run_week(spark, batch, U.DEFAULT_WEEK, store)
    monkeypatch.setattr(U.cleaning, "clean_log", clean)

    def versions():
        return {f"{layer}.{name}": len(store.versions(layer, name)) for layer, name in
                [("raw", "clients"), ("raw", "foodlog_week"), ("staging", "clients_clean"), ("staging", "foodlog_clean"),
                 ("analytics", "weekly_nutrition"), ("analytics", "company_insights")]}

    assert sorted(versions().values()) == [0, 0, 0, 1, 1, 1]
    resumed = U.run_week(spark, batch, U.DEFAULT_WEEK, store)
    assert set(versions().values()) == {1}
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    U.run_week(spark, batch, U.DEFAULT_WEEK, store)                     # a finished run starts anew
    assert set(versions().values()) == {2}


def test_a_table_replaced_since_is_written_again(spark, sf0001, scratch):
    store = LayerStore(spark, scratch)
    run = Run(store, "week")
    rows = spark.range(3)
    run.table("raw", "clients", lambda: rows)
    store.overwrite(spark.range(5), "raw", "clients")
    again = Run(store, "week")
    assert again.folder == run.folder
    assert again.table("raw", "clients", lambda: rows).count() == store.read("raw", "clients").count() == 3
