"""Sketches, samples, fault injection, serving reads and database round trips."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutrilake.functions.text import normal_food_name
from nutrilake.operators import cleaning, faults, serving, sketches
from nutrilake.plans import insights as Q
from nutrilake.plans import jobs
from nutrilake.sources import tables
from tests.conftest import data_dir
from tests.test_plans import formatted_plan


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def test_normal_food_name():
    assert normal_food_name("  Rice  crackers,\tSEAWEED ") == "rice crackers, seaweed"
    decomposed = unicodedata.normalize("NFD", "Açaí Bowl")
    assert normal_food_name(decomposed) == "açaí bowl"
    assert normal_food_name(None) is None


def test_food_name_variants_brute_force(spark, folder):
    raw = [r.food_item for r in tables.meal_entries(spark, folder).select("food_item").collect()]
    groups = {}
    for name in raw:
        if name is None:
            continue
        g = groups.setdefault(normal_food_name(name), {"spell": set(), "rows": 0})
        g["spell"].add(name)
        g["rows"] += 1
    want = {k: (len(v["spell"]), sorted(v["spell"]), v["rows"]) for k, v in groups.items() if len(v["spell"]) >= 2}
    got = {r.normalized_name: (r.spellings, list(r.spelling_list), r.raw_rows)
           for r in Q.food_name_variants(spark, folder).collect()}
    assert got == want


def test_approx_distinct_users_within_bounds(spark, folder):
    rows = tables.meal_entries(spark, folder).filter(F.col("food_item").isNotNull()).select("food_item", "user_id").collect()
    users, entries = {}, {}
    for r in rows:
        k = normal_food_name(r.food_item)
        users.setdefault(k, set()).add(r.user_id)
        entries[k] = entries.get(k, 0) + 1
    got = {r.food_name: r.est_users for r in Q.approx_distinct_users_per_food(spark, folder).collect()}
    assert set(got) == set(users)
    for k, est in got.items():
        exact = len(users[k])
        assert 0 < est <= entries[k]
        assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_quantiles_rank_bounds(spark, folder):
    _, log = jobs.weekly_inputs(spark, folder)
    got = {r.goal: r for r in Q.approx_daily_intake_quantiles(spark, folder).collect()}
    from nutrilake.operators import reports
    daily = reports.daily_totals(log).filter("date IS NOT NULL AND daily_calories IS NOT NULL")
    goals = tables.member_profiles(spark, folder).select("user_id", "goal").distinct()
    values = {}
    for r in daily.join(goals, "user_id").select("goal", "daily_calories").collect():
        values.setdefault(r.goal, []).append(r.daily_calories)
    for goal, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[goal].client_days == n
        for q, v in ((0.1, got[goal].p10), (0.5, got[goal].p50), (0.9, got[goal].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_frequent_foods_bounds(spark, folder):
    _, log = jobs.weekly_inputs(spark, folder)
    names = [normal_food_name(r.food_item) for r in log.select("food_item").collect()]
    n = len(names)
    counts = {}
    for k in names:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    got = {r.food_name: r.est_entries for r in Q.approx_frequent_foods(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.011 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(est - counts[k]) <= 0.001 * n for k, est in got.items())


def test_stratified_sample(spark, folder):
    clients = tables.member_profiles(spark, folder)
    a = {tuple(r) for r in sketches.stratified_sample(clients).collect()}
    b = {tuple(r) for r in sketches.stratified_sample(clients.repartition(3)).collect()}
    c = {tuple(r) for r in sketches.stratified_sample(clients, seed=7).collect()}
    assert a == b and a != c
    pairs = {}
    for r in clients.select("goal", "user_id").distinct().collect():
        pairs[r.goal] = pairs.get(r.goal, 0) + 1
    for goal, n in pairs.items():
        kept = sum(1 for g, _ in a if g == goal)
        assert abs(kept - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_fault_injection(spark, folder):
    clients = tables.member_profiles(spark, folder)
    dirty = faults.inject_nulls(clients)
    assert dirty.count() == clients.count()
    for col in ("height_cm", "activity_level"):
        n = clients.filter(F.col(col).isNotNull()).count()
        newly = n - dirty.filter(F.col(col).isNotNull()).count()
        assert abs(newly - 0.02 * n) <= 3 * math.sqrt(0.0196 * n) + 1
    log = tables.meal_entries(spark, folder)
    perturbed = faults.perturb_values(log)
    changed = perturbed.join(log.dropDuplicates(["log_id"]).select("log_id", F.col("calories").alias("c0")), "log_id") \
                       .filter(~F.col("calories").eqNullSafe(F.col("c0"))).select("log_id").distinct().count()
    ids = log.select("log_id").distinct().count()
    assert changed <= 0.1 * ids + 3 * math.sqrt(0.09 * ids) + 1
    repeated = faults.inject_duplicates(log)
    copies = repeated.count() - log.count()
    assert abs(copies - 0.01 * ids) <= 3 * math.sqrt(0.0099 * ids) + 1
    assert repeated.agg(F.max("log_id")).first()[0] > log.agg(F.max("log_id")).first()[0]
    before = cleaning.clean_log(log)
    after = cleaning.clean_log(repeated)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_report_pages_tile(spark, folder):
    report = jobs.report_of(spark, folder, "stamp")
    total = report.count()
    seen = []
    for offset in range(0, total + 300, 300):
        page = serving.report_page(report, 300, offset).collect()
        assert [r.position for r in page] == list(range(offset + 1, offset + 1 + len(page)))
        seen.extend(page)
    assert len(seen) == total
    users = [r.user_id for r in seen]
    assert users == sorted(users)


def test_export_round_trip(spark, folder):
    back = Q.export_report_csv(spark, folder)
    report = jobs.report_of(spark, folder, "stamp").drop("week_processed")
    back = back.drop("week_processed")
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0


def test_member_lookup(spark, folder):
    rows = Q.member_report_lookup(spark, folder, "U000000000").collect()
    assert len(rows) == 1 and rows[0].user_id == "U000000000"
    assert Q.member_report_lookup(spark, folder, "u000000000").count() == 0


def test_database_round_trips(spark, folder):
    clients, log = jobs.weekly_inputs(spark, folder)
    back = Q.write_layer_to_database(spark, folder)
    assert back.dtypes == log.dtypes
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    for parts in (1, 5):
        read = Q.read_layer_from_database(spark, folder, parts)
        assert read.rdd.getNumPartitions() == parts
        assert read.exceptAll(clients).count() == 0 and clients.exceptAll(read).count() == 0


def test_atwater_fit_is_least_squares(spark, folder):
    _, log = jobs.weekly_inputs(spark, folder)
    fit = Q.atwater_factor_fit(spark, folder).first()
    rows = log.filter("NOT macro_mismatch AND calories IS NOT NULL AND protein_g IS NOT NULL "
                      "AND carbs_g IS NOT NULL AND fat_g IS NOT NULL").select("protein_g", "carbs_g", "fat_g", "calories").collect()
    x = np.array([[r.protein_g, r.carbs_g, r.fat_g] for r in rows])
    y = np.array([r.calories for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit.rows_used == len(rows)
    assert np.allclose([fit.protein_factor, fit.carbs_factor, fit.fat_factor], coef, rtol=1e-9, atol=1e-9)
    assert math.isclose(fit.rmse, float(np.sqrt(np.mean((y - x @ coef) ** 2))), rel_tol=1e-6)


def test_clusters_are_converged(spark, folder):
    out = Q.eating_pattern_clusters(spark, folder).collect()
    report = jobs.report_of(spark, folder, "stamp").dropDuplicates(["user_id"])
    pts = {r.user_id: (r.macro_protein_pct, r.macro_carbs_pct, r.macro_fat_pct) for r in report.collect()
           if r.macro_protein_pct is not None and r.macro_carbs_pct is not None and r.macro_fat_pct is not None}
    assert {r.user_id for r in out} == set(pts)
    centres = {r.cluster: np.array([r.centre_protein_pct, r.centre_carbs_pct, r.centre_fat_pct]) for r in out}
    assert sorted(centres) == [0, 1, 2, 3]
    for c, centre in centres.items():
        members = np.array([pts[r.user_id] for r in out if r.cluster == c])
        assert np.allclose(members.mean(axis=0), centre, atol=1e-6)
    for r in out:
        p = np.array(pts[r.user_id])
        own = np.linalg.norm(p - centres[r.cluster])
        assert all(own <= np.linalg.norm(p - c) + 1e-6 for c in centres.values())


def _auc(scores, labels):
    pos = [s for s, lab in zip(scores, labels) if lab]
    neg = [s for s, lab in zip(scores, labels) if not lab]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg[:2000])
    return wins / (len(pos) * min(len(neg), 2000))


def test_models_beat_chance_on_held_out_rows(spark, folder):
    risk = Q.mismatch_risk_model(spark, folder).filter(~F.col("in_training")).collect()
    assert _auc([r.risk_score for r in risk], [r.macro_mismatch for r in risk]) > 0.55
    fc = Q.goal_status_forecast(spark, folder).filter(~F.col("in_training")).collect()
    accuracy = sum(r.predicted_status == r.actual_status for r in fc) / len(fc)
    majority = max(sum(r.actual_status == s for r in fc) for s in ("on_track", "surplus", "deficit")) / len(fc)
    assert accuracy >= majority


def test_repeats_fit_beside_high_ids(spark):
    # Made up for the test: ids near the end of twelve digits.
    ids = spark.range(900_000_000_000, 900_000_002_000).select(F.concat(F.lit("L"), "id").alias("log_id"))
    repeated = faults.inject_duplicates(ids, rate=0.1)
    assert repeated.count() > 2000 and repeated.distinct().count() == repeated.count()


def test_forecast_keeps_its_features(spark, folder):
    assert "InMemoryTableScan" in formatted_plan(spark, Q.goal_status_forecast(spark, folder))
