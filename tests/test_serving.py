"""Reports as readers get them: client segments and pages of the stored report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nutrilake.operators import reports, serving
from nutrilake.plans import jobs, segments
from nutrilake.sources.layers import LayerStore


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_segments_agree_with_the_summaries(spark, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    found = segments.compliance_by_segment(spark, folder)
    report = jobs.report_of(spark, folder)
    for level, column in (("goal", "goal"), ("activity", "activity_level")):
        summary = reports.compliance_summary(report, column).drop("week_processed")
        got = found.filter(F.col("level") == level).select(summary.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, summary.collect()))
    by_both = {(r.goal, r.activity_level): r["count"] for r in report.groupBy("goal", "activity_level").count().collect()}
    assert {(r.goal, r.activity_level): r.total_users for r in found.filter("level = 'goal_activity'").collect()} == by_both
    assert [r.total_users for r in found.filter("level = 'all'").collect()] == [report.count()]


def test_deep_pages_read_only_the_files_that_hold_them(spark, sf0001, scratch):
    report = jobs.report_of(spark, sf0001, "stamp")
    store = LayerStore(spark, scratch)
    store.overwrite(report.repartitionByRange(7, F.col("user_id").asc_nulls_last())
                    .sortWithinPartitions(F.col("user_id").asc_nulls_last()), "analytics", "weekly_nutrition")
    order = [F.col(c).asc_nulls_last() for c in serving.PAGE_ORDER]
    want = [(n, *row) for n, row in enumerate(report.orderBy(*order).collect(), 1)]
    pages = [serving.stored_page(store, "weekly_nutrition", 10, offset) for offset in range(0, len(want) + 10, 10)]
    assert [tuple(r) for page in pages for r in page.orderBy("position").collect()] == want
    assert max(len(page.inputFiles()) for page in pages) <= 2 < len(store.read("analytics", "weekly_nutrition").inputFiles())
    store.overwrite(report.limit(5), "analytics", "weekly_nutrition", sort_by=["user_id"])        # a new version has new positions
    assert serving.stored_page(store, "weekly_nutrition", 10).count() == 5
