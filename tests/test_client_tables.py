"""Tables stored by client: the same report, no shuffle of the log, busy clients apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nutrilake.operators.reports import weekly_report
from nutrilake.plans import jobs
from nutrilake.sources.client_tables import read_client_tables, write_client_tables
from nutrilake.sources.layers import LayerStore

STAMP = "2024-01-08 00:00:00"


def rows(report):
    return sorted(map(repr, report.collect()))


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_report_from_client_tables_equals_the_weekly_report(spark, folder, scratch):
    clients, log = (frame.cache() for frame in jobs.weekly_inputs(spark, folder))
    store = LayerStore(spark, scratch)
    want = rows(weekly_report(clients, log, STAMP))
    assert rows(jobs.report_by_client(write_client_tables(store, clients, log, 4), STAMP)) == want

    # a later session does not know the tables: only the catalogue's entries go, the files stay
    name = store.read("staging", "tables_by_client").first()["name"]
    for table in ("clients", "log"):
        spark.sql(f"DROP TABLE {name}_{table}")
    assert rows(jobs.report_by_client(read_client_tables(store), STAMP)) == want


def test_log_is_not_shuffled_and_busy_clients_are_apart(spark, sf0001, scratch):
    clients, log = jobs.weekly_inputs(spark, sf0001)
    busy = log.limit(1).select("user_id").first()[0]
    log = log.withColumn("user_id", F.when(F.crc32("log_id") % 3 == 0, busy).otherwise(F.col("user_id"))).cache()
    stored = write_client_tables(LayerStore(spark, scratch), clients, log, 8)
    assert busy in {r[0] for r in stored.busy_log.select("user_id").distinct().collect()}
    assert stored.log.where(F.col("user_id") == busy).count() == 0
    assert stored.log.count() + stored.busy_log.count() == log.count()
    plan = weekly_report(stored.clients, stored.log, STAMP)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Bucketed: true" in plan


def test_empty_tables(spark, sf0001, scratch):
    clients, log = (frame.limit(0) for frame in jobs.weekly_inputs(spark, sf0001))
    assert jobs.report_by_client(write_client_tables(LayerStore(spark, scratch), clients, log, 2), STAMP).count() == 0
