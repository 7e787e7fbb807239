"""Named jobs over the upload landing folder (the ``upload_lines`` table).

Weekly clients snapshots and food-log files of several sites land in one
folder.  These jobs check and ingest them, run the weekly job for one week
or for every week at once (``week_start`` then scopes every grouping, so no
mean, repeat or total ever crosses weeks), and follow clients across weeks.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.functions.numeric import round_half_away
from nutrilake.operators import cleaning, contracts, reports
from nutrilake.sources import tables, uploads
from nutrilake.sources.layers import LAYERS, LayerStore, row_counts
from nutrilake.sources.runs import Run

log = logging.getLogger("nutrilake")

WEEK = ("week_start",)
CLIENT_UPLOAD_COLUMNS = ["source_file", "line_no", *contracts.CLIENT_COLUMNS, contracts.CLIENT_EXTRA]
LOG_UPLOAD_COLUMNS = ["source_file", "line_no", *contracts.LOG_COLUMNS, contracts.LOG_EXTRA]
PROFILE_COLUMNS = [*contracts.CLIENT_COLUMNS, "source_file", "received_at"]
DEFAULT_WEEK = "2024-01-01"


class UploadBatch:
    """The landing folder's file check and its parsed, typed client and log rows.

    The file check is one small table (a row per file), kept in memory; each
    kind's rows are planned only when first used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, lines: DataFrame | None = None):
        self.lines = lines if lines is not None else tables.upload_lines(spark, folder)
        self.check = uploads.header_check(self.lines).persist()

    @cached_property
    def client_text(self) -> DataFrame:
        return uploads.parse_uploads(self.lines, "clients", self.check)

    @cached_property
    def log_text(self) -> DataFrame:
        return uploads.parse_uploads(self.lines, "foodlog", self.check)

    @cached_property
    def clients(self) -> DataFrame:
        return uploads.typed_uploads(self.client_text, "clients")

    @cached_property
    def log(self) -> DataFrame:
        return uploads.typed_uploads(self.log_text, "foodlog")

    def rejected(self) -> list[tuple[str, list[str]]]:
        """Files missing a required column, with the missing names (one row per file)."""
        rows = self.check.filter(~F.col("accepted") & F.col("kind").isNotNull()) \
                         .select("file_name", "missing_columns").collect()
        return [(r.file_name, list(r.missing_columns)) for r in rows]


def upload_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: kind, week, arrival, data lines, missing and extra columns."""
    return uploads.file_check(tables.upload_lines(spark, folder)).select(*uploads.CHECK_COLUMNS)


def _ingest(spark: SparkSession, folder: str, kind: str, table: str, columns: list[str]) -> DataFrame:
    """Check every header first, then write the typed rows of accepted files in one pass.

    Cast failures and nulls per column are observed during that write and
    logged with the rejected files.
    """
    batch = UploadBatch(spark, folder)
    for name, missing in batch.rejected():
        if uploads.KIND_MARKS[kind] in name:
            log.warning("rejected %s: missing %s", name, ", ".join(missing))
    text = batch.client_text if kind == "clients" else batch.log_text
    return _publish_raw(LayerStore.of(spark, folder), text, kind, table, columns)


def _publish_raw(store: LayerStore, text: DataFrame, kind: str, table: str, columns: list[str]) -> DataFrame:
    """Cast parsed rows and write them as a raw table, logging what failed to cast."""
    rows, obs = uploads.typed_with_audit(text, kind, columns, f"raw_{table}")
    stored = store.overwrite(rows, "raw", table)
    metrics = obs.get
    n = metrics["rows"]
    failures = {k[len("cast_failures_"):]: v for k, v in metrics.items() if k.startswith("cast_failures_")}
    nulls = {k[len("nulls_"):]: (v, round(100.0 * v / n, 1) if n else None)
             for k, v in metrics.items() if k.startswith("nulls_") and v}
    log.info("raw.%s: %d rows; cast failures %s; nulls (count, %%) %s", table, n, failures, nulls)
    return stored


def ingest_member_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``raw.clients`` from every accepted clients upload, bound by header name."""
    return _ingest(spark, folder, "clients", "clients", CLIENT_UPLOAD_COLUMNS)


def ingest_meal_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``raw.foodlog_week`` from every accepted food-log upload, bound by header name."""
    return _ingest(spark, folder, "foodlog", "foodlog_week", LOG_UPLOAD_COLUMNS)


def ingest_multiline_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``raw.foodlog_week`` from the food diaries, whose quoted fields may hold line breaks.

    A diary that lacks a required column or ends inside a quoted field adds
    no rows; ``raw.rejected_diaries`` lists such files with the reason.
    """
    lines = tables.read_table(spark, folder, "diary_lines")
    store = LayerStore.of(spark, folder)
    check = uploads.header_check(lines)
    placed = uploads.place_in_records(lines)
    missing = F.concat(F.lit("lacks "), F.array_join("missing_columns", ", "))
    reason = F.when(~F.col("accepted"), missing).when(F.col("cut_off"), F.lit("ends inside a quoted field"))
    files = placed.groupBy("file_name").agg(F.bool_or("cut_off").alias("cut_off"))
    rejected = store.overwrite(files.join(check.filter(F.col("kind") == "foodlog"), "file_name")
                               .select("file_name", reason.alias("reason")).filter("reason IS NOT NULL"),
                               "raw", "rejected_diaries")
    log.warning("diaries rejected: %d, listed in raw.rejected_diaries", rejected.count())
    text = uploads.parse_uploads(uploads.joined_records(placed), "foodlog", check)
    return _publish_raw(store, text, "foodlog", "foodlog_week", ["source_file", "line_no", *contracts.LOG_COLUMNS])


def upload_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quarantine of uploaded values that fail their contract type."""
    batch = UploadBatch(spark, folder)
    bad = uploads.cast_failures(batch.client_text, "clients").unionByName(
        uploads.cast_failures(batch.log_text, "foodlog"))
    stored = LayerStore.of(spark, folder).overwrite(bad, "raw", "cast_failures")
    log.info("cast failures per file and column: %s",
             stored.groupBy("file_name", "column_name").count().collect())
    return stored


def publish_week(store: LayerStore, raw_clients: DataFrame, raw_log: DataFrame, processed_at: str | None = None,
                 run: Run | None = None) -> DataFrame:
    """Write the six layer tables of one week from typed raw rows; rows written per table.

    Each table replaces its previous contents and each layer is built from
    the stored previous layer; both analytics tables carry one batch stamp.
    Tables that ``run`` has written before are kept; without one all are written.
    """
    for layer in LAYERS:
        store.ensure_layer(layer)
    run = run or Run(store, uuid4().hex)
    raw_c = run.table("raw", "clients", lambda: raw_clients)
    raw_l = run.table("raw", "foodlog_week", lambda: raw_log)
    clients = run.table("staging", "clients_clean", lambda: cleaning.clean_clients(raw_c))
    clean = run.table("staging", "foodlog_clean", lambda: cleaning.clean_log(raw_l))
    stamp = processed_at or reports.batch_stamp(run.started)
    report = run.table("analytics", "weekly_nutrition", lambda: reports.weekly_report(clients, clean, stamp), ["user_id"])
    summary = run.table("analytics", "company_insights", lambda: reports.compliance_summary(report, "goal", stamp), ["goal"])
    run.finish()
    return row_counts({("raw", "clients"): raw_c, ("raw", "foodlog_week"): raw_l,
                       ("staging", "clients_clean"): clients, ("staging", "foodlog_clean"): clean,
                       ("analytics", "weekly_nutrition"): report,
                       ("analytics", "company_insights"): summary})


def run_week(spark: SparkSession, batch: UploadBatch, week_start: str, store: LayerStore,
             processed_at: str | None = None) -> DataFrame:
    """Run one week from uploads to six layer tables; return rows written per table.

    Every header of the week is checked before anything is written; a file
    lacking a required column fails the run. A run over the same files that
    was stopped goes on at its first unfinished table.
    """
    tag = f"_{week_start}"
    files = batch.check.filter(F.col("file_name").contains(tag) & F.col("kind").isNotNull())
    bad = files.filter(~F.col("accepted")).select("file_name", "missing_columns").collect()
    if bad:
        detail = "; ".join(f"{r.file_name} lacks {', '.join(r.missing_columns)}" for r in bad)
        raise contracts.ContractError(f"week {week_start} not run: {detail}")
    in_week = F.col("source_file").contains(tag)
    content = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name", "received_at").cast("decimal(38)"))).first()
    key = hashlib.sha1(repr((week_start, processed_at, *content)).encode()).hexdigest()[:16]
    return publish_week(store, batch.clients.filter(in_week).select(*CLIENT_UPLOAD_COLUMNS),
                        batch.log.filter(in_week).select(*LOG_UPLOAD_COLUMNS), processed_at, Run(store, f"{week_start}-{key}"))


def batch_store(spark: SparkSession, folder: str) -> LayerStore:
    """The store of the weeks run from the uploads of ``folder``, apart from the tables made of its
    client and log tables, which have the same names."""
    return LayerStore(spark, f"{LayerStore.of(spark, folder).root}/weekly-batch")


def run_weekly_batch(spark: SparkSession, folder: str, week_start: str = DEFAULT_WEEK) -> DataFrame:
    """Run the week starting ``week_start`` end to end into :func:`batch_store`; rows written per table."""
    lines = tables.upload_lines(spark, folder).filter(F.col("file_name").contains(f"_{week_start}"))
    return run_week(spark, UploadBatch(spark, lines=lines), week_start, batch_store(spark, folder))


def reports_by_week(batch: UploadBatch, processed_at: str | None = None,
                    carry: Sequence[str] = ("source_file",)) -> DataFrame:
    """Weekly reports of every week, each from its own accepted files (with the client columns in ``carry``)."""
    clients = cleaning.clean_clients(batch.clients, scope=WEEK)
    clean = cleaning.clean_log(batch.log, scope=WEEK)
    return reports.weekly_report(clients, clean, processed_at or reports.batch_stamp(),
                                 scope=WEEK, carry=carry)


def weekly_report_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly client reports of every uploaded week at once, with week_start."""
    return reports_by_week(UploadBatch(spark, folder)).drop("source_file")


def goal_compliance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-goal compliance summary of every uploaded week."""
    report = reports_by_week(UploadBatch(spark, folder))
    return reports.compliance_summary(report, "goal", scope=WEEK)


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and week with entries: weekly calories and the change from the week before."""
    report = reports_by_week(UploadBatch(spark, folder))
    weeks = (report.filter(F.col("data_quality_mismatch_pct").isNotNull())
                   .select("user_id", "week_start", "weekly_calories", "days_logged")
                   .dropDuplicates(["user_id", "week_start"]))
    prev = weeks.select("user_id", F.date_add("week_start", 7).alias("week_start"),
                        F.col("weekly_calories").alias("prev_weekly_calories"))
    out = weeks.join(prev, ["user_id", "week_start"], "left")
    return out.select("user_id", "week_start", "weekly_calories", "days_logged", "prev_weekly_calories",
                      round_half_away(F.col("weekly_calories") - F.col("prev_weekly_calories"), 1)
                      .alias("calorie_change"))


def logging_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive logged days per client over all uploaded weeks.

    Gaps and islands on distinct client-days: consecutive days share
    ``date - row_number``.  The window runs over one client's distinct days
    only, which is bounded by the calendar, not by how much the client logs.
    """
    batch = UploadBatch(spark, folder)
    ts = cleaning.try_parse_timestamp(F.col("timestamp"))
    days = (batch.log.select("user_id", F.to_date(ts).alias("day"))
                     .filter(F.col("day").isNotNull()).distinct())
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start"), F.max("day").alias("end"))
    best = Window.partitionBy("user_id").orderBy(F.col("length").desc(), F.col("start").asc())
    per_user = runs.withColumn("_rank", F.row_number().over(best)) \
                   .withColumn("active_days", F.sum("length").over(Window.partitionBy("user_id")))
    return per_user.filter(F.col("_rank") == 1).select(
        "user_id", F.col("active_days").cast("bigint"), F.col("length").alias("longest_streak"),
        F.col("start").alias("streak_start"), F.col("end").alias("streak_end"))


def _upload_order() -> F.Column:
    return F.struct("received_at", "source_file", "line_no")


def latest_profiles(client_rows: DataFrame) -> DataFrame:
    """One row per user_id: all values of its last row by arrival, file name and line.

    ``max_by`` on the ordering struct is a plain aggregate, so each task
    reduces its share before the shuffle (a client in every snapshot costs
    one row per task, not one per snapshot).
    """
    rows = client_rows.select(*contracts.CLIENT_COLUMNS, "source_file", "received_at",
                              F.col("line_no").alias("source_line"))
    last = rows.groupBy("user_id").agg(
        F.max_by(F.struct(*rows.columns), F.struct("received_at", "source_file", "source_line")).alias("_r"))
    return last.select("_r.*")


def upsert_profiles(store: LayerStore, client_rows: DataFrame, name: str = "clients_current") -> DataFrame:
    """Merge new client rows into the current client table, keyed by user_id.

    The merged rows become the table's next version, so a stop during the
    write leaves the table as it was, and a rerun with the same files
    changes nothing.
    """
    fresh = latest_profiles(client_rows)
    if store.exists("staging", name):
        current = store.read("staging", name)
        merged = current.unionByName(fresh)
        key = F.struct("received_at", "source_file", "source_line")
        fresh = merged.groupBy("user_id").agg(F.max_by(F.struct(*merged.columns), key).alias("_r")).select("_r.*")
    return store.overwrite(fresh, "staging", name)


def latest_member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every accepted clients snapshot into the current client table of ``folder`` and return it.

    The table is named for the landing folder, so uploads of different
    folders never merge into one client table.
    """
    batch = UploadBatch(spark, folder)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    stored = upsert_profiles(LayerStore.of(spark, folder), batch.clients, f"clients_current__{tag}")
    return stored.select(*PROFILE_COLUMNS)


def member_weight_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: snapshots with a weight, first and last weight and the change."""
    rows = UploadBatch(spark, folder).clients.filter(F.col("weight_kg").isNotNull())
    order = _upload_order()
    g = rows.groupBy("user_id").agg(
        F.count_distinct("source_file").alias("snapshots"),
        F.min_by("weight_kg", order).alias("first_weight_kg"),
        F.max_by("weight_kg", order).alias("last_weight_kg"),
    )
    return g.withColumn("weight_change_kg",
                        round_half_away(F.col("last_weight_kg") - F.col("first_weight_kg"), 1))


def site_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and week: files, rejected files, report clients, entries and on-track share."""
    batch = UploadBatch(spark, folder)
    files = (batch.check.filter(F.col("kind").isNotNull())
                  .groupBy(uploads.site_of(F.col("file_name")).alias("site"), "week_start")
                  .agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("accepted")).alias("rejected_files")))
    report = reports_by_week(batch)
    clients = (report.groupBy(uploads.site_of(F.col("source_file")).alias("site"), "week_start")
                     .agg(F.count(F.lit(1)).alias("clients"),
                          F.count_if(F.col("goal_status") == reports.ON_TRACK).alias("_on")))
    entries = (batch.log.groupBy(uploads.site_of(F.col("source_file")).alias("site"), "week_start")
                        .agg(F.count(F.lit(1)).alias("entries")))
    out = files.join(clients, ["site", "week_start"], "left").join(entries, ["site", "week_start"], "left")
    n = F.coalesce(F.col("clients"), F.lit(0))
    return out.select("site", "week_start", "files", "rejected_files", n.alias("clients"),
                      F.coalesce(F.col("entries"), F.lit(0)).alias("entries"),
                      round_half_away(F.when(n > 0, F.col("_on") * 100.0 / n), 1).alias("on_track_pct"))


def off_track_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: weeks reported, weeks off track and the longest run of consecutive off-track weeks.

    A client-week is off track when none of the client's report rows that
    week is on track.  Consecutive weeks are seven days apart; runs are
    found as islands of ``week_start - 7 x row_number`` over one client's
    weeks, a window bounded by the number of uploaded weeks.
    """
    report = reports_by_week(UploadBatch(spark, folder))
    weeks = report.groupBy("user_id", "week_start").agg(
        (F.count_if(F.col("goal_status") == reports.ON_TRACK) == 0).alias("off_track"))
    by_user = Window.partitionBy("user_id")
    off = weeks.filter("off_track")
    w = by_user.orderBy("week_start")
    islands = off.withColumn("_island", F.date_sub("week_start", (F.row_number().over(w) * 7).cast("int")))
    runs = islands.groupBy("user_id", "_island").agg(F.count(F.lit(1)).alias("length"),
                                                    F.min("week_start").alias("start"), F.max("week_start").alias("end"))
    best = runs.withColumn("_rank", F.row_number().over(by_user.orderBy(F.col("length").desc(), F.col("start"))))
    best = best.filter(F.col("_rank") == 1).select("user_id", F.col("length").alias("longest_off_track_run"),
                                                   F.col("start").alias("run_start"), F.col("end").alias("run_end"))
    totals = weeks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("weeks_reported"), F.count_if("off_track").alias("off_track_weeks"),
        F.max_by("off_track", "week_start").alias("_last_off"))
    out = totals.join(best, "user_id", "left")
    return out.select("user_id", "weeks_reported", "off_track_weeks",
                      F.coalesce(F.col("longest_off_track_run"), F.lit(0)).cast("bigint").alias("longest_off_track_run"),
                      "run_start", "run_end", (~F.col("_last_off")).alias("on_track_last_week"))


def upload_latency_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and upload kind: files, rejected files, and how many days after its week each file arrived."""
    check = uploads.file_check(tables.upload_lines(spark, folder)).filter(F.col("kind").isNotNull())
    return check.groupBy(uploads.site_of(F.col("file_name")).alias("site"), "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("accepted")).alias("rejected_files"),
        F.count_if(F.col("days_after_week") >= 1).alias("late_files"),
        F.avg("days_after_week").alias("mean_days_after_week"),
        F.max("days_after_week").alias("max_days_after_week"))
