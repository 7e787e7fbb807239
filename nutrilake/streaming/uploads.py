"""Streams over the upload landing folder.

The source delivers upload lines (``file_name, line_no, line,
received_at``) as Parquet files land.  An upload may span several of them,
in any order: arrived lines are kept by kind and week, an upload is read from
all its lines so far, and lines wait until their upload's header is there.
A second table holds one row per upload with the check of its header, so a
micro-batch reads the lines of the weeks it touches and of no others.
All files that have landed since the last run make one micro-batch, so a week whose
uploads lie in many of them is run once for all.
Uploads missing a required column are reported and skipped, the rest is applied:

* :func:`stream_member_upserts` merges each clients snapshot into the
  current client table, keyed by user_id (latest arrival wins);
* :func:`stream_weekly_uploads` runs the weekly batch for the week of every
  arrived food-log file over all files of that week seen so far.  The week
  whose log arrived last is run last, and again when its clients file lands
  later, so its results are the ones that stay.

Lines, checks and results lie in the stream's own folder beside its
checkpoint, so a new session goes on where the last one stopped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutrilake.plans.uploads import UploadBatch, run_week, upsert_profiles
from nutrilake.sources import uploads
from nutrilake.sources.layers import LayerStore, table_files
from nutrilake.sources.partitions import PartitionStore
from nutrilake.streaming.tables import run_stream, stream_home

log = logging.getLogger("nutrilake")

LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
# Skipped uploads that a micro-batch names in the log; the table ``files`` lists them all.
REPORTED = 20


def upload_stream(spark: SparkSession, folder: str, pattern: str = "upload_lines.parquet") -> DataFrame:
    """Upload lines landing in ``folder`` as Parquet files matching ``pattern``."""
    return (spark.readStream.schema(LINES_SCHEMA)
            .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d").parquet(folder))


class ArrivedUploads:
    """All lines that arrived so far and the header check of each upload, by kind and week."""

    def __init__(self, store: LayerStore):
        lines = self.placed(store.spark.createDataFrame([], LINES_SCHEMA))
        schemas: dict[str, StructType] = {"lines": lines.schema, "files": uploads.header_check(lines).schema}
        self.tables = PartitionStore(store.spark, f"{store.root}/uploads", {"kind": "string", "week_start": "date"}, schemas)

    @staticmethod
    def placed(lines: DataFrame) -> DataFrame:
        name = F.col("file_name")
        return lines.withColumn("kind", uploads.kind_of(name)).withColumn("week_start", uploads.week_of(name))

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keep the lines of a micro-batch; the checks of the uploads it touches, as far as their headers arrived."""
        placed = self.placed(batch)
        self.tables.change(batch_id, "lines", placed, placed, extend=True, derived={"files": uploads.header_check})
        arrived = self.tables.read("files").join(batch.select("file_name").distinct(), "file_name", "left_semi").persist()
        skipped = arrived.filter(~F.col("accepted") & F.col("kind").isNotNull())
        for r in skipped.select("file_name", "missing_columns").limit(REPORTED).collect():
            log.warning("skipped %s: missing %s", r.file_name, ", ".join(r.missing_columns))
        return arrived

    def lines(self, files: DataFrame) -> DataFrame:
        """All lines so far of the accepted uploads in ``files``, read from their weeks only."""
        accepted = files.filter("accepted")
        places = [r[0] for r in accepted.select(self.tables.key()).distinct().collect()]
        return self.tables.read("lines", places).join(accepted.select("file_name"), "file_name", "left_semi")


class MemberUpserts:
    def __init__(self, store: LayerStore, table: str = "clients_current"):
        self.store, self.table, self.uploads = store, table, ArrivedUploads(store)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        arrived = self.uploads.add(batch.filter(F.col("file_name").contains(uploads.KIND_MARKS["clients"])), batch_id)
        upsert_profiles(self.store, UploadBatch(self.store.spark, lines=self.uploads.lines(arrived)).clients, self.table)
        arrived.unpersist()


def stream_member_upserts(spark: SparkSession, folder: str, pattern: str | None = None,
                          store: LayerStore | None = None) -> DataFrame:
    """Keep the current client table up to date from arriving clients snapshots; return it."""
    if pattern is None:
        folder, pattern = table_files(spark, folder, "upload_lines")
    home = stream_home(spark, "member-upserts", folder, pattern, store=store)
    sink = MemberUpserts(home)
    run_stream(upload_stream(spark, folder, pattern), sink.apply, home)
    cols = ["user_id", "age", "gender", "weight_kg", "height_cm", "goal", "activity_level", "join_date",
            "source_file", "received_at"]
    return home.read("staging", sink.table).select(*cols)


class WeeklyUploads:
    def __init__(self, store: LayerStore):
        self.store, self.uploads = store, ArrivedUploads(store)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        arrived = self.uploads.add(batch, batch_id)
        seen = self.uploads.tables.read("files")
        for week in self.weeks_to_run(seen, arrived):
            lines = self.uploads.lines(seen.filter(F.col("week_start") == F.lit(week).cast("date")))
            run_week(self.store.spark, UploadBatch(self.store.spark, lines=lines), week, self.store)
        arrived.unpersist()

    @staticmethod
    def weeks_to_run(seen: DataFrame, arrived: DataFrame) -> list[str]:
        """Weeks of the food logs that arrived, in order of their latest log, and last the week of the
        newest log of all, which is also run when only its clients file arrived."""
        def of_kind(files: DataFrame, kind: str) -> DataFrame:
            return files.filter(F.col("accepted") & (F.col("kind") == kind))

        latest = {r.week_start: (r.at.received_at, r.at.file_name) for r in
                  of_kind(seen, "foodlog").groupBy("week_start")
                  .agg(F.max(F.struct("received_at", "file_name")).alias("at")).collect()}
        if not latest:
            return []
        newest = max(latest, key=latest.get)
        touched = {r.week_start for r in of_kind(arrived, "foodlog").select("week_start").distinct().collect()}
        if touched or of_kind(arrived, "clients").filter(F.col("week_start") == newest).limit(1).count():
            touched.add(newest)
        return [week.isoformat() for week in sorted(touched, key=latest.get)]


def stream_weekly_uploads(spark: SparkSession, folder: str, pattern: str | None = None,
                          store: LayerStore | None = None) -> DataFrame:
    """Run the weekly batch as food-log files arrive; return the latest published report."""
    if pattern is None:
        folder, pattern = table_files(spark, folder, "upload_lines")
    home = stream_home(spark, "weekly-uploads", folder, pattern, store=store)
    run_stream(upload_stream(spark, folder, pattern), WeeklyUploads(home).apply, home)
    return home.read("analytics", "weekly_nutrition")
