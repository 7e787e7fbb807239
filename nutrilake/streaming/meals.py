"""Continuous cleaning of an arriving food log.

A file stream delivers arriving log rows; ``foreachBatch`` merges each
micro-batch into tables partitioned by (date, client bucket).  A meal
key (user_id, timestamp text, food_item) always falls in one such
partition, and so does every client-day, so the staging partitions a batch
touches hold everything needed to decide its keys: the merge keeps, per
key, the row with the smallest log id among the stored and the arriving
rows (a repeat that arrived before its original is replaced by it).  The
other tables' rows of exactly those partitions are then made anew from the
merged ones.

All files that have landed since the last run make one micro-batch. A micro-batch
makes the partitions it touches anew, and files of one week touch the same ones, so
a backlog taken file by file would write them again for every file.

The staging table is the stream's only state, so nothing grows in a state
store however late rows arrive.  Nothing is incremented in place: a
micro-batch replayed after a failure starts from the tables as they were
before it.

Rows may arrive in any order and in any number of batches; the tables equal
the batch cleaning of everything that has arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.functions.numeric import micro_to_double
from nutrilake.operators import cleaning, contracts, reports
from nutrilake.operators.crossings import first_crossings
from nutrilake.operators.insights import clean_label
from nutrilake.plans.profiles import targets_in_force
from nutrilake.sources.layers import LayerStore, table_files
from nutrilake.sources.partitions import PartitionStore
from nutrilake.sources.tables import read_table
from nutrilake.streaming.tables import BUCKET, bucket_of, run_stream, stream_home

LOG_SCHEMA = ", ".join(f"{c} {t}" for c, t in contracts.LOG_CONTRACT.items())
KEYS = list(cleaning.DEDUP_KEYS)
PARTITIONING = {"date": "date", BUCKET: "int"}

def log_stream(spark: SparkSession, folder: str, pattern: str = "meal_entries.parquet") -> DataFrame:
    """Parquet files of food-log rows landing in ``folder`` (names matching ``pattern``)."""
    return (spark.readStream.schema(LOG_SCHEMA)
            .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d").parquet(folder))


# Session setting: client buckets per date partition (raise it with the log's size).
BUCKETS_SETTING = "spark.nutrilake.streamBuckets"


def staged(rows: DataFrame, buckets: int) -> DataFrame:
    """Arriving rows, cleaned one by one, with the calories as logged and the client's bucket."""
    clean = cleaning.clean_rows(rows.withColumn("logged_calories", F.col("calories")))
    return clean.withColumn(BUCKET, bucket_of(F.col("user_id"), buckets))


def daily_part(log: DataFrame) -> DataFrame:
    return reports.daily_sums(log, scope=(BUCKET,))


def hourly_part(log: DataFrame) -> DataFrame:
    day = F.col("date")
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.col("hour"), F.lit(0), F.lit(0))
    return (log.filter(F.col("timestamp").isNotNull())
               .groupBy("date", BUCKET, start.alias("window_start"), clean_label(F.col("meal_type")).alias("meal_type"))
               .agg(F.count(F.lit(1)).alias("entries")))


class MealTables:
    """The stream-maintained staging log and the tables made from it, by default client-day totals
    and hourly counts."""

    def __init__(self, store: LayerStore, buckets: int | None = None,
                 derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        spark = store.spark
        self.buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "2"))
        self.derived = derived or {"daily": daily_part, "hourly": hourly_part}
        log = staged(spark.createDataFrame([], LOG_SCHEMA), self.buckets)
        schemas = {"log": log.schema} | {name: make(log).schema for name, make in self.derived.items()}
        self.tables = PartitionStore(spark, f"{store.root}/meals", PARTITIONING, schemas)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        fresh = staged(batch, self.buckets)
        touched = fresh.select(*PARTITIONING).distinct().persist()
        try:
            places = [r[0] for r in touched.select(self.tables.key()).collect()]
            if places:
                candidates = self.tables.read("log", places, before=batch_id).unionByName(fresh)
                merged = cleaning.dedup_keep_first(candidates, KEYS, "log_id")
                self.tables.change(batch_id, "log", merged, touched, derived=self.derived)
        finally:
            touched.unpersist()

    def clean_log(self) -> DataFrame:
        return self.tables.read("log").select(*cleaning.CLEAN_LOG_COLUMNS)

    def alerts(self) -> DataFrame:
        rows = self.tables.read("log").filter(F.col("macro_mismatch"))
        return rows.select("log_id", "user_id", "timestamp", "logged_calories", "calories_from_macros",
                           (F.col("logged_calories") - F.col("calories_from_macros")).alias("difference"))

    def daily_totals(self) -> DataFrame:
        names = {"calories": "daily_calories", "protein_g": "daily_protein_g",
                 "carbs_g": "daily_carbs_g", "fat_g": "daily_fat_g"}
        return self.tables.read("daily").select(
            "user_id", "date", "entries", "flagged_entries",
            *[micro_to_double(F.col(f"_sum_{m}")).alias(n) for m, n in names.items()])

    def hourly_counts(self) -> DataFrame:
        h = self.tables.read("hourly").groupBy("window_start", "meal_type").agg(F.sum("entries").alias("entries"))
        return h.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "meal_type", "entries")


def stream_folder(spark: SparkSession, folder: str, pattern: str | None = None, store: LayerStore | None = None,
                  name: str = "meals", derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> MealTables:
    """Run the log stream over the files of ``folder`` matching ``pattern`` and return its tables.

    Without a pattern, ``folder`` is a table folder and its ``meal_entries``
    table is the landing place.
    """
    if pattern is None:
        folder, pattern = table_files(spark, folder, "meal_entries")
    home = stream_home(spark, name, folder, pattern, store=store)
    tables = MealTables(home, derived=derived)
    run_stream(log_stream(spark, folder, pattern), tables.apply, home)
    return tables


def stream_meal_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Staging log kept by the stream: one row per meal, lowest log id."""
    return stream_folder(spark, folder).clean_log()


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Client-day totals kept by the stream."""
    return stream_folder(spark, folder).daily_totals()


def stream_mismatch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per kept entry whose calories disagree with its macros."""
    return stream_folder(spark, folder).alerts()


def stream_hourly_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per one-hour event-time window and meal type, kept by the stream."""
    return stream_folder(spark, folder).hourly_counts()


def stream_target_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and day the entry at which the day's intake passed the calorie target in force."""
    exports = read_table(spark, folder, "profile_exports")
    return target_crossings(spark, exports, folder)


def target_crossings(spark: SparkSession, exports: DataFrame, folder: str, pattern: str | None = None,
                     store: LayerStore | None = None) -> DataFrame:
    """Target crossings kept by a stream over the log files of ``folder``, for the profiles in ``exports``."""
    def crossings_part(log: DataFrame) -> DataFrame:
        return first_crossings(log, lambda days: targets_in_force(days, exports), (BUCKET,))

    tables = stream_folder(spark, folder, pattern, store, "target-crossings", {"crossings": crossings_part}).tables
    return tables.read("crossings").select("user_id", "date", "log_id", "timestamp", "running_calories", "daily_calorie_target")
