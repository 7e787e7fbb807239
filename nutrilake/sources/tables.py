"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators import contracts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows of table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The raw client export, projected to the client contract."""
    return read_table(spark, folder, "member_profiles").select(*contracts.CLIENT_COLUMNS)


def meal_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The raw food log, projected to the log contract."""
    return read_table(spark, folder, "meal_entries").select(*contracts.LOG_COLUMNS)


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder of CSV uploads, one row per text line."""
    return read_table(spark, folder, "upload_lines").select(
        "file_name", "line_no", "line", "received_at")


def sql_over_frames(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL (CTEs included) over DataFrames named in the statement as ``{name}``."""
    return spark.sql(sql, **frames)
