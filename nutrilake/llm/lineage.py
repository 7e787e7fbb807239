"""Reliable checkpoints in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir`` or, where that setting is absent, under
    ``checkpoints`` in the SQL warehouse."""
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def saved(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept in the shared folder; lost executors do not matter."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
