"""Tables whose partitions are replaced or extended one change at a time.

All tables of a :class:`PartitionStore` are partitioned alike. A change writes new files for the
partitions it touches and then a new state, a small table that says which writes hold each
partition. No file is ever replaced, so running reads stay valid, a stopped change leaves
everything as it was, and a change that is applied again gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nutrilake.sources.layers import committed_folders

WRITE = "write"


class PartitionStore:
    """Tables under ``root`` with the partition columns ``partitions`` (name to type)."""

    def __init__(self, spark: SparkSession, root: str, partitions: dict[str, str], schemas: dict[str, StructType]):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), partitions
        self.schemas = schemas

    def key(self, *more: str) -> Column:
        """The partition (and the columns ``more``) of a row as one text."""
        return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (*more, *self.partitions)])

    def state(self, before: int | None = None) -> DataFrame | None:
        """``write`` and the partition columns after the latest change, or the latest one numbered below ``before``."""
        done = [v for v in committed_folders(self.spark, f"{self.root}/state")
                if before is None or int(v[1:11]) < before]
        return self.spark.read.parquet(f"{self.root}/state/{done[-1]}") if done else None

    def next_change(self) -> int:
        """A number for a change, above all earlier ones."""
        return max([int(v[1:11]) for v in committed_folders(self.spark, f"{self.root}/state")], default=-1) + 1

    def read(self, table: str, only: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The table, or its partitions whose ``key`` is in ``only``; no other partition's files are read."""
        state = self.state(before)
        schema = self.schemas[table]
        if state is not None and only is not None:
            state = state.filter(self.key().isin(only))
        places = [] if state is None else state.select(WRITE, self.key(WRITE)).collect()
        if not places:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        rows = (self.spark.read.schema(StructType([*schema.fields, StructField(WRITE, StringType())]))
                .option("basePath", base).parquet(*sorted({f"{base}/{WRITE}={write}" for write, _ in places})))
        return rows.filter(self.key(WRITE).isin([place for _, place in places])).select(*schema.names)

    def change(self, number: int, table: str, rows: DataFrame, touched: DataFrame, extend: bool = False,
               derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Change number ``number``: ``rows`` replace (or ``extend``) the partitions in ``touched`` of ``table``.

        ``derived`` makes other tables' rows for the same partitions from the rows just stored. Rows are
        clustered by partition and large partitions split by size, so one busy partition is
        written by many tasks and a small one by a single task.
        """
        write = f"{number:010d}-{uuid4().hex[:8]}"

        def store(name: str, new: DataFrame) -> str:
            path = f"{self.root}/{name}/{WRITE}={write}"
            (new.select(*self.schemas[name].names).hint("rebalance", *[F.col(c) for c in self.partitions])
                .write.partitionBy(*self.partitions).parquet(path))
            return path

        path = store(table, rows)
        if derived:
            stored = self.spark.read.schema(self.schemas[table]).parquet(path)
            for name, make in derived.items():
                store(name, make(stored))
        new = touched.select(F.lit(write).alias(WRITE), *self.partitions).distinct()
        state = self.state(before=number)
        if state is not None:
            if not extend:
                state = state.filter(~self.key().isin([r[0] for r in touched.select(self.key()).distinct().collect()]))
            new = state.unionByName(new)
        new.coalesce(1).write.parquet(f"{self.root}/state/v{number:010d}-{uuid4().hex[:8]}")
