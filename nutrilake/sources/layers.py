"""Storage layers (raw, staging, analytics) as folders of Parquet tables.

A :class:`LayerStore` lives under one root folder, which on a cluster must
be shared storage.  Each table is a folder ``<root>/<layer>/<name>`` of
numbered versions.  A write makes a new version and never touches earlier
ones, so results that still read those stay valid; the newest version whose
write was committed is the table.  Old versions are for the storage's own
retention rules to expire.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting naming the root folder of the layers.
ROOT_SETTING = "spark.nutrilake.warehouse"
LAYERS = ("raw", "staging", "analytics")


def default_root(spark: SparkSession) -> str:
    """The configured root, else a folder inside the session's SQL warehouse."""
    root = spark.conf.get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/nutrilake"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session has none, a folder under the layer root is set as the
    checkpoint directory, so ``DataFrame.checkpoint`` and stream checkpoints
    still land on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = (configured or default_root(spark) + "/_checkpoints").rstrip("/")
    sc.setCheckpointDir(folder)
    return folder


def shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, the same in every session (see :func:`checkpoint_root`).

    Spark gives each session a folder of its own inside it, which a later session would not find.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if configured or not own:
        return (configured or default_root(spark) + "/_checkpoints").rstrip("/")
    return own.rstrip("/").rsplit("/", 1)[0]


def committed_folders(spark: SparkSession, path: str, finished: bool = True) -> list[str]:
    """Names of the folders ``v...`` under ``path`` in order; those whose write was not finished only on request."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    paths = [status.getPath() for status in fs.listStatus(folder)]
    return sorted(p.getName() for p in paths if p.getName().startswith("v")
                  and (not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the session's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which table ``name`` of ``folder`` lands.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its parent folder, filtered to that file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return path, "*.parquet"
    return folder, f"{name}.parquet"


class LayerStore:
    """Parquet tables grouped into layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> LayerStore:
        """The store of the tables made from ``folder``; other folders have stores of their own."""
        folder = folder.rstrip("/")
        tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
        return cls(spark, f"{default_root(spark)}/{folder.rsplit('/', 1)[-1]}-{tag}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> str:
        """Create the layer folder if absent (idempotent) and return its path."""
        folder = f"{self.root}/{layer}"
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(hadoop_path)
        return folder

    def overwrite(self, df: DataFrame, layer: str, name: str, sort_by: list[str] | None = None) -> DataFrame:
        """Make ``df`` the newest version of table ``layer.name`` and return the stored rows.

        With ``sort_by`` the rows are range-partitioned and sorted (nulls
        last) so that part files in name order hold ascending rows.
        """
        return self.read_version(layer, name, self.add_version(df, layer, name, sort_by))

    def read_version(self, layer: str, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(layer, name)}/{version}")

    def add_version(self, df: DataFrame, layer: str, name: str, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as the newest version of the table and return the version's name."""
        out = df
        if sort_by:
            out = out.orderBy(*[F.col(k).asc_nulls_last() for k in sort_by])
        number = max([int(v[1:9]) for v in self.versions(layer, name, committed=False)], default=0) + 1
        version = f"v{number:08d}-{uuid4().hex[:8]}"
        out.write.parquet(f"{self.path(layer, name)}/{version}")
        return version

    def versions(self, layer: str, name: str, committed: bool = True) -> list[str]:
        """Names of the table's versions, oldest first; those whose write was not finished only on request."""
        return committed_folders(self.spark, self.path(layer, name), finished=committed)

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest committed version of the table."""
        versions = self.versions(layer, name)
        if not versions:
            raise FileNotFoundError(f"table {layer}.{name} was never written under {self.root}")
        return self.read_version(layer, name, versions[-1])

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))


def row_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per (layer, table_name) with its row count, as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for (layer, name), df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
