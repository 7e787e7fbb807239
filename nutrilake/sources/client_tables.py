"""Clients and food log stored by client, so that jobs join them without moving the log again.

Both tables are bucketed by ``user_id``. A shared account may hold a large part of the log, which
one bucket could not bear: clients with more entries than an average bucket are kept apart, in
files that many tasks read. There are never more such clients than buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.sources.layers import LayerStore

KEY = "user_id"
LISTED = "tables_by_client"      # staging table that names the newest complete set


@dataclass(frozen=True)
class ClientTables:
    """Rows of two groups of clients: each client's rows are all in one of them."""

    clients: DataFrame
    log: DataFrame
    busy_clients: DataFrame
    busy_log: DataFrame


def write_client_tables(store: LayerStore, clients: DataFrame, log: DataFrame, buckets: int | None = None) -> ClientTables:
    """Store both tables in ``buckets`` (by default as many as shuffle partitions) and return them.

    The set is listed once it is complete, so a stopped write leaves the earlier one in force.
    Rows without a client are kept with the busy ones. Both inputs are read several times.
    """
    spark = store.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_client_{uuid4().hex}"
    folder = f"{store.ensure_layer('staging')}/{name}"
    most = log.count() / buckets
    (log.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count("*").alias("entries")).where(F.col("entries") > most)
     .select(KEY).write.parquet(f"{folder}/busy"))
    busy = F.broadcast(spark.read.parquet(f"{folder}/busy"))          # at most one client per bucket
    for table, rows in (("clients", clients), ("log", log)):
        apart = rows.join(busy, KEY, "left_semi").select(*rows.columns).union(rows.where(F.col(KEY).isNull()))
        apart.write.parquet(f"{folder}/busy_{table}")
        (rows.where(F.col(KEY).isNotNull()).join(busy, KEY, "left_anti").repartition(buckets, KEY)
         .write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY).option("path", f"{folder}/{table}").saveAsTable(f"{name}_{table}"))
    store.overwrite(spark.range(1).select(F.lit(name).alias("name"), F.lit(buckets).alias("buckets")), "staging", LISTED)
    return read_client_tables(store)


def read_client_tables(store: LayerStore) -> ClientTables:
    """The newest complete set, in this or any later session."""
    spark, listed = store.spark, store.read("staging", LISTED).first()
    folder = store.path("staging", listed["name"])
    return ClientTables(*[bucketed(spark, f"{listed['name']}_{table}", f"{folder}/{table}", listed["buckets"]) for table in ("clients", "log")],
                        *[spark.read.parquet(f"{folder}/busy_{table}") for table in ("clients", "log")])


def bucketed(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """The bucketed files under ``path`` as a table. A session that does not know it yet is told of it,
    since files alone do not say how they are bucketed."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
