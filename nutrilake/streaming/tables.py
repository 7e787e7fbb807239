"""The folder of a stream, which holds its tables and its checkpoint."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.sources.layers import LayerStore, shared_root

BUCKET = "_bucket"


def stream_home(spark: SparkSession, name: str, *source: str, store: LayerStore | None = None) -> LayerStore:
    """The store of stream ``name`` over ``source`` (folder and pattern), in ``store`` or the cluster's checkpoint folder.

    What a stream has read and what it made of it lie in one folder, so a new session goes on
    where the last one stopped, and sessions with other checkpoint folders share nothing with it.
    """
    root = store.root if store else shared_root(spark)
    tag = hashlib.sha1("|".join(source).encode()).hexdigest()[:12]
    return LayerStore(spark, f"{root}/streams/{name}-{tag}")


def run_stream(source: DataFrame, apply, home: LayerStore) -> None:
    """Pass everything that ``source`` holds and the stream has not read yet to ``apply``, batch by batch."""
    query = (source.writeStream.option("checkpointLocation", f"{home.root}/checkpoint")
             .foreachBatch(apply).trigger(availableNow=True).start())
    query.awaitTermination()


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
