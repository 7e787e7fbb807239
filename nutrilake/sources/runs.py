"""Records of runs, so that a run that was stopped goes on at its first unfinished table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from nutrilake.sources.layers import LayerStore

FINISHED, STAMP = "finished", "%Y%m%d%H%M%S"


class Run:
    """One attempt at the run ``key`` (what is run over which input) into the tables of ``store``.

    The attempt's folder holds an empty file for every table written so far, named for the table and its
    version, and one more when all are done. A new attempt starts only where the last one was finished.
    """

    def __init__(self, store: LayerStore, key: str):
        self.store, self.jvm = store, store.spark.sparkContext._jvm
        folder = self.jvm.org.apache.hadoop.fs.Path(f"{store.root}/runs/{key}")
        self.fs = folder.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration())
        attempts = self.names(folder)
        self.folder = f"{folder.toString()}/{attempts[-1] if attempts else ''}"
        self.done = dict(name.split("=") for name in self.names(self.path()) if "=" in name) if attempts else {}
        if not attempts or FINISHED in self.names(self.path()):
            self.folder = f"{folder.toString()}/{dt.datetime.now().strftime(STAMP)}-{uuid4().hex[:8]}"
            self.done = {}
            self.fs.mkdirs(self.path())

    def path(self, name: str = ""):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def names(self, folder) -> list[str]:
        return sorted(s.getPath().getName() for s in self.fs.listStatus(folder)) if self.fs.exists(folder) else []

    @property
    def started(self) -> dt.datetime:
        return dt.datetime.strptime(self.folder.rsplit("/", 1)[-1].split("-")[0], STAMP)

    def table(self, layer: str, name: str, make: Callable[[], DataFrame], sort_by: list[str] | None = None) -> DataFrame:
        """The stored table ``layer.name``, made now unless this run did so before and nothing has replaced it since."""
        version = self.done.get(f"{layer}.{name}")
        if not version or version != self.store.versions(layer, name)[-1]:
            version = self.store.add_version(make(), layer, name, sort_by)
            self.fs.create(self.path(f"{layer}.{name}={version}")).close()
        return self.store.read_version(layer, name, version)

    def finish(self) -> None:
        self.fs.create(self.path(FINISHED)).close()
