"""The current tables of a store, changed only by publishing several together.

Loads write each table to a new folder that nobody reads yet.  Publishing then
writes one small file, the next version, that names the folders of every table.
Readers go by the newest version, so they see all tables of a load or none, and
a load that dies half-way changes nothing.

A version is a file created only if its number is still free.  Of two writers
that started from the same version, the second is therefore refused.  It has to
work again from the tables that are current by then.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from almacen.schemas import TABLES


class PublishedMeanwhile(RuntimeError):
    """Another writer published a version after the one that this work started from."""


class CurrentTables:
    """Tables under `root` as of one version: `tables.ventas`, `tables['ventas']`.

    An instance keeps the version that was current when it was made, whatever is
    published later; `latest()` gives the tables that are current now.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.version, self.folders = self._newest()

    def _version_file(self, number: int):
        return self._path(f"{self.root}/versiones/{number:010d}.json")

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        folder = self._path(f"{self.root}/versiones")
        if not self._files.exists(folder):
            return 0, {}
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        for number in sorted((int(name[:10]) for name in names if name.endswith(".json")), reverse=True):
            stream = self._files.open(self._version_file(number))
            try:
                text = self._text.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):  # else it is still being written, and not yet published
                return number, json.loads(text)["tablas"]
        return 0, {}

    def latest(self) -> CurrentTables:
        return CurrentTables(self.spark, self.root)

    def new_folder(self, name: str) -> str:
        """An unused folder, relative to the root, for data of a table."""
        return f"{name}/{new_snapshot()}"

    def location(self, name: str) -> str:
        """The folders of a table as one path, which readers and SQL take alike."""
        folders = self.folders[name]
        return f"{self.root}/{folders[0]}" if len(folders) == 1 else f"{self.root}/{{{','.join(folders)}}}"

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].struct()).parquet(*(f"{self.root}/{folder}" for folder in self.folders[name]))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def publish(self, folders: dict[str, list[str]]) -> CurrentTables:
        """Makes these folders the tables' current data, in place of what they had; other tables stay.

        Raises PublishedMeanwhile if this is no longer the newest version.  Data
        of earlier versions is left where it is, for readers still at work.
        """
        number = self.version + 1
        entry = {"version": number, "publicada": dt.datetime.now(dt.UTC).isoformat(), "tablas": self.folders | folders}
        if self._newest()[0] != self.version:
            raise PublishedMeanwhile(f"{self.root} is past version {self.version}")
        try:
            stream = self._files.create(self._version_file(number), False)
        except Exception as taken:
            if self._files.exists(self._version_file(number)):
                raise PublishedMeanwhile(f"{self.root} is past version {self.version}") from taken
            raise
        try:
            stream.write(bytearray(json.dumps(entry).encode() + b"\n"))
        finally:
            stream.close()
        return self.latest()


def new_snapshot() -> str:
    return f"carga-{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
