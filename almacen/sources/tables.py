"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, not an inferred one.

    The declared schema is handed to the Parquet reader, so column pruning and
    filter pushdown still reach the scan and a file whose types drifted fails
    loudly instead of silently widening.
    """
    spec = TABLES[name]
    return spark.read.schema(spec.struct()).parquet(table_path(folder, name))


class Store:
    """Lazy access to the tables of one folder: `store.ventas`, `store['nodos']`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]
