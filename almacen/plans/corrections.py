"""Runnable corrections of the store: each works on its current tables and publishes new ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from almacen.operators import corrections
from almacen.plans.integrity import DEFAULT_NOW
from almacen.sources.current import CurrentTables
from almacen.sources.tables import Store
from almacen.sources.workspace import new_run_folder


def _current(spark: SparkSession, folder: str, root: str | None, *names: str) -> tuple[CurrentTables, list[DataFrame]]:
    """The store under `root`, and its tables; those it does not have yet come from `folder`."""
    current, raw = CurrentTables(spark, root or new_run_folder(spark, "tienda")), Store(spark, folder)
    return current, [current[name] if name in current else raw[name] for name in names]


def reload_cleanup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Removes products and sales loaded twice under different ids, and returns the remaining sales.

    Both tables are published together, with a record of each removed id and the
    one that stays in the folder `removidos` of the store.
    """
    current, (productos, ventas) = _current(spark, folder, root, "productos", "ventas")
    cleaned = corrections.without_reloads(productos, ventas)
    folders = {name: current.new_folder(name) for name in ("productos", "ventas", "removidos")}
    for name, rows in cleaned._asdict().items():
        rows.write.parquet(f"{current.root}/{folders[name]}")
    return current.publish({name: [folders[name]] for name in ("productos", "ventas")}).ventas


def standardize_categories(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Writes categories as they are registered, and returns each product's category and its id."""
    current, (productos, categorias) = _current(spark, folder, root, "productos", "categorias")
    out = current.new_folder("productos")
    corrections.standardize_categories(productos, categorias, now).write.parquet(f"{current.root}/{out}")
    current.publish({"productos": [out]})
    return spark.read.parquet(f"{current.root}/{out}").select("id", "categoria_id", "categoria")
