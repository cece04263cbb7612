"""Runnable integrity jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.operators import integrity, reports
from almacen.sources.current import CurrentTables
from almacen.sources.tables import Store
from almacen.sources.workspace import new_run_folder

# The fixed time stamped by update jobs when the caller gives none.
DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    s = Store(spark, folder)
    return {n: s[n] for n in names}


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.conform_schema(
        _tables(spark, folder, ("productos", "ventas", "clientes", "categorias", "nodos", "aristas"))
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(_tables(spark, folder, ("productos", "ventas", "clientes", "categorias", "nodos")))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique(
        _tables(spark, folder, ("productos", "ventas", "clientes", "categorias", "nodos", "aristas"))
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(_tables(spark, folder, ("ventas", "productos", "aristas", "nodos")))


def assign_serial_ids(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """New gap-free ids for the sales, by date (NULL last) then old id."""
    s = reports.distinct_sales(Store(spark, folder).ventas).select("id", "fecha_venta")
    numbered = integrity.assign_serial_ids(s, [F.asc_nulls_last("fecha_venta"), F.asc("id")], start)
    return numbered.select("id", "nuevo_id")


def update_with_audit(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    s = Store(spark, folder)
    return integrity.update_with_audit(s.productos, s.cambios_productos.select("producto_id"), now)


def apply_product_changes(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Merge the change log into the catalog and make the result the current catalog of the store under `root`.

    The changes go to the catalog that is current there, or to that of `folder`
    where none is.  The new catalog is written to a fresh folder and published
    once it is complete, unless another writer published meanwhile.  The number
    of changes that name no product is saved beside it.
    """
    s = Store(spark, folder)
    current = CurrentTables(spark, root or new_run_folder(spark, "catalogo"))
    productos = current.productos if "productos" in current else s.productos
    out = current.new_folder("productos")
    integrity.apply_product_changes(productos, s.cambios_productos, now).write.parquet(f"{current.root}/{out}")
    integrity.changes_without_product(productos, s.cambios_productos).agg(
        F.count(F.lit(1)).alias("cambios_sin_producto")
    ).write.parquet(f"{current.root}/cambios_sin_producto/{out}")
    return current.publish({"productos": [out]}).productos


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return integrity.product_price_history(s.productos, s.cambios_productos)
