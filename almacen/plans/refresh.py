"""Taking a delivery of new sales and product changes into the current store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import ntz_literal
from almacen.operators import integrity, reports
from almacen.plans import loading
from almacen.sources.current import CurrentTables


def _not_stored_yet(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """The delivered sales whose id is not stored.

    Rows with the same id are copies, so a copy can only stand among the stored
    sales of the delivery's own dates.  Files of other dates are not read.
    """
    span = delivered.agg(F.min("fecha_venta").alias("desde"), F.max("fecha_venta").alias("hasta"), F.count_if(F.col("fecha_venta").isNull()).alias("sin_fecha")).first()
    dates = F.lit(False)
    if span["desde"] is not None:
        dates = F.col("fecha_venta").between(ntz_literal(span["desde"]), ntz_literal(span["hasta"]))
    if span["sin_fecha"]:
        dates = dates | F.col("fecha_venta").isNull()
    return delivered.join(stored.filter(dates).select("id"), "id", "left_anti").select(*delivered.columns)


def take_delivery(current: CurrentTables, ventas: DataFrame, cambios: DataFrame, now: dt.datetime) -> CurrentTables:
    """Adds delivered sales, applies product changes and publishes both tables together.

    Sales already stored are skipped, so a delivery may overlap earlier ones or
    arrive again.  New ones are written beside the stored files, which stay as
    they are; those that break a rule go to the quarantine with its name.  Only
    the catalog, which is small, is written anew.  Raises PublishedMeanwhile if
    another writer was faster; nothing has changed then.
    """
    spark, root = current.spark, current.root
    catalog = current.new_folder("productos")
    integrity.apply_product_changes(current.productos, cambios, now).write.parquet(f"{root}/{catalog}")
    ids = spark.read.parquet(f"{root}/{catalog}").select("id")
    new = _not_stored_yet(ventas, current.ventas)
    sales = current.new_folder("ventas")
    accepted, _ = loading.load_ventas(spark, new, ids, root, snapshot=sales.partition("/")[2])
    added = [] if accepted.isEmpty() else [sales]
    return current.publish({"productos": [catalog], "ventas": current.folders["ventas"] + added})


def nightly_refresh(current: CurrentTables, ventas: DataFrame, cambios: DataFrame, now: dt.datetime) -> DataFrame:
    """Takes a delivery into the store and ranks its products by what the current tables say.

    The report views are published again over the new tables.
    """
    refreshed = take_delivery(current, ventas, cambios, now)
    loading.publish_views(refreshed.spark, refreshed.location("ventas"), refreshed.location("productos"))
    return reports.product_sales_ranking(refreshed.ventas, refreshed.productos)
