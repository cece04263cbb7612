"""Runnable streaming jobs: each consumes a stored table as a file stream
from the start, in a fresh run folder under the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.plans import loading
from almacen.sources.tables import Store, table_path
from almacen.sources.workspace import new_run_folder
from almacen.streaming import jobs


def monthly_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.monthly_sales_stream(spark, table_path(folder, "ventas"), new_run_folder(spark, "stream-meses"))


def category_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.category_sales_stream(
        spark, table_path(folder, "ventas"), Store(spark, folder).productos, new_run_folder(spark, "stream-categorias")
    )


def ventas_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "stream-ventas")
    productos, _ = loading.load_productos(spark, Store(spark, folder).productos, f"{run}/productos")
    return jobs.ventas_stream_ingest(spark, table_path(folder, "ventas"), productos.select("id"), run)


def solicitudes_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.solicitudes_stream_scoring(
        spark, table_path(folder, "solicitudes_precio"), new_run_folder(spark, "stream-solicitudes")
    )
