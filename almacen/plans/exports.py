"""Runnable export, lookup-layout, backup and SQL jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.columns import ntz_literal
from almacen.operators import approximate, explore, reports
from almacen.schemas import STORE_TABLES
from almacen.sources import sinks
from almacen.sources.tables import Store
from almacen.sources.workspace import new_run_folder

PRODUCTS_UNDER_PRICE_SQL = (
    "SELECT id, nombre, precio FROM {productos} WHERE categoria = :categoria AND precio <= :precio_max"
)


def products_under_price(spark: SparkSession, productos: DataFrame, categoria: str, precio_max) -> DataFrame:
    """Products of one category priced at most `precio_max`, with both bound as SQL parameters.

    The values travel as named parameters, never spliced into the SQL text,
    so a value holding quotes or SQL is compared literally.
    """
    return spark.sql(
        PRODUCTS_UNDER_PRICE_SQL,
        args={"categoria": categoria, "precio_max": precio_max},
        productos=productos,
    )


def parameterized_sql(spark: SparkSession, folder: str, categoria: str = "Accesorios", precio_max: str = "50.00") -> DataFrame:
    import decimal

    return products_under_price(spark, Store(spark, folder).productos, categoria, decimal.Decimal(precio_max))


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    report = reports.category_sales_summary(s.ventas, s.productos)
    return sinks.json_export(spark, report, new_run_folder(spark, "json"))


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return sinks.clustered_write(spark, reports.distinct_sales(reports.dealt_by_id(s.ventas)), s.productos, new_run_folder(spark, "layout"))


def snapshot_export(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    s = Store(spark, folder)
    tables = {name: s[name] for name in STORE_TABLES}
    return sinks.snapshot_export(spark, tables, new_run_folder(spark, "respaldo"), stamp)


def _manifest(spark: SparkSession, written: dict[str, str], generado: dt.datetime, reader) -> DataFrame:
    out = None
    for name, path in written.items():
        row = reader(path).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("documento"),
            "filas",
            ntz_literal(generado).alias("generado"),
            F.lit(path).alias("ruta"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def report_bundle(spark: SparkSession, ventas: DataFrame, productos: DataFrame, out: str, as_of: dt.date | None = None) -> DataFrame:
    """Every report document of the service as JSON files, each with its generation time."""
    docs = {
        "productos": reports.product_catalog(productos),
        "productos_stats": reports.category_product_stats(productos),
        "ventas_resumen": reports.category_sales_summary(ventas, productos),
        "productos_top": reports.top_products(ventas, productos, 10),
        "analytics_dashboard": reports.dashboard(ventas, productos, as_of),
    }
    written = {}
    generado = dt.datetime.now()
    for name, df in docs.items():
        path = f"{out}/{name}"
        sinks.json_export(spark, df, path, generado)
        written[name] = f"{path}/filas"
    return _manifest(spark, written, generado, lambda p: spark.read.json(p))


def report_bundle_export(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return report_bundle(spark, s.ventas, s.productos, new_run_folder(spark, "documentos"), dt.date(2024, 12, 31))


def notebook(spark: SparkSession, ventas: DataFrame, productos: DataFrame, out: str) -> DataFrame:
    """The exploratory notebook as datasets: every table and chart's data, written as Parquet."""
    datasets = {
        "vista_previa": explore.table_preview(productos),
        "precio_stats": explore.price_stats_by_category(productos),
        "precio_boxplot": explore.price_boxplot_stats(productos),
        "precio_histograma": explore.price_histogram(productos),
        "stock_por_categoria": explore.stock_by_category(productos),
        "stock_precio": explore.stock_price_pairs(productos),
        "ventas_totales": reports.sales_totals(ventas, productos),
        "ventas_categoria": explore.sales_by_category(ventas, productos),
    }
    written = {}
    for name, df in datasets.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        written[name] = f"{out}/{name}"
    return _manifest(spark, written, dt.datetime.now(), lambda p: spark.read.parquet(p)).drop("generado")


def notebook_exploration(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return notebook(spark, s.ventas, s.productos, new_run_folder(spark, "cuaderno"))


def approx_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return approximate.approx_customers_by_category(s.ventas, s.productos)


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_price_quartiles(Store(spark, folder).productos)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_products(Store(spark, folder).ventas)
