"""Runnable report jobs over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables and
returns the lazy result; the caller decides whether to show, write or count it.
Parameters default to the values the reports are usually run with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.operators import explore, reports
from almacen.sources.tables import Store, read_table


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The product table read with its declared schema."""
    return read_table(spark, folder, "productos")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_catalog(Store(spark, folder).productos)


def category_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_product_stats(Store(spark, folder).productos)


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.sales_detail(s.ventas, s.productos)


def category_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.category_sales_summary(s.ventas, s.productos)


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.product_sales_ranking(s.ventas, s.productos)


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    s = Store(spark, folder)
    return reports.top_products(s.ventas, s.productos, k)


def top_products_brief(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    s = Store(spark, folder)
    return reports.top_products_brief(s.ventas, s.productos, k)


def monthly_sales(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return reports.monthly_sales(Store(spark, folder).ventas, as_of)


def dashboard(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    s = Store(spark, folder)
    return reports.dashboard(s.ventas, s.productos, as_of)


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.sales_totals(s.ventas, s.productos)


def sales_for_customer(spark: SparkSession, folder: str, email: str | None = None) -> DataFrame:
    """Sales of one copied email; by default the most frequent one.

    The default email is found by an aggregate and joined back as a one-row
    frame, so no value passes through the Spark driver.
    """
    ventas = Store(spark, folder).ventas
    if email is not None:
        return reports.sales_for_customer(ventas, email)
    top = reports.most_frequent_email(ventas)
    return reports.distinct_sales(ventas.join(F.broadcast(top), "cliente_email", "left_semi"))


def sales_for_product(spark: SparkSession, folder: str, producto_id: int = 1) -> DataFrame:
    return reports.sales_for_product(Store(spark, folder).ventas, producto_id)


def sales_in_period(
    spark: SparkSession,
    folder: str,
    desde: dt.datetime = dt.datetime(2024, 3, 1),
    hasta: dt.datetime = dt.datetime(2024, 4, 1),
) -> DataFrame:
    return reports.sales_in_period(Store(spark, folder).ventas, desde, hasta)


def products_in_category(spark: SparkSession, folder: str, categoria: str = "Gaming") -> DataFrame:
    return reports.products_in_category(Store(spark, folder).productos, categoria)


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_purchase_summary(Store(spark, folder).ventas)


def sale_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.sale_total_mismatch(s.ventas, s.productos)


def reloaded_sale_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reloaded_sale_duplicates(Store(spark, folder).ventas)


def reloaded_product_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reloaded_product_duplicates(Store(spark, folder).productos)


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.monthly_category_revenue(s.ventas, s.productos)


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.category_coverage(s.categorias, s.productos)


def category_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.category_reconciliation(s.productos, s.categorias)


def customer_email_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return reports.customer_email_reconciliation(s.ventas, s.clientes)


# ---------------------------------------------------------------- exploration


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return explore.table_preview(Store(spark, folder).productos)


def price_stats_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.price_stats_by_category(Store(spark, folder).productos)


def price_boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return explore.price_boxplot_stats(Store(spark, folder).productos)


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return explore.price_histogram(Store(spark, folder).productos)


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.stock_by_category(Store(spark, folder).productos)


def stock_price_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return explore.stock_price_pairs(Store(spark, folder).productos)


def sampled_stock_price_pairs(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    return explore.sampled_stock_price_pairs(Store(spark, folder).productos, 0.01, seed)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return explore.sales_by_category(s.ventas, s.productos)
