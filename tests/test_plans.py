"""Physical plans: filters reach the scan, only needed columns are read,
top-k is not a full sort, and the reports run without Python UDFs."""

import datetime as dt
import os
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almacen.operators import explore, reports
from almacen.sources import sinks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return (
        spark.read.parquet(os.path.join(folder, "ventas.parquet")),
        spark.read.parquet(os.path.join(folder, "productos.parquet")),
    )


def test_date_filter_reaches_the_scan(tables):
    import datetime as dt

    v, _ = tables
    p = plan(reports.monthly_sales(v, dt.date(2024, 12, 31)))
    assert "GreaterThanOrEqual(fecha_venta," in p


def test_product_lookup_filter_reaches_the_scan(tables):
    v, _ = tables
    assert "EqualTo(producto_id,1)" in plan(reports.sales_for_product(v, 1))


def test_summary_reads_only_needed_columns_and_pre_aggregates(tables):
    v, p = tables
    text = plan(reports.category_sales_summary(v, p))
    assert "cliente_nombre" not in text and "fecha_venta" not in text
    # No shuffle ships raw rows by a business key: every exchange follows a partial aggregate.
    assert "REPARTITION_BY_COL" not in text


def test_top_products_is_a_top_k(tables):
    v, p = tables
    assert "TakeOrderedAndProject" in plan(reports.top_products(v, p))


@pytest.mark.parametrize(
    "build",
    [
        lambda v, p: reports.category_sales_summary(v, p),
        lambda v, p: reports.product_sales_ranking(v, p),
        lambda v, p: reports.dashboard(v, p),
        lambda v, p: explore.price_boxplot_stats(p),
        lambda v, p: explore.price_histogram(p),
        lambda v, p: explore.sales_by_category(v, p),
    ],
)
def test_reports_stay_in_the_jvm(tables, build):
    v, p = tables
    text = plan(build(v, p))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_month_lookup_reads_only_that_month(spark, tables, tmp_path):
    v, p = tables
    written = sinks.clustered_write(spark, reports.distinct_sales(v), p, str(tmp_path / "layout"))
    assert written.count() == v.select("id").distinct().count()
    month = spark.read.parquet(str(tmp_path / "layout" / "ventas")).filter(F.col("mes") == F.lit(dt.date(2024, 3, 1)))
    scan = month._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*\(mes#\d+ = 2024-03-01\)", scan)
    rows = month.select("fecha_venta").collect()
    assert rows and all(r.fecha_venta.strftime("%Y-%m") == "2024-03" for r in rows)


def test_customer_lookups_pass_over_files_without_the_email(spark, tables, tmp_path):
    # Made-up addresses, too many for a dictionary: those are kept without a filter, as they serve as one.
    email = "format_string('customer-%07d@mail.example', id * 2)"
    sales = spark.range(0, 150_000, 1, 1).selectExpr("id", "1L producto_id", "timestamp_ntz'2024-03-05' fecha_venta", f"{email} cliente_email")
    sinks.clustered_write(spark, sales, tables[1].limit(5), str(tmp_path / "layout"), buckets=1)

    def passed_over(address):
        probe = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{tmp_path}/layout/ventas/*/*.parquet', 'cliente_email', '{address}')"
        return {row[0] for row in duckdb.sql(probe).fetchall()}

    assert passed_over("customer-0100001@mail.example") == {True}
    assert False in passed_over("customer-0100000@mail.example")
