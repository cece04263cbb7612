"""Properties that hold whatever the data: reports agree with each other,
counts add up, reloads are idempotent, and partitioning changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from almacen.operators import explore, integrity, reports
from compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    return (
        spark.read.parquet(os.path.join(folder, "ventas.parquet")),
        spark.read.parquet(os.path.join(folder, "productos.parquet")),
        spark.read.parquet(os.path.join(folder, "clientes.parquet")),
    )


def test_category_and_product_revenue_agree(tables):
    v, p, _ = tables
    by_cat = reports.category_sales_summary(v, p).agg(F.sum("ingresos_totales")).collect()[0][0]
    by_prod = reports.product_sales_ranking(v, p).agg(F.sum("ingresos_generados")).collect()[0][0]
    assert by_cat == by_prod


def test_histogram_counts_every_price(tables):
    _, p, _ = tables
    total = explore.price_histogram(p).agg(F.sum("frecuencia")).collect()[0][0]
    assert total == p.filter(F.col("precio").isNotNull()).count()


def test_insert_ignore_is_idempotent_on_keyed_rows(tables):
    _, _, c = tables
    cutoff = F.lit("2024-01-01").cast("timestamp_ntz")
    target, batch = c.filter(F.col("fecha_registro") < cutoff), c.filter(F.col("fecha_registro") >= cutoff)
    once = integrity.insert_ignore(target, batch, "email", "id")
    twice = integrity.insert_ignore(once, batch, "email", "id")
    assert twice.filter(F.col("email").isNotNull()).count() == once.filter(F.col("email").isNotNull()).count()


def test_results_do_not_depend_on_partitioning(tables):
    v, p, _ = tables
    a = reports.category_sales_summary(v.repartition(1), p.repartition(1)).collect()
    b = reports.category_sales_summary(v.repartition(17), p.repartition(5)).collect()
    assert_same_rows(a, b, ordered=True)
    c = explore.price_boxplot_stats(p.repartition(1)).collect()
    d = explore.price_boxplot_stats(p.repartition(9)).collect()
    assert_same_rows(c, d)
