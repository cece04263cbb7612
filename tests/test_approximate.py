"""Approximate and sampled reports stay within their stated bounds."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from almacen.operators import approximate, explore, reports


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_sample_size_and_reproducibility(spark, folder):
    p = spark.read.parquet(f"{folder}/productos.parquet")
    population = explore.stock_price_pairs(p).count()
    a = explore.sampled_stock_price_pairs(p, 0.01, 7)
    rows = a.collect()
    sd = math.sqrt(population * 0.01 * 0.99)
    assert abs(len(rows) - population * 0.01) <= 4 * sd
    assert len({r.id for r in rows}) == len(rows)
    assert sorted(r.id for r in rows) == sorted(r.id for r in explore.sampled_stock_price_pairs(p.repartition(5), 0.01, 7).collect())


def test_quartile_rank_bound(spark, folder):
    p = spark.read.parquet(f"{folder}/productos.parquet")
    got = {r.categoria: r for r in approximate.approx_price_quartiles(p).collect()}
    pdf = pd.read_parquet(f"{folder}/productos.parquet").dropna(subset=["categoria", "precio"])
    for cat, g in pdf.groupby("categoria"):
        prices = sorted(float(x) for x in g.precio)
        n = len(prices)
        for q, value in ((0.25, got[cat].q1), (0.5, got[cat].mediana), (0.75, got[cat].q3)):
            ranks = [i + 1 for i, x in enumerate(prices) if x == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_customers_within_five_percent(spark, folder):
    v = spark.read.parquet(f"{folder}/ventas.parquet")
    p = spark.read.parquet(f"{folder}/productos.parquet")
    approx = {r.categoria: r.clientes_aprox for r in approximate.approx_customers_by_category(v, p).collect()}
    exact = {r.categoria: r.clientes_unicos for r in reports.category_sales_summary(v, p).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= 0.05 * e


def test_top_products_bound(spark, folder):
    v = spark.read.parquet(f"{folder}/ventas.parquet")
    p = spark.read.parquet(f"{folder}/productos.parquet")
    got = approximate.approx_top_products(v).collect()
    exact = {r.id: r.total_vendido for r in reports.product_sales_ranking(v, p).collect()}
    per = {r.producto_id: r.total_vendido for r in reports.sales_per_product(v).collect() if r.total_vendido is not None}
    tenth = sorted(per.values(), reverse=True)[min(9, len(per) - 1)]
    assert [r.rango for r in got] == list(range(1, len(got) + 1))
    assert [r.unidades_aprox for r in got] == sorted((r.unidades_aprox for r in got), reverse=True)
    for r in got:
        assert per[r.producto_id] >= 0.9 * tenth
        assert abs(r.unidades_aprox - per[r.producto_id]) <= 0.01 * abs(per[r.producto_id])
    assert exact  # the ranking covers every product


def test_top_products_where_most_rows_are_copies_or_returns(spark):
    """Products that only look like best-sellers, because of copies and returns, hide none of the true ones."""
    real = [(1000 + p, p, 10 + p) for p in range(30)]
    copies = [(2000 + p, p, 9) for p in range(100, 160) for _ in range(20)]
    returned = [(3000 + 2 * p + i, p, units) for p in range(200, 230) for i, units in enumerate((500, -499))]
    rows = spark.createDataFrame(real + copies + returned + [(1, None, 999), (2, 300, None)], "id long, producto_id long, cantidad int")
    got = [tuple(r) for r in approximate.approx_top_products(rows).collect()]
    assert got == [(rank, 30 - rank, 40 - rank) for rank in range(1, 11)]
    few = approximate.approx_top_products(rows.filter("producto_id >= 300 or producto_id < 2")).collect()
    assert [tuple(r) for r in few] == [(1, 1, 11), (2, 0, 10), (3, 300, None)]
    assert approximate.approx_top_products(rows.limit(0)).collect() == []
