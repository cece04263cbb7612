"""Forecasts: what must hold exactly, and how close they come on months and categories held back."""

import datetime as dt
import math
import os
from decimal import Decimal as D

import pytest

from almacen.operators import categorization, demand
from almacen.plans import forecasts
from almacen.schemas import CATEGORIAS, PRODUCTOS, VECTORES_PRODUCTOS, VENTAS

MONTH = dt.date(2024, 12, 1)


def product(i, stock=0, category="a", created=dt.datetime(2024, 1, 1), name="p"):
    return (i, name, category, D("1.00"), stock, None, created, None)


def sale(i, p, units, when):
    return (i, p, units, D("1.00"), None, when, None, None)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_month(spark, data_root, size):
    folder = os.path.join(data_root, size)
    plan = {r.id: r for r in forecasts.restock_plan(spark, folder, MONTH).collect()}
    v = spark.read.parquet(os.path.join(folder, "ventas.parquet")).toPandas().drop_duplicates("id")
    v = v[v.producto_id.isin(list(plan))]

    def units(month):
        rows = v[(v.fecha_venta.dt.year == 2024) & (v.fecha_venta.dt.month == month)]
        return rows.groupby("producto_id").cantidad.sum().to_dict()

    actual, last = units(12), units(11)
    error = sum(abs(r.unidades_previstas - actual.get(i, 0)) for i, r in plan.items())
    assert error <= 0.9 * sum(abs(last.get(i, 0) - actual.get(i, 0)) for i in plan)
    assert abs(sum(r.unidades_previstas for r in plan.values()) / sum(actual.values()) - 1) < 0.2
    for r in plan.values():
        assert r.unidades_previstas >= 0
        assert r.pedido == (None if r.stock is None else max(0, math.ceil(r.unidades_previstas - r.stock)))


def test_later_sales_and_copies_change_nothing(spark):
    productos = spark.createDataFrame([product(1, 3), product(2, None), product(3, -4), product(4)], PRODUCTOS.struct())
    sales = [sale(i, 1, 5, dt.datetime(2024, i, 15)) for i in range(1, 12)] + [sale(20, 4, -3, dt.datetime(2024, 5, 1)), sale(21, 3, None, dt.datetime(2024, 5, 1))]
    noise = [sales[0], sale(30, 1, 900, dt.datetime(2024, 12, 1)), sale(31, 1, 900, None), sale(32, None, 900, dt.datetime(2024, 2, 1)), sale(33, 99, 900, dt.datetime(2024, 2, 1))]
    plan = demand.restock_plan(spark.createDataFrame(sales, VENTAS.struct()), productos, MONTH)
    got = {r.id: r for r in plan.collect()}
    assert 4.5 < got[1].unidades_previstas < 5 and got[1].pedido == 2
    assert got[2].pedido is None and got[2].unidades_previstas > 0
    assert got[3].pedido == 5 and got[4].unidades_previstas == 0
    assert demand.restock_plan(spark.createDataFrame(sales + noise, VENTAS.struct()), productos, MONTH).exceptAll(plan).isEmpty()


def test_products_never_sold_are_kept(spark):
    productos = spark.createDataFrame([product(1, 2), product(2, -2, None)], PRODUCTOS.struct())
    plan = demand.restock_plan(spark.createDataFrame([], VENTAS.struct()), productos, MONTH)
    assert sorted(map(tuple, plan.collect())) == [(1, 2, 0.0, 0), (2, -2, 0.0, 2)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_held_out_categories_are_found(spark, data_root, size):
    folder = os.path.join(data_root, size)
    found = {r.id: r.categoria_predicha for r in forecasts.missing_category_prediction(spark, folder).collect()}
    names = {r.nombre for r in spark.read.parquet(os.path.join(folder, "categorias.parquet")).collect()}
    rows = spark.read.parquet(os.path.join(folder, "productos.parquet")).select("id", "categoria").collect()
    assert set(found) == {r.id for r in rows if r.categoria not in names or r.id % 5 == 0} and set(found.values()) <= names
    filed = [r.categoria == found[r.id] for r in rows if r.id in found and r.categoria in names]
    assert sum(filed) >= 0.9 * len(filed)


def test_categories_from_words_or_vectors_alone(spark):
    categorias = spark.createDataFrame([(1, "Sillas", None, True), (2, "Mesas", None, True), (3, "Vacía", None, True)], CATEGORIAS.struct())
    filed = [product(10 * i + j, category=c, name=f"{w} MX-{i}") for i in range(9) for j, c, w in ((1, "Sillas", "silla"), (2, "Mesas", "mesa"), (3, "Sillas", "banco"))]
    asked = [product(500, category=None, name="MESA 12"), product(501, category="mesas", name=None), product(502, category="", name="silla"), product(503, category=None, name=None)]
    vectors = [(p[0], [1.0 + p[0] % 3 / 9, 0.5] if p[2] == "Mesas" else [-1.0 - p[0] % 5 / 9, 0.5]) for p in filed]
    vectors += [(501, [1.0, 0.5]), (500, None), (502, [0.0, 0.0]), (503, [float("nan"), 1.0])]
    productos = spark.createDataFrame(filed + asked, PRODUCTOS.struct())
    vectores = spark.createDataFrame(vectors, VECTORES_PRODUCTOS.struct())
    got = {r.id: r.categoria_predicha for r in categorization.missing_category_prediction(productos, categorias, vectores).collect() if r.id >= 500}
    assert got == {500: "Mesas", 501: "Mesas", 502: "Sillas", 503: "Sillas"}
    nothing = spark.createDataFrame(asked, PRODUCTOS.struct())
    unlearned = categorization.missing_category_prediction(nothing, categorias, vectores).collect()
    assert len(unlearned) == 4 and all(r.categoria_predicha for r in unlearned)
