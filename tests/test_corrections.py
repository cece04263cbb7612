"""Corrections: what they change, what they leave, and that a second run changes nothing."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from almacen.operators import corrections
from almacen.plans import corrections as jobs
from almacen.schemas import CATEGORIAS, PRODUCTOS, VENTAS
from almacen.sources.current import CurrentTables

T0, NOW = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)


def product(i, name, category, updated=None):
    return (i, name, category, D("10.00"), None, None, T0, updated)


def sale(i, p, email="a@x"):
    return (i, p, 1, D("10.00"), None, T0, None, email)


def test_sales_follow_the_product_that_stays(spark):
    productos = spark.createDataFrame([product(1, "a", None), product(5, "a", None), product(9, "a", None), product(2, "b", "x"), product(3, "b", "X")], PRODUCTOS.struct())
    sales = [sale(10, 5), sale(10, 5), sale(11, 1), sale(12, 9, "b@x"), sale(13, None), sale(14, None), sale(15, 77), sale(16, 2), sale(17, 3)]
    cleaned = corrections.without_reloads(productos, spark.createDataFrame(sales, VENTAS.struct()))
    assert sorted(r.id for r in cleaned.productos.collect()) == [1, 2, 3]
    assert sorted((r.id, r.producto_id or 0) for r in cleaned.ventas.collect()) == [(10, 1), (12, 1), (13, 0), (15, 77), (16, 2), (17, 3)]
    assert sorted(map(tuple, cleaned.removidos.collect())) == [("productos", 5, 1), ("productos", 9, 1), ("ventas", 11, 10), ("ventas", 14, 13)]


def test_cleaning_again_removes_nothing(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "odd"), str(tmp_path)
    once = jobs.reload_cleanup(spark, folder, root)
    twice = jobs.reload_cleanup(spark, folder, root)
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()
    first, second = sorted((tmp_path / "removidos").iterdir(), key=os.path.getmtime)
    assert spark.read.parquet(str(first)).count() > 0 and spark.read.parquet(str(second)).count() == 0


def test_whole_sales_are_shuffled_once(spark):
    productos = spark.createDataFrame([product(1, "a", None), product(5, "a", None)], PRODUCTOS.struct())
    cleaned = corrections.without_reloads(productos, spark.createDataFrame([sale(10, 5), sale(11, 1)], VENTAS.struct()))
    assert cleaned.ventas._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.fixture()
def categorias(spark):
    return spark.createDataFrame([(3, "Electrónica", None, False), (1, "ELECTRONICA", None, True), (2, "Hogar y jardín", None, True)], CATEGORIAS.struct())


def test_categories_as_registered(spark, categorias):
    texts = ["Electrónica", "electrónica ", "ELECTRONICA", " hogar y JARDIN ", "hogar  y jardin", None, "", "otra"]
    productos = spark.createDataFrame([product(i, "p", text, T0) for i, text in enumerate(texts)], PRODUCTOS.struct())
    found = corrections.standardize_categories(productos, categorias, NOW)
    got = {r.id: (r.categoria_id, r.categoria, r.fecha_actualizacion) for r in found.collect()}
    assert got == {
        0: (3, "Electrónica", T0),
        1: (1, "ELECTRONICA", NOW),
        2: (1, "ELECTRONICA", T0),
        3: (2, "Hogar y jardín", NOW),
        4: (None, "hogar  y jardin", T0),
        5: (None, None, T0),
        6: (None, "", T0),
        7: (None, "otra", T0),
    }
    again = corrections.standardize_categories(found.drop("categoria_id"), categorias, dt.datetime(2026, 1, 1))
    assert again.exceptAll(found).isEmpty()


def test_the_corrected_catalog_becomes_current(spark, data_root, tmp_path):
    found = jobs.standardize_categories(spark, os.path.join(data_root, "odd"), NOW, str(tmp_path))
    current = CurrentTables(spark, str(tmp_path)).productos
    assert found.select("id", "categoria").exceptAll(current.select("id", "categoria")).isEmpty()
    assert current.filter(current.fecha_actualizacion == NOW).count() > 0
