"""Publishing tables together: a reload replaces, a late writer is refused, a
delivery taken in pieces or twice ends as if everything had been loaded at once."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from almacen.plans import integrity, loading, refresh
from almacen.schemas import CAMBIOS_PRODUCTOS, PRODUCTOS, VENTAS
from almacen.sources.current import CurrentTables, PublishedMeanwhile
from almacen.sources.tables import Store

NOW = dt.datetime(2025, 1, 1)


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def tables(spark):
    """Invented products, changes and sales; some sales are undated, repeated or break a rule."""
    products = [(i, f"p{i}", "Gaming", D("10.00"), i, None, day(0), None) for i in range(1, 6)] + [(6, None, None, None, 1, None, day(0), None)]
    changes = [(1, 1, D("12.50"), None, None, day(9)), (2, 1, None, 7, None, day(8)), (3, 99, D("1.00"), None, None, day(9))]
    sales = [(i, i % 8 or None, None if i % 11 == 0 else i % 4, D("10.00"), D("5.25"), None if i % 13 == 0 else day(i % 40), "n", "e@x") for i in range(1, 200)]
    sales += sales[:30]
    return (
        spark.createDataFrame(products, PRODUCTOS.struct()),
        spark.createDataFrame(changes, CAMBIOS_PRODUCTOS.struct()),
        spark.createDataFrame(sales, VENTAS.struct()),
    )


def load(spark, root, products, sales):
    ok, _ = loading.load_productos(spark, products, root, snapshot="a")
    loading.load_ventas(spark, sales, ok.select("id"), root, snapshot="a")
    return CurrentTables(spark, root).publish({"productos": ["productos/a"], "ventas": ["ventas/a"]})


def test_deliveries_end_as_one_load(spark, tables, tmp_path):
    products, changes, sales = tables
    date = F.col("fecha_venta")
    current = load(spark, str(tmp_path / "parts"), products, sales.filter((date < day(20)) | date.isNull()))
    report = refresh.nightly_refresh(current, sales.filter(date >= day(10)), changes, NOW)
    whole = load(spark, str(tmp_path / "whole"), products, sales)
    whole = refresh.take_delivery(whole, sales.limit(0), changes, NOW)
    now = current.latest()
    assert now.version == 2
    assert rows(now.ventas) == rows(whole.ventas) and rows(now.productos) == rows(whole.productos)
    assert {r["id"]: (r["precio"], r["stock"], r["fecha_actualizacion"]) for r in now.productos.collect()}[1] == (D("12.50"), 7, NOW)
    again = refresh.nightly_refresh(now, sales.filter(date.isNull() | (date >= day(5))), changes, NOW)
    assert rows(again) == rows(report)
    assert rows(now.latest().ventas) == rows(whole.ventas)
    assert now.latest().folders["ventas"] == now.folders["ventas"]  # nothing new, so no folder more
    assert rows(spark.table("productos_top_ventas")) == rows(report)


def test_rejected_sales_are_kept_with_their_rule(spark, tables, tmp_path):
    products, changes, sales = tables
    current = load(spark, str(tmp_path), products, sales.limit(0))
    refresh.take_delivery(current, sales, changes, NOW)
    found = spark.read.parquet(*map(str, (tmp_path / "cuarentena" / "ventas").glob("carga-*")))
    expected = {r["id"]: "not_null" if r["cantidad"] is None else "foreign_key" for r in sales.filter("cantidad is null or producto_id > 5").collect()}
    assert {r["id"]: r["regla"] for r in found.collect()} == expected and found.count() == len(expected)


def test_the_second_of_two_writers_is_refused(spark, tables, tmp_path):
    products, changes, sales = tables
    current = load(spark, str(tmp_path), products, sales.limit(10))
    other = CurrentTables(spark, str(tmp_path))
    refresh.take_delivery(current, sales, changes, NOW)
    before = rows(current.latest().ventas)
    with pytest.raises(PublishedMeanwhile):
        refresh.take_delivery(other, sales.limit(50), changes, NOW)
    assert current.latest().version == 2 and rows(current.latest().ventas) == before
    assert other.ventas.count() == current.ventas.count()  # both still read the version they began with
    refresh.take_delivery(other.latest(), sales.limit(50), changes, NOW)


def test_a_version_being_written_is_neither_read_nor_overwritten(spark, tables, tmp_path):
    current = load(spark, str(tmp_path), tables[0], tables[2])
    (tmp_path / "versiones" / "0000000002.json").write_text('{"version"')
    assert current.latest().version == 1
    with pytest.raises(PublishedMeanwhile):
        current.publish({})


def test_loading_the_store_again_replaces_its_tables(spark, sf0001, tmp_path):
    raw, root = Store(spark, sf0001), str(tmp_path)
    counts = rows(loading.initialize_store(spark, raw, root))
    first = CurrentTables(spark, root)
    assert rows(loading.initialize_store(spark, raw, root)) == counts
    second = first.latest()
    assert (first.version, second.version) == (1, 2)
    for name in ("categorias", "productos", "clientes", "ventas", "nodos", "aristas"):
        a, b = (t[name].drop("fecha_registro") for t in (first, second))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_changes_apply_to_the_current_catalog(spark, sf0001, tmp_path):
    root = str(tmp_path)
    once = integrity.apply_product_changes(spark, sf0001, NOW, root)
    twice = integrity.apply_product_changes(spark, sf0001, NOW, root)
    assert CurrentTables(spark, root).version == 2
    assert once.exceptAll(twice).isEmpty() and once.count() == twice.count()
