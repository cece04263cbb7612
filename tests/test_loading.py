"""Loaders: planted violations are quarantined with their rule, a strict load
fails, reruns do not double the tables, and declared comments are kept."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from almacen.plans import loading
from almacen.schemas import CLIENTES, PRODUCTOS, VENTAS

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def productos(spark):
    rows = [
        (1, "ok", "Gaming", D("1.00"), 1, None, T0, T0),
        (2, None, "Gaming", D("1.00"), 1, None, T0, T0),
        (3, "x" * 101, "Gaming", D("1.00"), 1, None, T0, T0),
        (4, "dup", "Gaming", D("1.00"), 1, None, T0, T0),
        (4, "dup again", "Gaming", D("1.00"), 1, None, T0, T0),
        (5, "long category", "c" * 51, D("1.00"), 1, None, T0, T0),
        (6, "reload of 1", "Gaming", D("1.00"), 1, None, T0, T0),
    ]
    return spark.createDataFrame(rows, PRODUCTOS.struct())


def test_products_quarantine_names_the_first_rule(spark, productos, tmp_path):
    ok, q = loading.load_productos(spark, productos, str(tmp_path))
    assert sorted(r.id for r in ok.collect()) == [1, 6]
    rules = sorted((r.id, r.regla) for r in q.collect())
    assert rules == [(2, "not_null"), (3, "length"), (4, "unique"), (4, "unique"), (5, "length")]


def test_strict_load_fails_and_writes_nothing(spark, productos, tmp_path):
    with pytest.raises(loading.RejectedRows):
        loading.load_productos(spark, productos, str(tmp_path), quarantine=False)
    assert not (tmp_path / "productos").exists()


def test_rerun_replaces_instead_of_appending(spark, productos, tmp_path):
    first, _ = loading.load_productos(spark, productos, str(tmp_path))
    second, _ = loading.load_productos(spark, productos, str(tmp_path))
    assert first.count() == second.count() == 2


def test_comments_are_kept(spark, productos, tmp_path):
    ok, _ = loading.load_productos(spark, productos, str(tmp_path))
    assert "CLP" in ok.schema["precio"].metadata.get("comment", "")


def test_sales_loader_drops_copies_and_checks_products(spark, tmp_path):
    ventas = spark.createDataFrame(
        [
            (1, 1, 1, D("1.00"), D("1.00"), T0, "a", "a@e"),
            (1, 1, 1, D("1.00"), D("1.00"), T0, "a", "a@e"),
            (2, None, 1, D("1.00"), D("1.00"), T0, "b", "b@e"),
            (3, 99, 1, D("1.00"), D("1.00"), T0, "c", "c@e"),
            (4, 1, None, D("1.00"), D("1.00"), T0, "d", "d@e"),
            (5, 1, 0, None, D("9.00"), None, "e", "e@e"),
        ],
        VENTAS.struct(),
    )
    ids = spark.createDataFrame([(1,)], "id long")
    ok, q = loading.load_ventas(spark, ventas, ids, str(tmp_path))
    assert sorted(r.id for r in ok.collect()) == [1, 2, 5]
    assert sorted((r.id, r.regla) for r in q.collect()) == [(3, "foreign_key"), (4, "not_null")]


def test_customer_loader_keeps_first_email_and_every_null(spark, tmp_path):
    clientes = spark.createDataFrame(
        [
            (1, "a", "x@e", None, None, T0, None),
            (2, "b", "x@e", None, None, T0, True),
            (3, "c", "X@e", None, None, T0, True),
            (4, "d", None, None, None, T0, True),
            (5, "e", None, None, None, T0, True),
            (6, None, "y@e", None, None, T0, True),
        ],
        CLIENTES.struct(),
    )
    ok, q = loading.load_clientes(spark, clientes, str(tmp_path / "a"))
    kept = {r.id: r for r in ok.collect()}
    assert sorted(kept) == [1, 3, 4, 5] and kept[1].activo is None
    assert sorted((r.id, r.regla) for r in q.collect()) == [(2, "email_repetida"), (6, "not_null")]
    again, _ = loading.load_clientes(spark, clientes, str(tmp_path / "b"), existing=ok)
    assert again.count() == ok.count()
    assert again.filter(F.col("email").isNull()).count() == 2


def test_backup_refuses_an_existing_stamp(spark, productos, tmp_path):
    from almacen.sources import sinks

    manifest = sinks.snapshot_export(spark, {"productos": productos}, str(tmp_path), "20240131_235959").collect()
    assert [(r.tabla, r.filas) for r in manifest] == [("productos", 7)]
    back = spark.read.parquet(str(tmp_path / "20240131_235959" / "productos"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, productos.collect()))
    with pytest.raises(FileExistsError):
        sinks.snapshot_export(spark, {"clientes": productos}, str(tmp_path), "20240131_235959")
