"""Exports: JSON lines keep NULL fields and carry a manifest; bundles and the
notebook datasets hold exactly the rows of their reports."""

import datetime as dt
import glob
import json
import os

import pytest

from almacen.operators import explore, reports
from almacen.plans import exports
from almacen.sources import sinks
from compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return spark.read.parquet(f"{folder}/ventas.parquet"), spark.read.parquet(f"{folder}/productos.parquet")


def test_json_lines_keep_nulls_and_manifest(spark, tables, tmp_path):
    v, p = tables
    report = reports.category_sales_summary(v, p)
    back = sinks.json_export(spark, report, str(tmp_path / "out"), dt.datetime(2025, 1, 2, 3, 4, 5))
    assert_same_rows(back.collect(), report.collect())
    lines = [json.loads(x) for f in glob.glob(str(tmp_path / "out" / "filas" / "*.json")) for x in open(f, encoding="utf-8")]
    assert all(set(x) == set(report.columns) for x in lines)
    assert any(x["categoria"] is None for x in lines)
    manifest = [json.loads(x) for f in glob.glob(str(tmp_path / "out" / "manifiesto" / "*.json")) for x in open(f, encoding="utf-8")]
    assert manifest == [{"generado": "2025-01-02T03:04:05.000000", "filas": len(lines)}]


def test_report_bundle_rows(spark, tables, tmp_path):
    v, p = tables
    m = {r.documento: r.filas for r in exports.report_bundle(spark, v, p, str(tmp_path / "b"), dt.date(2024, 12, 31)).collect()}
    assert m == {
        "productos": p.count(),
        "productos_stats": reports.category_product_stats(p).count(),
        "ventas_resumen": reports.category_sales_summary(v, p).count(),
        "productos_top": 10,
        "analytics_dashboard": 1,
    }


def test_notebook_datasets(spark, tables, tmp_path):
    v, p = tables
    m = {r.documento: r.filas for r in exports.notebook(spark, v, p, str(tmp_path / "n")).collect()}
    assert m["precio_histograma"] == 15 and m["vista_previa"] == 5 and m["ventas_totales"] == 1
    assert m["stock_precio"] == explore.stock_price_pairs(p).count()
    saved = spark.read.parquet(str(tmp_path / "n" / "precio_boxplot"))
    assert_same_rows(saved.collect(), explore.price_boxplot_stats(p).collect())
