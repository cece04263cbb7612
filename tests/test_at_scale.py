"""Results that hold for many rows, unusual keys and tables that change."""

import datetime as dt
import os
from decimal import Decimal as D

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from almacen.operators import integrity, reports, roads, similarity
from almacen.plans import loading
from almacen.schemas import ARISTAS, CATEGORIAS, NODOS, PRODUCTOS, VENTAS
from almacen.sources import sinks

T0 = dt.datetime(2024, 1, 10)


def test_serial_ids_of_a_million_rows_have_no_gap(spark):
    rows = spark.range(1_000_000).select((F.xxhash64("id") % 1000).alias("k"), "id", F.rand(3).alias("other")).repartition(9)
    got = integrity.assign_serial_ids(rows, [F.asc("k"), F.asc("id")], 10).agg(F.min("nuevo_id"), F.max("nuevo_id"), F.count_distinct("nuevo_id")).first()
    assert tuple(got) == (11, 1_000_010, 1_000_000)


def test_similar_products_of_every_vector_length(spark):
    r = np.random.default_rng(4)
    rows = [(2 * n + i, (r.normal(size=n) + 5).tolist()) for n in range(2, 72) for i in range(2)]
    table = spark.createDataFrame(rows, "producto_id long, embedding array<double>")
    got = similarity.similar_products(table).toPandas()
    assert set(got["producto_id"]) == {i for i, _ in rows}
    assert similarity.similar_products(table.limit(0)).count() == 0


def test_views_show_appended_sales(spark, tmp_path):
    sale = (1, 1, 2, D("3.00"), D("6.00"), T0, "a", "a@e")
    paths = {"ventas": str(tmp_path / "ventas"), "productos": str(tmp_path / "productos")}
    spark.createDataFrame([sale], VENTAS.struct()).write.parquet(paths["ventas"])
    spark.createDataFrame([(1, "p", "A", D("3.00"), 1, None, T0, T0)], PRODUCTOS.struct()).write.parquet(paths["productos"])
    loading.publish_views(spark, **paths)
    sinks.append_rows(spark, spark.createDataFrame([(2, *sale[1:])], VENTAS.struct()), paths["ventas"])
    assert spark.table("vista_ventas_detalle").count() == 2
    assert spark.table("productos_top_ventas").first()["total_vendido"] == 4


def test_views_agree_with_the_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    v, p = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("ventas", "productos"))
    loading.publish_views(spark, f"{folder}/ventas.parquet", f"{folder}/productos.parquet")
    for name, report in (("vista_ventas_detalle", reports.sales_detail), ("resumen_por_categoria", reports.category_sales_summary), ("productos_top_ventas", reports.product_sales_ranking)):
        expected = report(v, p)
        view = spark.table(name).select(expected.columns)
        assert sorted(map(str, view.collect())) == sorted(map(str, expected.collect()))


def test_ranking_counts_each_sale_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    v, p = (pd.read_parquet(f"{folder}/{name}.parquet") for name in ("ventas", "productos"))
    units = v.drop_duplicates("id").groupby("producto_id")["cantidad"].sum()
    p["units"] = p["id"].map(units).fillna(0).astype(int)
    expected = p.sort_values(["units", "id"], ascending=[False, True])
    got = reports.product_sales_ranking(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("ventas", "productos"))).toPandas()
    assert list(got["id"]) == list(expected["id"]) and list(got["total_vendido"]) == list(expected["units"])


def test_empty_category_is_not_null_in_the_lookup_layout(spark, tmp_path):
    products = spark.createDataFrame([(i, "p", c, None, 1, None, T0, T0) for i, c in enumerate(["", None, "A"])], PRODUCTOS.struct())
    sinks.clustered_write(spark, spark.createDataFrame([], VENTAS.struct()), products, str(tmp_path))
    assert {r["id"]: r["categoria"] for r in spark.read.parquet(f"{tmp_path}/productos").collect()} == {0: "", 1: None, 2: "A"}


def test_any_white_space_around_an_email_is_ignored(spark):
    emails = [" A@e\t", " a@e", "b@e\n"]
    sales = spark.createDataFrame([(i, 1, 1, None, None, T0, None, e) for i, e in enumerate(emails)], VENTAS.struct())
    customers = spark.createDataFrame([("a@e",)], "email string")
    assert [r["email"] for r in reports.customer_email_reconciliation(sales, customers).collect()] == ["b@e"]


def test_a_category_delivered_twice_is_kept_once(spark, tmp_path):
    rows = [(1, "A", None, True), (1, "A", None, True), (2, "B", None, None)]
    kept, rejected = loading.load_categorias(spark, spark.createDataFrame(rows, CATEGORIAS.struct()), str(tmp_path))
    assert sorted(r["id"] for r in kept.collect()) == [1, 2] and [r["regla"] for r in rejected.collect()] == ["unique"]


def test_networks_of_junctions_with_huge_ids(spark):
    big = 2**53
    nodes = spark.createDataFrame([(big + i, 0.0, 0.0, None, None, None) for i in range(4)], NODOS.struct())
    streets = spark.createDataFrame([(1, big, big + 2, 1.0, 50, None, None, None), (2, big + 1, big + 3, 1.0, 50, None, None, None)], ARISTAS.struct())
    got = {r["nodo_id"] - big: r["componente"] - big for r in roads.road_components(spark, nodes, streets).collect()}
    assert got == {0: 0, 2: 0, 1: 1, 3: 1}


def test_sale_reports_remove_copies_without_sorting(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    v, p = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("ventas", "productos"))
    plan = reports.category_sales_summary(v, p)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_a_task_holds_no_more_sales_of_a_larger_table(spark):
    """Copies of a sale meet in one part, and parts grow in number, not in size."""
    largest = []
    for splits in (4, 16):
        rows = spark.range(0, splits * 10_000, 1, splits)
        sales = reports.dealt_by_id(rows.unionByName(rows.filter("id % 100 = 0")))
        parts = sales.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids")).agg(F.max("n"), F.sum("ids")).first()
        assert parts[1] == splits * 10_000
        largest.append(parts[0])
    assert largest[1] < 1.3 * largest[0]
