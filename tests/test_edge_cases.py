"""Edge rows: NULL groups, cutoffs, decimal means, defaults, insert-ignore and audits."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from almacen.operators import explore, integrity, reports
from almacen.schemas import CLIENTES, PRODUCTOS, VENTAS

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def products(spark, rows):
    full = [(i, f"p{i}", c, None if p is None else D(p), s, None, T0, T0) for i, c, p, s in rows]
    return spark.createDataFrame(full, PRODUCTOS.struct())


def sales(spark, rows):
    full = [(i, pid, q, None if t is None else D(t), None if t is None else D(t), ts, "n", e) for i, pid, q, t, ts, e in rows]
    return spark.createDataFrame(full, VENTAS.struct())


def test_null_category_is_a_group_in_sql_reports_only(spark):
    p = products(spark, [(1, None, "10.00", 5), (2, "A", "20.00", 1), (3, "Solo", None, None)])
    v = sales(spark, [(1, 1, 1, "10.00", T0, "x@e"), (2, 2, 1, "20.00", T0, "y@e")])
    stats = {r.categoria: r for r in reports.category_product_stats(p).collect()}
    assert None in stats and stats["Solo"].total_productos == 1 and stats["Solo"].stock_total is None
    assert None in {r.categoria for r in reports.category_sales_summary(v, p).collect()}
    assert None not in {r.categoria for r in explore.price_stats_by_category(p).collect()}
    py = {r.categoria: r for r in explore.price_stats_by_category(p).collect()}
    assert py["Solo"]["count"] == 0 and py["Solo"]["mean"] is None
    assert {r.categoria: r.stock for r in explore.stock_by_category(p).collect()}["Solo"] == 0
    assert None not in {r.categoria for r in explore.sales_by_category(v, p).collect()}


def test_all_null_totals_sort_first_with_null_revenue(spark):
    p = products(spark, [(1, "A", "1.00", 1), (2, "B", "1.00", 1)])
    v = sales(spark, [(1, 1, 1, "5.00", T0, "a"), (2, 2, 1, None, T0, "b")])
    rows = reports.category_sales_summary(v, p).collect()
    assert rows[0].categoria == "B" and rows[0].ingresos_totales is None
    assert {r.categoria: r.total for r in explore.sales_by_category(v, p).collect()}["B"] == 0.0


def test_sales_without_product(spark):
    p = products(spark, [(1, "A", "1.00", 1)])
    v = sales(spark, [(1, None, 1, "5.00", T0, "a"), (2, 99, 1, "5.00", T0, "b"), (3, 1, 1, "1.00", T0, None)])
    assert [r.venta_id for r in reports.sales_detail(v, p).collect()] == [3]
    assert reports.monthly_sales(v, T0.date()).collect()[0].total_ventas == 3
    fk = integrity.check_foreign_keys({"ventas": v, "productos": p}).collect()
    assert [(r.fila_id, r.valor) for r in fk] == [(2, 99)]
    summary = reports.category_sales_summary(v, p).collect()[0]
    assert summary.total_ventas == 1 and summary.clientes_unicos == 0


def test_trailing_year_cutoff_bounds(spark):
    as_of = dt.date(2024, 2, 29)
    cutoff = dt.datetime(2023, 2, 28)
    v = sales(
        spark,
        [
            (1, 1, 1, "1.00", cutoff, "a"),
            (2, 1, 1, "1.00", cutoff - dt.timedelta(microseconds=1), "a"),
            (3, 1, 1, "1.00", dt.datetime(2030, 1, 1), "a"),
            (4, 1, 1, "1.00", None, "a"),
        ],
    )
    rows = reports.monthly_sales(v, as_of).collect()
    assert [(r.mes, r.total_ventas) for r in rows] == [(dt.datetime(2023, 2, 1), 1), (dt.datetime(2030, 1, 1), 1)]


def test_decimal_mean_keeps_precision_and_pandas_rounding(spark):
    p = products(spark, [(1, "A", "1.01", 1), (2, "A", "1.02", 1), (3, "A", "1.02", 1)])
    assert reports.category_product_stats(p).collect()[0].precio_promedio == pytest.approx(1.0166666666666666, abs=1e-15)
    assert explore.price_stats_by_category(p).collect()[0]["mean"] == 1.02


def test_constant_prices_widen_the_histogram(spark):
    p = products(spark, [(1, "A", "5.00", 1), (2, "B", "5.00", 1)])
    rows = explore.price_histogram(p).collect()
    assert rows[0].desde == 4.5 and rows[-1].hasta == 5.5
    assert sum(r.frecuencia for r in rows) == 2


def test_empty_tables(spark):
    p = products(spark, [])
    v = sales(spark, [])
    assert reports.category_sales_summary(v, p).count() == 0
    t = reports.sales_totals(v, p).collect()[0]
    assert (t.ventas, float(t.ingresos), t.ticket_promedio) == (0, 0.0, None)
    assert (t.ingresos_texto, t.ticket_texto) == ("0.00", None)
    h = explore.price_histogram(p).collect()
    assert len(h) == 15 and h[0].desde == 0.0 and h[-1].hasta == 1.0
    d = reports.dashboard(v, p, T0.date()).collect()[0]
    assert d.ventas_por_mes == [] and d.top_productos == []


def test_insert_ignore_first_row_wins_and_nulls_pass(spark):
    schema = CLIENTES.struct()
    target = spark.createDataFrame([(1, "a", "old@e", None, None, T0, True)], schema)
    batch = spark.createDataFrame(
        [
            (2, "b", "old@e", None, None, T0, True),
            (4, "c2", "new@e", None, None, T0, True),
            (3, "c", "new@e", None, None, T0, True),
            (5, "d", None, None, None, T0, True),
            (6, "e", None, None, None, T0, True),
        ],
        schema,
    )
    out = integrity.insert_ignore(target, batch, "email", "id")
    assert sorted(r.id for r in out.collect()) == [1, 3, 5, 6]
    again = integrity.insert_ignore(out, batch, "email", "id")
    assert sorted(r.id for r in again.collect()) == [1, 3, 5, 5, 6, 6]


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, "a", None, None)], "id long, nombre string, email string, activo boolean")
    now = dt.datetime(2025, 1, 1)
    r = integrity.apply_defaults(df, CLIENTES, now).collect()[0]
    assert r.activo is None and r.fecha_registro == now and r.telefono is None
    r2 = integrity.apply_defaults(df.drop("activo"), CLIENTES, now).collect()[0]
    assert r2.activo is True


def test_length_rules_count_characters(spark):
    p = products(spark, [(1, "x" * 50, "1.00", 1), (2, "é" * 51, "1.00", 1)])
    rows = integrity.conform_schema({"productos": p}).collect()
    assert [(r.fila_id, r.columna, r.longitud) for r in rows] == [(2, "categoria", 51)]


def test_update_that_changes_nothing_still_stamps(spark):
    p = products(spark, [(1, "A", "1.00", 1), (2, "A", "2.00", 2)])
    now = dt.datetime(2025, 5, 5)
    out = {r.id: r.fecha_actualizacion for r in integrity.update_with_audit(p, spark.createDataFrame([(1,)], "producto_id long"), now).collect()}
    assert out == {1: now, 2: T0}


def test_serial_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("k"))
    order = [F.asc("k"), F.asc("id")]
    a = {r.id: r.nuevo_id for r in integrity.assign_serial_ids(df.repartition(1), order, 10).collect()}
    b = {r.id: r.nuevo_id for r in integrity.assign_serial_ids(df.repartition(13), order, 10).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 511))


@pytest.mark.parametrize("zone", ["America/Santiago", "Asia/Tokyo"])
def test_time_parameters_do_not_shift_with_the_session_zone(spark, zone):
    v = sales(
        spark,
        [
            (1, 1, 1, "1.00", dt.datetime(2024, 3, 1, 0, 0, 0), "a"),
            (2, 1, 1, "1.00", dt.datetime(2024, 2, 29, 23, 59, 59), "a"),
            (3, 1, 1, "1.00", dt.datetime(2024, 3, 31, 23, 59, 59), "a"),
            (4, 1, 1, "1.00", dt.datetime(2024, 4, 1, 0, 0, 0), "a"),
        ],
    )
    p = products(spark, [(1, "A", "1.00", 1)])
    now = dt.datetime(2025, 1, 1, 12, 30)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(r.id for r in reports.sales_in_period(v, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)).collect())
        stamped = integrity.update_with_audit(p, spark.createDataFrame([(1,)], "producto_id long"), now).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1, 3]
    assert stamped[0].fecha_actualizacion == now
