"""Reports over the seed-sized store against hand-derived values."""

import datetime as dt

import pytest

import seed
from almacen.operators import explore, reports


@pytest.fixture(scope="module")
def store(spark):
    return seed.productos(spark), seed.ventas(spark)


def by_cat(rows):
    return {r["categoria"]: r for r in rows}


def test_category_product_stats(store):
    p, _ = store
    rows = reports.category_product_stats(p).collect()
    assert [r.categoria for r in rows] == ["Accesorios", "Electrónicos", "Gaming"]
    got = by_cat(rows)
    assert got["Accesorios"].total_productos == 4
    assert got["Accesorios"].precio_promedio == pytest.approx(54.99)
    assert float(got["Electrónicos"].precio_maximo) == 1299.99
    assert got["Gaming"].precio_promedio == pytest.approx(87.49)
    assert {k: v.stock_total for k, v in got.items()} == {"Accesorios": 145, "Electrónicos": 70, "Gaming": 80}


def test_category_sales_summary(store):
    p, v = store
    rows = reports.category_sales_summary(v, p).collect()
    assert [r.categoria for r in rows] == ["Electrónicos", "Accesorios", "Gaming"]
    got = by_cat(rows)
    assert (got["Accesorios"].total_ventas, got["Accesorios"].unidades_vendidas) == (5, 12)
    assert float(got["Accesorios"].ingresos_totales) == 519.88
    assert got["Accesorios"].ticket_promedio == pytest.approx(103.976)
    assert got["Accesorios"].clientes_unicos == 4
    assert got["Electrónicos"].ticket_promedio == pytest.approx(653.32)
    assert (got["Gaming"].total_ventas, got["Gaming"].clientes_unicos) == (2, 2)


def test_product_sales_ranking_order(store):
    p, v = store
    rows = reports.product_sales_ranking(v, p).collect()
    assert [r.id for r in rows] == [2, 5, 7, 10, 1, 3, 4, 6, 8, 9]
    assert [r.total_vendido for r in rows] == [7, 3, 2, 2, 1, 1, 1, 1, 1, 0]
    two = rows[0]
    assert float(two.ingresos_generados) == 209.93 and two.numero_transacciones == 2
    nine = rows[-1]
    assert (nine.total_vendido, float(nine.ingresos_generados), nine.numero_transacciones) == (0, 0.0, 0)


def test_top_products_brief(store):
    p, v = store
    assert [r.nombre for r in reports.top_products_brief(v, p).collect()] == ["p2", "p5", "p7", "p10", "p1"]


def test_monthly_sales_seed_month(store):
    _, v = store
    rows = reports.monthly_sales(v, seed.SEED_TIME.date()).collect()
    assert len(rows) == 1
    assert rows[0].total_ventas == 10 and float(rows[0].ingresos) == 2679.81
    assert rows[0].mes == dt.datetime(2024, 6, 1)


def test_sales_totals(store):
    p, v = store
    r = reports.sales_totals(v, p).collect()[0]
    assert r.ventas == 10 and float(r.ingresos) == 2679.81
    assert r.ticket_promedio == pytest.approx(267.981)
    assert r.ingresos_texto == "2,679.81" and r.ticket_texto == "267.98"


def test_sales_detail_subtotals(store):
    p, v = store
    rows = reports.sales_detail(v, p).collect()
    assert len(rows) == 10
    assert all(r.subtotal_calculado == r.total for r in rows)


def test_boxplot(store):
    p, _ = store
    got = by_cat(explore.price_boxplot_stats(p).collect())
    a, e, g = got["Accesorios"], got["Electrónicos"], got["Gaming"]
    assert (a.q1, a.mediana, a.q3) == pytest.approx((37.49, 49.99, 67.49))
    assert (a.bigote_inferior, a.bigote_superior, a.atipicos) == pytest.approx((29.99, 89.99, 0))
    assert (e.q1, e.mediana, e.q3) == pytest.approx((182.49, 299.99, 624.99))
    # The farthest price inside the upper fence lies below q3, so the whisker stays at q3.
    assert (e.bigote_inferior, e.bigote_superior, e.atipicos) == pytest.approx((129.99, 624.99, 1))
    assert (g.q1, g.mediana, g.q3) == pytest.approx((56.24, 87.49, 118.74))


def test_histogram(store):
    p, _ = store
    rows = explore.price_histogram(p).collect()
    assert [r.frecuencia for r in rows] == [5, 2, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    assert rows[0].desde == pytest.approx(24.99)
    assert rows[0].hasta - rows[0].desde == pytest.approx(85.0)
    assert rows[-1].hasta == pytest.approx(1299.99)


def test_price_stats_and_stock(store):
    p, _ = store
    got = by_cat(explore.price_stats_by_category(p).collect())
    assert (got["Electrónicos"]["count"], got["Electrónicos"]["mean"]) == (4, 507.49)
    assert {r.categoria: r.stock for r in explore.stock_by_category(p).collect()} == {
        "Accesorios": 145,
        "Electrónicos": 70,
        "Gaming": 80,
    }


def test_sales_by_category(store):
    p, v = store
    got = by_cat(explore.sales_by_category(v, p).collect())
    assert (got["Accesorios"].num_transacciones, got["Accesorios"].cantidad, got["Accesorios"].total) == (5, 12, 519.88)
    assert got["Gaming"].total == 199.97
