"""A seed-sized store: ten products and ten sales with hand-derived results.

Names and emails are placeholders made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from almacen.schemas import CATEGORIAS, PRODUCTOS, VENTAS

SEED_TIME = dt.datetime(2024, 6, 15, 10, 0, 0)

# (id, categoria, precio, stock)
PRODUCTS = [
    (1, "Electrónicos", "1299.99", 15),
    (2, "Accesorios", "29.99", 50),
    (3, "Accesorios", "89.99", 30),
    (4, "Electrónicos", "399.99", 12),
    (5, "Accesorios", "59.99", 25),
    (6, "Gaming", "149.99", 20),
    (7, "Electrónicos", "129.99", 35),
    (8, "Accesorios", "39.99", 40),
    (9, "Electrónicos", "199.99", 8),
    (10, "Gaming", "24.99", 60),
]

# (id, producto_id, cantidad, total, customer number)
SALES = [
    (1, 1, 1, "1299.99", 1),
    (2, 2, 2, "59.98", 2),
    (3, 3, 1, "89.99", 3),
    (4, 4, 1, "399.99", 4),
    (5, 5, 3, "179.97", 5),
    (6, 6, 1, "149.99", 1),
    (7, 7, 2, "259.98", 2),
    (8, 8, 1, "39.99", 3),
    (9, 2, 5, "149.95", 4),
    (10, 10, 2, "49.98", 5),
]


def productos(spark):
    rows = [(i, f"p{i}", c, D(p), s, f"d{i}", SEED_TIME, SEED_TIME) for i, c, p, s in PRODUCTS]
    return spark.createDataFrame(rows, PRODUCTOS.struct())


def ventas(spark):
    price = {i: D(p) for i, _, p, _ in PRODUCTS}
    rows = [(i, pid, q, price[pid], D(t), SEED_TIME, f"c{c}", f"c{c}@example.com") for i, pid, q, t, c in SALES]
    return spark.createDataFrame(rows, VENTAS.struct())


def categorias(spark):
    names = ["Electrónicos", "Accesorios", "Gaming", "Software", "Hogar"]
    return spark.createDataFrame([(i + 1, n, None, True) for i, n in enumerate(names)], CATEGORIAS.struct())
