"""Products bought together, against a count over all pairs of every basket."""

import random
from collections import Counter
from itertools import permutations

import pytest

from almacen.operators import recommendations


def brute_force(sales, products, k=5):
    baskets = {}
    for email, product in sales:
        customer = (email or "").strip().lower()
        if customer and product in products:
            baskets.setdefault(customer, set()).add(product)
    counts = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    out = []
    for product in products:
        best = sorted((-n, q) for (p, q), n in counts.items() if p == product)[:k]
        out += [(product, rank, q, -n) for rank, (n, q) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("part", [512, 7])
def test_bought_together(spark, part):
    """Also with baskets cut into many parts: one customer here buys nearly everything."""
    r = random.Random(5)
    sales = [(f"c{r.randrange(40)}@x", r.randrange(1, 60)) for _ in range(500)]
    sales += [("todo@x", p) for p in range(1, 55)] + [(" C1@X ", 3), ("c1@x", 59), (None, 4), ("  ", 5), ("c2@x", None), ("c2@x", 999)]
    ventas = spark.createDataFrame(sales, "cliente_email string, producto_id long")
    productos = spark.createDataFrame([(i,) for i in range(1, 61)], "id long")
    got = sorted(map(tuple, recommendations.bought_together(ventas, productos, part=part).collect()))
    assert got == brute_force(sales, range(1, 61))


def test_popular_products_are_shared_out(spark):
    """Made-up sales: some products are in most baskets, and their pairs are counted by several tasks."""
    r = random.Random(8)
    sales = [(f"c{c}@x", p) for c in range(120) for p in {1, 2, *(r.randrange(1, 40) for _ in range(9))}]
    ventas = spark.createDataFrame(sales, "cliente_email string, producto_id long")
    productos = spark.createDataFrame([(i,) for i in range(1, 41)], "id long")
    got = recommendations.bought_together(ventas, productos, part=4, pairs_per_task=2000, share=300)
    assert sorted(map(tuple, got.collect())) == brute_force(sales, range(1, 41))


def test_nobody_bought_anything(spark):
    ventas = spark.createDataFrame([], "cliente_email string, producto_id long")
    assert recommendations.bought_together(ventas, spark.createDataFrame([(1,)], "id long")).count() == 0
