import math
import random

import pytest
from pyspark.sql import functions as F

from almacen.llm.hard_negatives import hard_negatives
from almacen.llm.top_k import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def rows(seed, n, size=6, scale=1.0, labels=3):
    r = random.Random(seed)
    return [(i, [r.uniform(-scale, scale) for _ in range(size)], r.randrange(labels)) for i in range(n)]


def integers(df):
    """The usable vectors of a table, as Python integers, which never overflow."""
    found = {}
    for i, v, label in df.collect():
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            found[i] = ([math.floor(x * 256) for x in v], label)
    return found


def brute_force(found, every):
    out = []
    for a in (i for i in found if i % every == 0):
        vector, label = found[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in found.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [row for row in ranked if row[2] == label][:5]:
            inside = [(i, -s) for s, i, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(inside[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 8192])
def test_negatives_equal_a_search_of_all_pairs(spark, block):
    df = spark.createDataFrame(rows(1, 300), SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # blocks must meet wherever they are sent
    try:
        got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 20 == 0, block=block).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == brute_force(integers(df), 20)
    assert len(got) > 50


def test_equal_vectors_go_by_id(spark):
    df = spark.createDataFrame([(i, [0.5, 0.25], i % 2) for i in range(40)], SCHEMA)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 0, block=8).collect()))
    assert got == brute_force({i: v for i, v in integers(df).items()}, 1000)
    assert [row[3] for row in got[:5]] == [1, 3, 5, 7, 9]


def test_unusable_rows_take_no_part(spark):
    odd = [(500, None, 1), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (502, [math.nan] * 6, 1), (503, [math.inf] * 6, 1), (504, [9.0] * 6, None), (None, [9.0] * 6, 1), (505, [9.0], 1)]
    usual = rows(2, 60)
    df = spark.createDataFrame(usual + usual[:5] + odd, SCHEMA).withColumns({"id": F.lit("x"), "dims": F.lit("y"), "v": F.lit(None)})
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute_force(integers(df.select("vec_id", "embedding", "label")), 10)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_large_components_are_scored_exactly(spark):
    """Products of these need more than 53 bits, some more than 64."""
    big = spark.createDataFrame([(i, [x * (2.0**21 if i % 3 else 1.0) for x in v], label) for i, v, label in rows(3, 80)], SCHEMA)
    assert sorted(map(tuple, hard_negatives(big, F.col("vec_id") % 10 == 0).collect())) == brute_force(integers(big), 10)
    for scale in (2.0**21, 2.0**60):
        df = spark.createDataFrame(rows(4, 60, scale=scale), SCHEMA)
        found = integers(df)
        got = {}
        for q, rank, i, score in top_inner_products(df, F.col("vec_id") % 10 == 0, 5).collect():
            got.setdefault(q, {})[rank] = (i, score)
        for q, best in got.items():
            ranked = sorted((-sum(x * y for x, y in zip(found[q][0], v)), i) for i, (v, _) in found.items() if i != q)[:5]
            clipped = [(i, max(-(2**63), min(2**63 - 1, -s))) for s, i in ranked]
            assert {i for i, _ in best.values()} == {i for i, _ in clipped}
            assert [best[r][1] for r in range(1, 6)] == [s for _, s in clipped]
        assert len(got) == 6
