"""Operators on whole tables: sharding, mixing, top-k search, quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from almacen.llm import quality, sharding, top_k


def test_shards_are_gapless_and_stable(documents):
    rows = [(i, "x" * (i % 7)) for i in range(3000)] + [(None, None), (None, "a"), (5, "x" * 5)]
    found = sharding.assign_shards(documents(rows), [1.0] * 9 + [3.0]).toPandas()
    assert len(found) == len(rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    moved = found["shard"] != found["grown_shard"]
    assert (found["grown_shard"][moved] == 10).all() and 0.04 < moved.mean() < 0.12
    assert (found["shard"] == 9).mean() == pytest.approx(0.25, abs=0.03)
    assert sharding.assign_shards(documents([]), [1.0]).count() == 0


def test_top_k_matches_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(size=(700, 6)), 1)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (1200, [0.0] * 6), (None, [1.0] * 6), (1250, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = top_k.top_inner_products(table, F.col("vec_id") % 50 == 0, 5, block=256).toPandas()
    ids = np.r_[np.arange(700), 1200]
    scaled = np.floor(np.r_[vectors, np.zeros((1, 6))] * 256).astype(int)
    expected = []
    for i in np.flatnonzero(ids % 50 == 0):
        order = [j for j in np.lexsort((ids, -(scaled @ scaled[i]))) if j != i][:5]
        expected += [(ids[i], n + 1, ids[j], scaled[j] @ scaled[i]) for n, j in enumerate(order)]
    assert sorted(found.itertuples(index=False, name=None)) == sorted(expected)
    assert top_k.top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0, 5).count() == 0


def test_quality_on_held_out_documents(spark, documents, prose):
    # Made-up documents: every third one is junk, marked as such.
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 40).upper().replace(" ", "!! ")) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None), (None, 1), (5000, 0)], "doc_id long, quality int")
    found = quality.score_quality(documents(rows), labels).toPandas()
    tried = found[found["held_out"] & (found["doc_id"] < 400)]
    assert len(found) == len(rows) and found["score"].between(0, 1).all()
    assert ((tried["doc_id"] % 3 > 0) == (tried["predicted"] == 1)).mean() > 0.95
    assert set(quality.score_quality(documents(rows[:5]), labels.limit(0)).toPandas()["score"]) == {0.5}
    assert quality.score_quality(documents([]), labels).count() == 0


def test_isotonic_rates():
    rates = quality.isotonic(np.arange(4), np.array([1.0, 0.0, 1.0, 3.0]), np.array([2.0, 2.0, 2.0, 3.0]))
    assert np.allclose(rates, [0.25, 0.25, 0.5, 1.0])
