import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from almacen.llm import ranked_search
from almacen.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(documents, items, k=20):
    counted = [(i, Counter(words(text))) for i, text in documents]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for term, df in holding.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total if total else 0
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture()
def texts(prose):
    found = [(i, prose(i, 5 + i % 40)) for i in range(150)]
    found += [(200 + i, found[3][1]) for i in range(30)]  # more copies than are wanted
    return found + [(300, None), (301, ""), (302, "... --"), (303, prose(7, 3000)), (None, found[5][1]), (304, "Ñandú ÑANDÚ ka1 KA1_ka")]


@pytest.fixture()
def items(prose):
    return [(i, prose(i * 7, 12)) for i in range(20)] + [(30, "ka ka ka KA"), (31, None), (32, "?!"), (33, "nowhere"), (34, "ñandú ÑANDÚ ka1")]


@pytest.mark.parametrize("query_words,width", [(1 << 18, 1024), (20, 1024), (1 << 18, 2)])
def test_ranks_equal_scoring_everything(spark, documents, texts, items, monkeypatch, query_words, width):
    """Also with queries in many blocks, and with a narrow sketch whose bounds are loose."""
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", query_words)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("x"))
    got = sorted(map(tuple, rank_documents(documents(texts).withColumn("rank", F.lit(0)), asked, width=width).collect()))
    assert got == brute_force(texts, items)


def test_repeated_rows_rank_each_and_items_once(spark, documents):
    asked = spark.createDataFrame([(1, "uno"), (1, "uno"), (None, "uno")], "item_id long, text string")
    got = rank_documents(documents([(5, "uno dos"), (5, "uno dos"), (6, "tres")]), asked).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in got) == [(1, 1, 5), (1, 2, 5)]


def test_nothing_to_rank(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "uno")], "item_id long, text string")
    assert rank_documents(documents([(1, "uno")]), none).count() == 0
    assert rank_documents(documents([(1, "uno")]).filter("doc_id = 0"), some).count() == 0
