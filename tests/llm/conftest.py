import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else None, None) for r in rows], DOCUMENTS).repartition(3)

    return make


@pytest.fixture()
def prose():
    """Invented texts: words drawn from a fixed list, in an order set by a seed."""
    def write(seed, n):
        r = random.Random(seed)
        return " ".join("".join(r.choice(["ka", "lo", "mi", "ter", "un", "es"]) for _ in range(r.randint(1, 3))) for _ in range(n))

    return write


def by_id(df, *columns):
    rows = df.toPandas()
    return {r[0]: r[1:] if len(columns) > 1 else r[1] for r in rows[["doc_id", *columns]].itertuples(index=False, name=None)} if len(rows) else {}


@pytest.fixture(scope="session")
def keyed():
    """Rows of a result by doc_id."""
    return by_id
