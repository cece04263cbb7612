"""Trigram joins and vector search against brute force over whole tables."""

import os

import numpy as np
import pandas as pd
import pytest
import regex

from almacen.operators import similarity


def grams(text):
    out = set()
    for w in regex.findall(r"[\p{L}\p{Nd}]+", text.lower()):
        p = "  " + w + " "
        out.update(p[i : i + 3] for i in range(len(p) - 2))
    return out


def jac(a, b):
    u = len(a | b)
    return 0.0 if u == 0 else len(a & b) / u


def test_trigram_set_rules(spark):
    df = spark.createDataFrame([("Ab-c",), ("Electrónicos",), ("",), ("word word",)], "t string")
    from almacen.functions.trigrams import trigram_set

    got = [set(r[0]) for r in df.select(trigram_set(df.t)).collect()]
    assert got[0] == grams("Ab-c") == {"  a", " ab", "ab ", "  c", " c "}
    assert got[1] == grams("electro nicos")
    assert got[2] == set()
    assert got[3] == grams("word")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trigram_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    p = spark.read.parquet(f"{folder}/productos.parquet")
    c = spark.read.parquet(f"{folder}/categorias.parquet")
    got = {(r.categoria, r.nombre): r.similitud for r in similarity.trigram_match(p, c).collect()}
    left = pd.read_parquet(f"{folder}/productos.parquet").categoria.dropna().unique()
    right = pd.read_parquet(f"{folder}/categorias.parquet").nombre.dropna().unique()
    exp = {(a, b): jac(grams(a), grams(b)) for a in left for b in right if jac(grams(a), grams(b)) >= 0.3}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-12 for k in got)


def test_product_name_dedup_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r.id_a, r.id_b): r.similitud for r in similarity.product_name_dedup(spark.read.parquet(f"{folder}/productos.parquet")).collect()}
    p = pd.read_parquet(f"{folder}/productos.parquet").dropna(subset=["nombre"])
    g = {int(i): grams(n) for i, n in zip(p.id, p.nombre)}
    ids = sorted(g)
    exp = {}
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            s = jac(g[ids[x]], g[ids[y]])
            if s >= 0.8:
                exp[(ids[x], ids[y])] = s
    assert got.keys() == exp.keys()


def test_fuzzy_customer_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    v = spark.read.parquet(f"{folder}/ventas.parquet")
    c = spark.read.parquet(f"{folder}/clientes.parquet")
    got = {r.cliente_nombre: (r.cliente_id, r.similitud) for r in similarity.fuzzy_customer_match(v, c).collect()}
    vp = pd.read_parquet(f"{folder}/ventas.parquet")
    cp = pd.read_parquet(f"{folder}/clientes.parquet").dropna(subset=["nombre"])
    reg = [(int(i), grams(n)) for i, n in zip(cp.id, cp.nombre)]
    exp = {}
    for name in vp.cliente_nombre.dropna().unique():
        gn, best = grams(name), None
        for i, gc in reg:
            s = jac(gn, gc)
            if s >= 0.6 and (best is None or s > best[1] or (s == best[1] and i < best[0])):
                best = (i, s)
        if best:
            exp[name] = best
    assert got == exp


def brute_neighbours(pdf, key):
    rows = []
    for i, v in zip(pdf[key], pdf["embedding"]):
        if v is None:
            continue
        a = np.asarray([np.nan if x is None else x for x in v], dtype=np.float64)
        if np.isnan(a).any() or not np.dot(a, a) > 0:
            continue
        rows.append((int(i), a))
    out = {}
    for i, a in rows:
        c = sorted(
            (-(a @ b) / (np.linalg.norm(a) * np.linalg.norm(b)), j) for j, b in rows if j != i and len(b) == len(a)
        )
        out[i] = c
    return out


def test_vector_top_k_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = similarity.vector_top_k(spark.read.parquet(f"{folder}/embeddings.parquet")).toPandas()
    exp = brute_neighbours(pd.read_parquet(f"{folder}/embeddings.parquet"), "vec_id")
    for i, c in exp.items():
        g = got[got.vec_id == i].sort_values("rango")
        assert list(g.rango) == list(range(1, min(10, len(c)) + 1))
        assert list(g.vecino_id) == [j for _, j in c[:10]]
        assert np.allclose(g.similitud, [-s for s, _ in c[:10]], atol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_products_recall(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = similarity.similar_products(spark.read.parquet(f"{folder}/vectores_productos.parquet")).toPandas()
    exp = brute_neighbours(pd.read_parquet(f"{folder}/vectores_productos.parquet"), "producto_id")
    recalls = []
    for i, c in exp.items():
        if not c:
            continue
        g = got[got.producto_id == i].sort_values("rango")
        assert list(g.similitud) == sorted(g.similitud, reverse=True)
        assert i not in set(g.vecino_id)
        sims = {j: -s for s, j in c}
        assert all(abs(sims[j] - s) < 1e-5 for j, s in zip(g.vecino_id, g.similitud))
        fifth = -c[min(4, len(c) - 1)][0]
        truth = {j for s, j in c if -s >= fifth - 1e-12}
        recalls.append(sum(j in truth for j in g.vecino_id) / min(5, len(c)))
    assert np.mean(recalls) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_products_recall_holds_as_the_catalog_grows(spark, data_root, scale):
    """Of all five true neighbours, missing rows counted as misses."""
    vectores = spark.read.parquet(f"{data_root}/{scale}/vectores_productos.parquet")
    got = similarity.similar_products(vectores).toPandas()
    hits = wanted = 0
    for _, part in similarity.usable_vectors(vectores, "producto_id", "embedding").toPandas().groupby("dim"):
        unit = np.stack(part["v"].to_list())
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        sims = unit @ unit.T
        np.fill_diagonal(sims, -np.inf)
        k = min(5, len(part) - 1)
        if k:
            fifth = pd.Series(np.partition(sims, -k, axis=1)[:, -k], part["id"])
            mine = got[got["producto_id"].isin(part["id"])]
            hits += (mine["similitud"].to_numpy() >= fifth[mine["producto_id"]].to_numpy() - 1e-9).sum()
            wanted += k * len(part)
    print(f"{scale}: recall {hits / wanted:.4f}")
    assert hits / wanted >= 0.97


def test_similar_products_finds_distant_neighbours(spark):
    """Made-up catalog of groups of six, any two of a group at a cosine of about 0.7."""
    r = np.random.default_rng(4)
    unit = r.normal(size=(1000, 1, 256)) * np.sqrt(0.7) + r.normal(size=(1000, 6, 256)) * np.sqrt(0.3)
    table = spark.createDataFrame(pd.DataFrame({"producto_id": range(6000), "embedding": unit.reshape(6000, 256).tolist()}))
    got = similarity.similar_products(table).toPandas()
    assert (got["producto_id"] // 6 == got["vecino_id"] // 6).sum() >= 0.98 * 5 * 6000


def test_vector_top_k_with_blocks_of_few_vectors(spark, monkeypatch):
    """Equal vectors come by id, wherever their blocks and slices are compared."""
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 100 * 8 * 4)
    monkeypatch.setattr(similarity, "TILE", 30)
    monkeypatch.setattr(similarity, "PAIRS_AT_ONCE", 70)
    r = np.random.default_rng(3)
    vectors = np.repeat(r.integers(-3, 4, (40, 8)), 20, axis=0).astype(np.float32)
    vectors[:, 0] += 5
    table = pd.DataFrame({"vec_id": r.permutation(800), "embedding": vectors.tolist()})
    got = similarity.vector_top_k(spark.createDataFrame(table, "vec_id long, embedding array<float>")).toPandas()
    group = dict(zip(table["vec_id"], np.arange(800) // 20))
    members = table.groupby(np.arange(800) // 20)["vec_id"].apply(sorted)
    assert len(got) == 8000
    for i, rows in got.sort_values("rango").groupby("vec_id"):
        assert list(rows["vecino_id"]) == [j for j in members[group[i]] if j != i][:10]


def test_vectors_are_not_sent_once_for_each_thousand_others(spark):
    """The number of copies of a vector stays the same while blocks fit a task."""
    copies = []
    for n in (20_000, 80_000):
        v = spark.range(n).selectExpr("1 as grp", "id", "cast('abcdefgh' as binary) as v")
        copies.append(similarity.dealt_to_tasks(v, v, 8).count() / n)
    assert copies == [16, 16]


def test_similar_products_in_cells(spark):
    """Made-up catalog of many kinds of products, compared within a few of its cells."""
    r = np.random.default_rng(6)
    vectors = np.repeat(r.normal(size=(300, 16)), 20, axis=0) + r.normal(size=(6000, 16)) * 0.4
    table = pd.DataFrame({"producto_id": range(6000), "embedding": vectors.tolist()})
    got = similarity.similar_products(spark.createDataFrame(table), cell=100, probes=12).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    fifth = np.partition(sims, -5, axis=1)[:, -5]
    assert len(got) == 30000
    assert (got["similitud"].to_numpy() >= fifth[got["producto_id"]] - 1e-9).mean() >= 0.9


def test_names_that_share_words_are_not_all_verified(spark):
    """Made-up names of one kind of product, told apart by a number only."""
    numbers = np.random.default_rng(2).permutation(np.arange(1000, 10000))[:3000]
    names = [f"Televisor Max QB-{n}" for n in numbers]
    sets = [grams(name) for name in names]
    texts = spark.createDataFrame([(name,) for name in names], "t string")
    numbered = similarity._numbered_sets(texts)
    counts = spark.sparkContext.broadcast(similarity._token_counts(numbered))
    likely = similarity.likely_pairs(numbered, numbered, counts, 0.8).filter("query < k").distinct().count()
    got = {(r.a, r.b) for r in similarity.similarity_join(texts, texts, 0.8, self_join=True).collect()}
    exp = {tuple(sorted((names[i], names[j]))) for i in range(3000) for j in range(i) if jac(sets[i], sets[j]) >= 0.8}
    assert got == exp
    assert len(exp) <= likely < 3 * len(exp)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_similarity_join_with_split_candidates(spark, monkeypatch, threshold):
    """Made-up texts of few letters, whose frequent trigrams are dealt to several parts."""
    monkeypatch.setattr(similarity, "CANDIDATES", 20)
    monkeypatch.setattr(similarity, "PAIRS_AT_ONCE", 50)
    r = np.random.default_rng(5)
    left, right = ({"".join(r.choice(list("ab c"), r.integers(1, 12))) for _ in range(150)} for _ in range(2))
    frames = [spark.createDataFrame([(t,) for t in sorted(texts)], "t string") for texts in (left, right)]
    got = {(row.a, row.b): row.similitud for row in similarity.similarity_join(*frames, threshold).collect()}
    assert got == {(a, b): jac(grams(a), grams(b)) for a in left for b in right if jac(grams(a), grams(b)) >= threshold}
