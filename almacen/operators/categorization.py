"""Categories proposed for products that have none, learned from the rest of the catalog.

The model is a naive Bayes classifier over the words of a product's name and its
embedding.  All it needs are counts and sums by category, so it is learned with
aggregates in one pass, and a category without any product can be scored too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Products that a category is taken to hold before any is seen; they are like the mean of the catalog.
PRIOR = 1.0


class CategoryModel(NamedTuple):
    """`categorias`: one row with a list of all categories; `palabras`: what each word says for each category."""

    categorias: DataFrame
    palabras: DataFrame


def name_words(productos: DataFrame) -> DataFrame:
    """(id, palabra): the different words of each product's name, lower-cased; model numbers are not words."""
    words = F.regexp_extract_all(F.lower("nombre"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return productos.select("id", F.explode(F.array_distinct(words)).alias("palabra"))


def usable_vectors(vectores: DataFrame) -> DataFrame:
    """(id, embedding) of vectors that say something: not null, not all zeros, every component finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectores.filter(finite & F.exists("embedding", lambda x: x != 0))
    return rows.select(F.col("producto_id").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))


def learn_categories(filed: DataFrame, categorias: DataFrame, vectores: DataFrame, prior: float = PRIOR) -> CategoryModel:
    """Learns from products (id, nombre, categoria) whose categories are all registered.

    Every score is relative to the mean of the catalog, so what was never seen in a
    category needs no entry: words count as `ausente` there, and vectors as 0.
    """
    sizes = filed.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"))
    total = filed.agg(F.count(F.lit(1)).alias("total"))

    labels = filed.select("id", "categoria")
    by_word = name_words(filed).join(labels, "id").groupBy("palabra", "categoria").agg(F.count(F.lit(1)).alias("n"))
    held = by_word.groupBy("palabra").agg(F.sum("n").alias("con"), F.collect_list(F.struct("categoria", "n")).alias("en"))
    said = F.transform("en", lambda e: F.struct(e["categoria"], F.log1p(e["n"] * F.col("total") / (F.col("con") * prior))))
    words = held.crossJoin(F.broadcast(total)).select("palabra", F.map_from_entries(said).alias("dice"))

    parts = usable_vectors(vectores).join(labels, "id").select("categoria", F.posexplode("embedding").alias("eje", "x"))
    sums = parts.groupBy("categoria", "eje").agg(F.count("x").alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("s2"))
    within = F.sum(F.col("s2") - F.col("s") * F.col("s") / F.col("n")) / F.sum("n")
    axes = sums.groupBy("eje").agg((F.sum("s") / F.sum("n")).alias("media"), within.alias("varianza"))
    own = (F.col("s") + prior * F.col("media")) / (F.col("n") + prior)
    means = sums.join(axes.filter(F.col("varianza") > 1e-12), "eje").withColumn("propia", own)
    pull = (F.col("propia") - F.col("media")) / F.col("varianza")
    shift = F.sum((F.col("media") * F.col("media") - F.col("propia") * F.col("propia")) / (2 * F.col("varianza")))
    lines = means.groupBy("categoria").agg(F.map_from_entries(F.collect_list(F.struct("eje", pull))).alias("ejes"), shift.alias("base"))

    each = categorias.select(F.col("nombre").alias("categoria")).join(sizes, "categoria", "left").join(lines, "categoria", "left")
    n = F.coalesce("n", F.lit(0))
    entry = F.struct("categoria", F.log(n + prior).alias("tamano"), F.log(prior / (n + prior)).alias("ausente"), "ejes", F.coalesce("base", F.lit(0.0)).alias("base"))
    return CategoryModel(each.agg(F.collect_list(entry).alias("categorias")), words)


def predict_categories(productos: DataFrame, vectores: DataFrame, model: CategoryModel) -> DataFrame:
    """(id, categoria_predicha): the likeliest category of each product.

    Products without a name or a usable vector are judged by what they have, those
    with neither get the largest category.  Names are short, so a product's words
    fit in one row; the word table is joined as the planner sees fit.
    """
    words = name_words(productos).join(model.palabras, "palabra").groupBy("id").agg(F.collect_list("dice").alias("dichos"))
    rows = productos.select("id").join(words, "id", "left").join(usable_vectors(vectores), "id", "left")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))

    def score(c: Column) -> Column:
        by_words = total(F.transform("dichos", lambda said: F.coalesce(said[c["categoria"]], F.lit(0.0)) + c["ausente"]))
        by_vector = total(F.transform("embedding", lambda x, axis: x * c["ejes"][axis])) + F.when(F.col("embedding").isNotNull(), c["base"])
        return c["tamano"] + F.coalesce(by_words, F.lit(0.0)) + F.coalesce(by_vector, F.lit(0.0))

    best = F.array_max(F.transform("categorias", lambda c: F.struct(score(c).alias("s"), c["categoria"].alias("categoria"))))
    return rows.crossJoin(F.broadcast(model.categorias)).select("id", best["categoria"].alias("categoria_predicha"))


def missing_category_prediction(productos: DataFrame, categorias: DataFrame, vectores: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """A registered category for every product without one, and for held-out products as a measure of quality.

    A product is filed if its category is exactly a registered name.  The model
    learns from filed products whose id is not divisible by `holdout_modulus`; the
    others are predicted as if they had no category.
    """
    names = categorias.select(F.col("nombre").alias("categoria"), F.lit(True).alias("archivado"))
    rows = productos.select("id", "nombre", "categoria").join(names, "categoria", "left")
    learned = F.col("archivado").isNotNull() & (F.col("id") % holdout_modulus != 0)
    model = learn_categories(rows.filter(learned), categorias, vectores)
    return predict_categories(rows.filter(~learned), vectores, model)
