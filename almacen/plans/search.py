"""Runnable similarity-search and recommendation jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.operators import recommendations, similarity
from almacen.sources.tables import Store


def trigram_match(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return similarity.trigram_match(s.productos, s.categorias, 0.3)


def fuzzy_customer_match(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return similarity.fuzzy_customer_match(s.ventas, s.clientes, 0.6)


def product_name_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.product_name_dedup(Store(spark, folder).productos, 0.8)


def vector_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.vector_top_k(Store(spark, folder).embeddings, 10)


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_products(Store(spark, folder).vectores_productos, 5)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return recommendations.bought_together(s.ventas, s.productos)
