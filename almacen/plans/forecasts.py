"""Runnable forecasting and prediction jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from almacen.operators import categorization, demand
from almacen.sources.tables import Store


def restock_plan(spark: SparkSession, folder: str, mes: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    s = Store(spark, folder)
    return demand.restock_plan(s.ventas, s.productos, mes)


def missing_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return categorization.missing_category_prediction(s.productos, s.categorias, s.vectores_productos)
