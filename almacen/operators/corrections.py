"""Corrections of stored tables: rows loaded twice, categories typed by hand."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almacen.functions.columns import ntz_literal
from almacen.operators.reports import PRODUCT_CONTENT, SALE_COLUMNS, reloaded_duplicates
from almacen.sources.workspace import new_run_folder


class Cleaned(NamedTuple):
    """Tables without reloads, and (tabla, id, queda) for each removed id with the one that stays."""

    productos: DataFrame
    ventas: DataFrame
    removidos: DataFrame


def without_reloads(productos: DataFrame, ventas: DataFrame) -> Cleaned:
    """Removes products, then sales, that equal another in every column but the id; the smallest id stays.

    Sales of a removed product move to the one that stays first, since that can
    make copies of sales which named different products.  NULL equals NULL, and
    text compares exactly.  Copies are found by an aggregate on all columns, so a
    row loaded thousands of times is reduced before it is shuffled, and whole
    sales are shuffled once.  Removed products, mostly few, are written first, so
    that the join with the sales is planned by their real number.
    """
    path = new_run_folder(productos.sparkSession, "repetidos")
    reloaded_duplicates(productos, PRODUCT_CONTENT).write.parquet(path)
    copies = productos.sparkSession.read.parquet(path)
    removed = copies.select(F.col("id").alias("producto_id"), F.col("original_id").alias("_queda"))
    moved = ventas.select(*SALE_COLUMNS).join(removed, "producto_id", "left").withColumn("producto_id", F.coalesce("_queda", "producto_id")).select(*SALE_COLUMNS)
    kept = moved.groupBy(*SALE_COLUMNS[1:]).agg(F.min("id").alias("id")).select(*SALE_COLUMNS)

    def record(table: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(table).alias("tabla"), "id", F.col("original_id").alias("queda"))

    gone = record("productos", copies).unionByName(record("ventas", reloaded_duplicates(moved, SALE_COLUMNS[1:])))
    return Cleaned(productos.join(copies, "id", "left_anti").select(*productos.columns), kept, gone)


def plain(text: str) -> str:
    """A text without accents, case and white space around it."""
    letters = unicodedata.normalize("NFD", text)
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).lower().strip()


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    return texts.map(plain, na_action="ignore")


def registered_categories(productos: DataFrame, categorias: DataFrame) -> DataFrame:
    """(texto, categoria_id, nombre): the registered category that each category text of the catalog names.

    Texts match without regard to accents, case and white space around them.  If
    several names match, one equal to the text wins, else the smallest id.  The
    Python function sees each different text once, not each product.
    """
    texts = productos.filter(F.col("categoria").isNotNull()).select(F.col("categoria").alias("texto")).distinct()
    names = categorias.select(F.col("id").alias("categoria_id"), "nombre", plain_text("nombre").alias("clave"))
    met = texts.withColumn("clave", plain_text("texto")).join(names, "clave")
    best = F.min(F.struct(F.col("nombre") != F.col("texto"), "categoria_id", "nombre")).alias("r")
    return met.groupBy("texto").agg(best).select("texto", "r.categoria_id", "r.nombre")


def standardize_categories(productos: DataFrame, categorias: DataFrame, now) -> DataFrame:
    """The catalog with categories as registered, and `categoria_id`; NULL where no name matches.

    Products whose text changes get `now` as their update time, others keep theirs.
    """
    named = registered_categories(productos, categorias)
    j = productos.join(named, productos["categoria"] == named["texto"], "left")
    changed: Column = F.col("nombre_registrado") != F.col("categoria")
    j = j.select(*[productos[c] for c in productos.columns], "categoria_id", named["nombre"].alias("nombre_registrado"))
    new = {
        "categoria": F.coalesce("nombre_registrado", "categoria"),
        "fecha_actualizacion": F.when(changed, ntz_literal(now)).otherwise(F.col("fecha_actualizacion")),
    }
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in productos.columns], "categoria_id")
