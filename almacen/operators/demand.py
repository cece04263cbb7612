"""Unit sales expected of each product, and what to order for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import ntz_literal
from almacen.operators.reports import distinct_sales

# Months after which a sale counts half as much.
HALF_LIFE = 12.0
# Months of its category's mean sales that count as each product's own.
SHARED_MONTHS = 1.0
# Weights are whole parts of this, so that their sums don't depend on the order of rows.
PARTS = 1 << 16


def _month_number(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def expected_units(ventas: DataFrame, productos: DataFrame, mes: dt.date, half_life: float = HALF_LIFE, shared_months: float = SHARED_MONTHS) -> DataFrame:
    """(id, stock, unidades_previstas) of every product for the month that begins with `mes`.

    A product is expected to sell its mean units of a month, in which recent
    months weigh more.  Products that sell rarely have few sales to go by, so some
    months of the mean product of the same category are added to each product's own;
    they matter most to products with a short history.  That history begins when
    the product was created or first sold, but not before the store's first sale.

    Only sales dated before the month are read.  Undated sales and those of no
    product don't count, and sales without a quantity count as 0 units.  Products
    returned more often than sold are expected to sell nothing.
    """
    now = mes.year * 12 + mes.month
    fade = 0.5 ** (1 / half_life)
    before = ventas.filter((F.col("fecha_venta") < ntz_literal(mes.replace(day=1))) & F.col("producto_id").isNotNull())
    aged = distinct_sales(before, ["id", "producto_id", "cantidad", "fecha_venta"]).withColumn("_mes", _month_number(F.col("fecha_venta")))
    weight = F.floor(F.pow(F.lit(fade), now - F.col("_mes")) * PARTS)
    sold = aged.groupBy(F.col("producto_id").alias("id")).agg(F.sum(F.col("cantidad") * weight).alias("_unidades"), F.min("_mes").alias("_desde"))
    start = before.agg(_month_number(F.min("fecha_venta")).alias("_inicio"))

    since = F.greatest(F.least(F.coalesce("_desde", F.lit(now - 1)), _month_number(F.col("fecha_creacion"))), F.col("_inicio"))
    months = F.greatest(now - since, F.lit(0))
    history = productos.select("id", "stock", "categoria", "fecha_creacion").join(sold, "id", "left").crossJoin(F.broadcast(start))
    history = history.select(
        "id",
        "stock",
        "categoria",
        F.coalesce("_unidades", F.lit(0)).alias("_unidades"),
        # The sum of the weights of that many months.
        F.coalesce(F.floor(PARTS * fade * (1 - F.pow(F.lit(fade), months)) / (1 - fade)), F.lit(0)).alias("_meses"),
    )
    shared = history.groupBy("categoria").agg(F.try_divide(F.sum("_unidades"), F.sum("_meses")).alias("_media")).withColumnRenamed("categoria", "_categoria")
    mean = (F.col("_unidades") + shared_months * PARTS * F.coalesce("_media", F.lit(0.0))) / (F.col("_meses") + shared_months * PARTS)
    known = history.join(shared, F.col("categoria").eqNullSafe(F.col("_categoria")))
    return known.select("id", "stock", F.greatest(mean, F.lit(0.0)).alias("unidades_previstas"))


def restock_plan(ventas: DataFrame, productos: DataFrame, mes: dt.date) -> DataFrame:
    """Expected unit sales of every product in a month, and the units to order so that stock covers them.

    Negative stock is owed to customers and is ordered too.  Where stock is not
    known, the order is NULL.
    """
    order = F.greatest(F.ceil(F.col("unidades_previstas") - F.col("stock")), F.lit(0).cast("long"))
    return expected_units(ventas, productos, mes).withColumn("pedido", F.when(F.col("stock").isNotNull(), order))
