"""Approximate aggregates for volumes where exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from almacen.operators.reports import distinct_sales


def approx_customers_by_category(ventas: DataFrame, productos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer emails per category (HyperLogLog++).

    A distinct count is unaffected by repeated deliveries of a sale, so the
    sales are not deduplicated first: each task folds its rows into a small
    sketch and only sketches are shuffled.
    """
    s = ventas.filter(F.col("producto_id").isNotNull()).select("producto_id", "cliente_email")
    p = productos.select(F.col("id").alias("producto_id"), "categoria")
    return s.join(p, "producto_id").groupBy("categoria").agg(
        F.approx_count_distinct("cliente_email", rsd).alias("clientes_aprox")
    )


def approx_price_quartiles(productos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per category from a mergeable quantile sketch.

    The rank error is at most n / accuracy; each reported value is a price of
    the group.
    """
    x = productos.filter(F.col("categoria").isNotNull() & F.col("precio").isNotNull())
    q = x.groupBy("categoria").agg(
        F.percentile_approx(F.col("precio").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select("categoria", F.col("q")[0].alias("q1"), F.col("q")[1].alias("mediana"), F.col("q")[2].alias("q3"))


def approx_top_products(ventas: DataFrame, k: int = 10, spare: int = 3) -> DataFrame:
    """The k best-selling products by units, counting only the sales of likely ones.

    Counting each sale once needs a shuffle by sale id, which is what an exact
    ranking of all products spends its time on.  Units with copies counted and
    returns left out need none: tasks add them up by product, and they are at
    least a product's true units.  So true units are found for the products with
    the highest such totals first, `spare` times k more than are asked for.  The
    k-th of them is a level that every best-seller reaches; products whose totals
    reach it but that were not among the first are counted too, which is rare.
    The result is therefore exact, also where very many sales are copies.
    """
    spark = ventas.sparkSession
    sold = ventas.filter(F.col("producto_id").isNotNull()).select("id", "producto_id", "cantidad")
    most = sold.groupBy("producto_id").agg(F.sum(F.greatest("cantidad", F.lit(0))).alias("tope"))
    likely = most.orderBy(F.desc("tope"), "producto_id").limit(k * (1 + spare) + 1).collect()

    def best(sales: DataFrame) -> list[Row]:
        units = distinct_sales(sales, sales.columns).groupBy("producto_id").agg(F.sum("cantidad").alias("unidades"))
        return units.orderBy(F.desc_nulls_last("unidades"), "producto_id").limit(k).collect()

    first, beyond = likely[: k * (1 + spare)], likely[k * (1 + spare) :]
    top = best(sold.filter(F.col("producto_id").isin([r["producto_id"] for r in first])))
    if beyond:
        level = top[-1]["unidades"]
        if level is None or beyond[0]["tope"] >= level:
            reach = most if level is None else most.filter(F.col("tope") >= level)
            top = best(sold.join(reach, "producto_id", "left_semi"))
    rows = [(rank, r["producto_id"], r["unidades"]) for rank, r in enumerate(top, 1)]
    return spark.createDataFrame(rows, "rango int, producto_id bigint, unidades_aprox bigint")
