"""Exploratory statistics of the catalog and sales: the data behind the
notebook's tables and charts (preview, price statistics, box plot,
histogram, stock bars, scatter points, sales totals, sales by category).

These follow data-frame library conventions rather than SQL ones: rows with
a NULL group key are left out, all-NULL sums are 0, and rounding scales by
100 and rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import round_half_even_scaled
from almacen.operators.reports import sales_with_category

PRODUCT_COLUMNS = [
    "id",
    "nombre",
    "categoria",
    "precio",
    "stock",
    "descripcion",
    "fecha_creacion",
    "fecha_actualizacion",
]


def table_preview(productos: DataFrame, n: int = 5) -> DataFrame:
    """The n newest products (ties by id) with the table's row count on every row."""
    total = productos.agg(F.count(F.lit(1)).alias("total_filas"))
    newest = productos.select(*PRODUCT_COLUMNS).orderBy(F.desc_nulls_last("fecha_creacion"), F.asc("id")).limit(n)
    # `total` is exactly one row, so the cross join is a one-row broadcast.
    return newest.crossJoin(F.broadcast(total)).orderBy(F.desc_nulls_last("fecha_creacion"), F.asc("id"))


def _keyed(productos: DataFrame) -> DataFrame:
    return productos.filter(F.col("categoria").isNotNull())


def price_stats_by_category(productos: DataFrame) -> DataFrame:
    """Rounded count, mean, min and max of non-NULL prices per category."""
    x = F.col("precio").cast("double")
    agg = _keyed(productos).groupBy("categoria").agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    return agg.select(
        "categoria",
        "count",
        round_half_even_scaled(F.col("mean")).alias("mean"),
        round_half_even_scaled(F.col("min")).alias("min"),
        round_half_even_scaled(F.col("max")).alias("max"),
    ).orderBy("categoria")


def price_counts(productos: DataFrame) -> DataFrame:
    """(categoria, precio, veces): the price distribution of each category.

    Prices are decimals with two places, so a category's distinct prices are
    far fewer than its products.  Statistics that need whole distributions
    work from this pre-aggregate, built with a map-side partial step.
    """
    return (
        _keyed(productos)
        .filter(F.col("precio").isNotNull())
        .groupBy("categoria", F.col("precio").cast("double").alias("precio"))
        .agg(F.count(F.lit(1)).alias("veces"))
    )


def price_boxplot_stats(productos: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of the prices of each category.

    Quartiles interpolate linearly between order statistics (position
    p * (n - 1)).  They are computed by the exact `percentile` aggregate over
    (price, frequency) pairs, so each category's state is its distinct prices,
    not its rows.  Whiskers reach the farthest price within 1.5 IQR of the box
    and never retreat inside it.
    """
    counts = price_counts(productos)
    quart = counts.groupBy("categoria").agg(
        F.sum("veces").alias("n"),
        F.percentile(F.col("precio"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("veces")).alias("q"),
    ).select(
        "categoria",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("mediana"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        "categoria",
        "n",
        "q1",
        "mediana",
        "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_hi"),
    )
    j = counts.join(fences, "categoria")
    p = F.col("precio")
    per_cat = j.groupBy("categoria", "n", "q1", "mediana", "q3").agg(
        F.min(F.when(p >= F.col("_lo"), p)).alias("_wlo"),
        F.max(F.when(p <= F.col("_hi"), p)).alias("_whi"),
    )
    whiskers = per_cat.select(
        "categoria",
        "n",
        "q1",
        "mediana",
        "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("bigote_inferior"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("bigote_superior"),
    )
    outl = counts.join(whiskers.select("categoria", "bigote_inferior", "bigote_superior"), "categoria")
    out_counts = outl.groupBy("categoria").agg(
        F.sum(
            F.when((p < F.col("bigote_inferior")) | (p > F.col("bigote_superior")), F.col("veces")).otherwise(0)
        ).alias("atipicos")
    )
    return whiskers.join(out_counts, "categoria").select(
        "categoria",
        F.col("n").cast("long").alias("n"),
        "q1",
        "mediana",
        "q3",
        "bigote_inferior",
        "bigote_superior",
        F.col("atipicos").cast("long").alias("atipicos"),
    )


def price_histogram(productos: DataFrame, bins: int = 15) -> DataFrame:
    """Counts of all non-NULL prices in `bins` equal-width bins from min to max.

    Edges are lo + i * ((hi - lo) / bins); bin b holds e(b-1) <= x < e(b), the
    last bin also holds hi.  A constant column is widened by 0.5 each way and
    an empty one spans 0 to 1.  The one-row range is joined to every price
    (a one-row broadcast), prices are counted per bin with a partial
    aggregate, and the full list of bins is generated from the range so empty
    bins are kept.
    """
    x = F.col("precio").cast("double")
    prices = productos.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = prices.agg(F.min("x").alias("_min"), F.max("x").alias("_max")).select(
        F.when(F.col("_min").isNull(), F.lit(0.0))
        .when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
        .otherwise(F.col("_min"))
        .alias("lo"),
        F.when(F.col("_max").isNull(), F.lit(1.0))
        .when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
        .otherwise(F.col("_max"))
        .alias("hi"),
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = rng.select(
        "lo",
        "hi",
        F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: i * step + F.col("lo")).alias("inner"),
    )
    binned = prices.crossJoin(F.broadcast(edges)).select(
        (F.size(F.filter("inner", lambda e: e <= F.col("x"))) + F.lit(1)).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("frecuencia"))
    all_bins = edges.select(
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    ).select(
        F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1) * step + F.col("lo")).alias("desde"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("bin") * step + F.col("lo")).alias("hasta"),
    )
    # Both sides hold at most `bins` rows.
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select("bin", "desde", "hasta", F.coalesce(F.col("frecuencia"), F.lit(0).cast("long")).alias("frecuencia"))
        .orderBy("bin")
    )


def stock_by_category(productos: DataFrame) -> DataFrame:
    """Total stock per category (NULL categories left out, all-NULL stock is 0)."""
    return (
        _keyed(productos)
        .groupBy("categoria")
        .agg(F.coalesce(F.sum(F.col("stock").cast("long")), F.lit(0).cast("long")).alias("stock"))
        .orderBy("categoria")
    )


def stock_price_pairs(productos: DataFrame) -> DataFrame:
    """The scatter plot's points: one per product with both stock and price."""
    return productos.filter(F.col("stock").isNotNull() & F.col("precio").isNotNull()).select(
        "id", "stock", F.col("precio").cast("double").alias("precio")
    )


def sampled_stock_price_pairs(productos: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each scatter point kept independently with probability `fraction`.

    The draw is a hash of the product id and the seed, not a per-partition
    random stream, so the same seed gives the same sample however the table is
    split, and a retried task draws the same rows.
    """
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(
        float(1 << 53)
    )
    return stock_price_pairs(productos).filter(u < F.lit(fraction))


def sales_by_category(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Transactions, units and revenue per category over sales with a known product."""
    d = sales_with_category(ventas, productos, "cantidad", "total").filter(F.col("categoria").isNotNull())
    agg = d.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        F.coalesce(F.sum(F.col("cantidad").cast("long")), F.lit(0).cast("long")).alias("cantidad"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("_total"),
    )
    return agg.select(
        "categoria",
        "num_transacciones",
        "cantidad",
        round_half_even_scaled(F.col("_total").cast("double")).alias("total"),
    ).orderBy("categoria")
