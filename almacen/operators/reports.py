"""Sales reports: catalog, category statistics, sales detail and summaries,
product rankings, monthly sales and the dashboard.

Every function takes DataFrames and returns a lazy DataFrame.  A sale is a
`ventas` row counted once per distinct id: the sales feed may deliver the same
row twice, and such copies are identical, so deduplicating on `id` alone is
exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import (
    mean_from_exact_sum,
    money_sum,
    month_start,
    ntz_literal,
    thousands_money_text,
    two_decimals_text,
)
from almacen.sources.workspace import new_run_folder

# Tasks that compare the sales of one split of the files, which are compressed there.
TASKS_PER_SPLIT = 8
SALE_COLUMNS = [
    "id",
    "producto_id",
    "cantidad",
    "precio_unitario",
    "total",
    "fecha_venta",
    "cliente_nombre",
    "cliente_email",
]


def distinct_sales(ventas: DataFrame, columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """One row per sale id, with the given columns, `id` among them.

    Rows that share an id are copies, so distinct rows are distinct ids.  Unlike
    keeping the first row of each id, this is a hash aggregate for any column
    type; no sort of the whole table is needed.
    """
    return ventas.select(*columns).distinct()


def dealt_by_id(ventas: DataFrame) -> DataFrame:
    """The rows of a stored table, those of an id together, in more parts the larger the table is.

    A task that removes copies holds the sales it compares, so on a large table
    parts of a fixed number would outgrow its memory.  A small table stays as it is.
    """
    tasks = TASKS_PER_SPLIT * ventas.rdd.getNumPartitions()
    return ventas.repartition(tasks, "id") if tasks > int(ventas.sparkSession.conf.get("spark.sql.shuffle.partitions")) else ventas


# ---------------------------------------------------------------- lookups


def sales_for_customer(ventas: DataFrame, email: str) -> DataFrame:
    """All sales whose copied customer email equals `email` exactly."""
    return distinct_sales(ventas.filter(F.col("cliente_email") == F.lit(email)))


def sales_for_product(ventas: DataFrame, producto_id: int) -> DataFrame:
    """All sales of one product.

    The filter is applied before deduplication, so it reaches the Parquet scan
    and only that product's rows are shuffled.
    """
    return distinct_sales(ventas.filter(F.col("producto_id") == F.lit(producto_id)))


def sales_in_period(ventas: DataFrame, desde: dt.datetime, hasta: dt.datetime) -> DataFrame:
    """All sales with desde <= fecha_venta < hasta, by the sale's own date."""
    ts = F.col("fecha_venta")
    return distinct_sales(
        ventas.filter((ts >= ntz_literal(desde)) & (ts < ntz_literal(hasta)))
    )


def products_in_category(productos: DataFrame, categoria: str) -> DataFrame:
    """All products whose category text equals `categoria` exactly."""
    return productos.filter(F.col("categoria") == F.lit(categoria))


def most_frequent_email(ventas: DataFrame) -> DataFrame:
    """One-row frame with the most frequent non-NULL sale email (ties: smallest text)."""
    counts = (
        distinct_sales(ventas.filter(F.col("cliente_email").isNotNull()), ["id", "cliente_email"])
        .groupBy("cliente_email")
        .count()
    )
    return counts.orderBy(F.desc("count"), F.asc("cliente_email")).limit(1).select("cliente_email")


# ---------------------------------------------------------------- catalog


def product_catalog(productos: DataFrame) -> DataFrame:
    """Every product, newest first (ties by id)."""
    return productos.select("id", "nombre", "categoria", "precio", "stock", "fecha_creacion").orderBy(
        F.desc_nulls_last("fecha_creacion"), F.asc("id")
    )


def category_product_stats(productos: DataFrame) -> DataFrame:
    """Price and stock statistics per category text, NULL being one group."""
    agg = productos.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("total_productos"),
        F.sum("precio").alias("_sum_precio"),
        F.count("precio").alias("_n_precio"),
        F.min("precio").alias("precio_minimo"),
        F.max("precio").alias("precio_maximo"),
        F.sum(F.col("stock").cast("long")).alias("stock_total"),
    )
    return agg.select(
        "categoria",
        "total_productos",
        mean_from_exact_sum(F.col("_sum_precio"), F.col("_n_precio")).alias("precio_promedio"),
        "precio_minimo",
        "precio_maximo",
        "stock_total",
    ).orderBy(F.desc("total_productos"), F.asc_nulls_first("categoria"))


# ---------------------------------------------------------------- sales


def sales_detail(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Each sale with its product's name and category and a recomputed subtotal.

    Inner join: sales with a NULL or unknown product are absent.  The join is
    left to the planner: the product side is broadcast when its measured size
    is under the broadcast threshold, and otherwise a sort-merge join with
    adaptive skew splitting takes the hot product.
    """
    p = productos.select(
        F.col("id").alias("_pid"), F.col("nombre").alias("producto_nombre"), "categoria"
    )
    s = distinct_sales(dealt_by_id(ventas.filter(F.col("producto_id").isNotNull())))
    j = s.join(p, s["producto_id"] == p["_pid"], "inner")
    return j.select(
        F.col("id").alias("venta_id"),
        "fecha_venta",
        "cliente_nombre",
        "cliente_email",
        "producto_nombre",
        "categoria",
        "cantidad",
        "precio_unitario",
        "total",
        (F.col("precio_unitario") * F.col("cantidad")).alias("subtotal_calculado"),
    )


def sales_with_category(ventas: DataFrame, productos: DataFrame, *columns: str) -> DataFrame:
    """Each sale of a known product: its id, the given sale columns and the product's category.

    Only these columns are read and shuffled.
    """
    s = distinct_sales(ventas.filter(F.col("producto_id").isNotNull()), ["id", "producto_id", *columns])
    p = productos.select(F.col("id").alias("producto_id"), "categoria")
    return s.join(p, "producto_id").select("id", *columns, "categoria")


def _sales_by_product_and_email(ventas: DataFrame) -> DataFrame:
    """Sales pre-aggregated to (producto_id, cliente_email).

    Copies are removed first by a hash aggregate on the sale id (unique per
    sale, so no task gets more than its share); the pair-level aggregate then
    combines map-side before its shuffle, so a hot product or a hot customer
    reaches the shuffle as one partial row per task.  The join to products
    that follows sees at most one row per pair.
    """
    columns = ["id", "producto_id", "cliente_email", "cantidad", "total"]
    s = distinct_sales(ventas.filter(F.col("producto_id").isNotNull()), columns)
    return s.groupBy("producto_id", "cliente_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("cantidad").cast("long")).alias("unidades"),
        F.sum("total").alias("ingresos"),
        F.count("total").alias("n_total"),
    )


def category_sales_summary(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Sales, units, revenue, mean ticket and distinct customers per category."""
    pairs = _sales_by_product_and_email(ventas)
    p = productos.select(F.col("id").alias("producto_id"), "categoria")
    j = pairs.join(p, "producto_id", "inner")
    agg = j.groupBy("categoria").agg(
        F.sum("n").alias("total_ventas"),
        F.sum("unidades").alias("unidades_vendidas"),
        F.sum("ingresos").cast("decimal(20,2)").alias("ingresos_totales"),
        F.sum("n_total").alias("_n_total"),
        F.count_distinct("cliente_email").alias("clientes_unicos"),
    )
    return agg.select(
        "categoria",
        F.col("total_ventas").cast("long").alias("total_ventas"),
        F.col("unidades_vendidas").cast("long").alias("unidades_vendidas"),
        "ingresos_totales",
        mean_from_exact_sum(F.col("ingresos_totales"), F.col("_n_total")).alias("ticket_promedio"),
        "clientes_unicos",
    ).orderBy(F.desc_nulls_first("ingresos_totales"), F.asc_nulls_first("categoria"))


def sales_per_product(ventas: DataFrame) -> DataFrame:
    """Units, revenue and sale count per product id, aggregated before any join.

    The map-side partial aggregate collapses the hot product to one row per
    task, so the join that follows is not skewed.
    """
    return (
        distinct_sales(ventas.filter(F.col("producto_id").isNotNull()), ["id", "producto_id", "cantidad", "total"])
        .groupBy("producto_id")
        .agg(
            F.sum(F.col("cantidad").cast("long")).alias("total_vendido"),
            money_sum("total").alias("ingresos_generados"),
            F.count(F.lit(1)).alias("numero_transacciones"),
        )
    )


def product_sales_ranking_unordered(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    per = sales_per_product(ventas)
    p = productos.select("id", "nombre", "categoria", "precio", "stock")
    j = p.join(per, p["id"] == per["producto_id"], "left")
    return j.select(
        "id",
        "nombre",
        "categoria",
        "precio",
        "stock",
        F.coalesce(F.col("total_vendido"), F.lit(0).cast("long")).alias("total_vendido"),
        F.coalesce(F.col("ingresos_generados"), F.lit(0).cast("decimal(20,2)")).alias("ingresos_generados"),
        F.coalesce(F.col("numero_transacciones"), F.lit(0).cast("long")).alias("numero_transacciones"),
    )


def _rank_order():
    return [F.desc("total_vendido"), F.asc("id")]


def product_sales_ranking(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Every product with units, revenue and sale count, ranked by units then id."""
    return product_sales_ranking_unordered(ventas, productos).orderBy(*_rank_order())


def top_products(ventas: DataFrame, productos: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units; planned as a top-k, not a full sort."""
    return product_sales_ranking_unordered(ventas, productos).orderBy(*_rank_order()).limit(k)


def top_products_brief(ventas: DataFrame, productos: DataFrame, k: int = 5) -> DataFrame:
    """Name, units and revenue of the k best-selling products, in rank order."""
    return top_products(ventas, productos, k).select("nombre", "total_vendido", "ingresos_generados")


def trailing_year_cutoff(as_of: dt.date | None) -> Column:
    """Midnight of `as_of` minus 12 calendar months (today when `as_of` is None)."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.add_months(day, -12).cast("timestamp_ntz")


def monthly_sales(ventas: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Sales count and revenue per month since the trailing-year cutoff, oldest first.

    The cutoff is a constant, so the filter reaches the Parquet scan and is
    applied before the deduplicating shuffle.
    """
    recent = ventas.filter(F.col("fecha_venta") >= trailing_year_cutoff(as_of))
    return (
        distinct_sales(recent)
        .groupBy(month_start("fecha_venta").alias("mes"))
        .agg(F.count(F.lit(1)).alias("total_ventas"), money_sum("total").alias("ingresos"))
        .orderBy(F.asc("mes"))
    )


def dashboard(ventas: DataFrame, productos: DataFrame, as_of: dt.date | None = None, now=None) -> DataFrame:
    """One row: trailing-year monthly sales and the five best sellers, plus the run time.

    Both parts are small (at most 13 months and 5 products) and are folded into
    sorted arrays; the two one-row frames are joined on a constant key, and an
    empty input gives empty arrays.
    """
    months = monthly_sales(ventas, as_of).agg(
        F.coalesce(
            F.array_sort(F.collect_list(F.struct("mes", "total_ventas", "ingresos"))),
            F.array().cast("array<struct<mes:timestamp_ntz,total_ventas:bigint,ingresos:decimal(20,2)>>"),
        ).alias("ventas_por_mes")
    )
    ranked = top_products(ventas, productos, 5).select(
        F.struct(
            F.struct(F.col("total_vendido") * F.lit(-1), F.col("id")).alias("k"),
            F.struct("nombre", "total_vendido", "ingresos_generados").alias("v"),
        ).alias("e")
    )
    top = ranked.agg(F.array_sort(F.collect_list("e")).alias("es")).select(
        F.transform("es", lambda e: e["v"]).alias("top_productos")
    )
    generado = F.localtimestamp() if now is None else ntz_literal(now)
    return months.join(top, how="cross").select("ventas_por_mes", "top_productos", generado.alias("generado"))


def sales_totals(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Sale count, revenue and mean ticket over sales with a known product."""
    agg = sales_with_category(ventas, productos, "total").agg(
        F.count(F.lit(1)).alias("ventas"),
        F.coalesce(money_sum("total"), F.lit(0).cast("decimal(20,2)")).alias("ingresos"),
        F.sum("total").alias("_s"),
        F.count("total").alias("_n"),
    )
    ticket = mean_from_exact_sum(F.col("_s"), F.col("_n"))
    return agg.select(
        "ventas",
        "ingresos",
        ticket.alias("ticket_promedio"),
        thousands_money_text(F.col("ingresos")).alias("ingresos_texto"),
        two_decimals_text(ticket).alias("ticket_texto"),
    )


def customer_purchase_summary(ventas: DataFrame) -> DataFrame:
    """Purchase history per copied customer email (exact text; NULL emails left out).

    Copies are removed by the sale id, then every measure aggregates map-side
    before shuffling; the distinct product count is planned as an aggregate on
    (email, product) followed by one on the email, so a customer with a huge
    share of the sales is never gathered into one task.
    """
    s = distinct_sales(dealt_by_id(ventas.filter(F.col("cliente_email").isNotNull())))
    return s.groupBy("cliente_email").agg(
        F.count(F.lit(1)).alias("ventas"),
        F.sum(F.col("cantidad").cast("long")).alias("unidades"),
        money_sum("total").alias("gasto"),
        F.min("fecha_venta").alias("primera"),
        F.max("fecha_venta").alias("ultima"),
        F.count_distinct("producto_id").alias("productos"),
    )


def sale_total_mismatch(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Sales whose stored total differs from unit price times quantity.

    The few that differ are picked before copies are removed.
    """
    subtotal = F.col("precio_unitario") * F.col("cantidad")
    d = sales_with_category(ventas.filter(F.col("total") != subtotal), productos, "precio_unitario", "cantidad", "total")
    return d.select(
        F.col("id").alias("venta_id"),
        "total",
        subtotal.alias("subtotal_calculado"),
        (F.col("total") - subtotal).cast("decimal(22,2)").alias("diferencia"),
    )


def monthly_category_revenue(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """Sales, units and revenue per calendar month and category over the whole history."""
    d = sales_with_category(ventas.filter(F.col("fecha_venta").isNotNull()), productos, "fecha_venta", "cantidad", "total")
    return d.groupBy(month_start("fecha_venta").alias("mes"), "categoria").agg(
        F.count(F.lit(1)).alias("ventas"),
        F.sum(F.col("cantidad").cast("long")).alias("unidades"),
        money_sum("total").alias("ingresos"),
    )


def category_coverage(categorias: DataFrame, productos: DataFrame) -> DataFrame:
    """Every registered category with the products and stock filed exactly under its name."""
    per_cat = productos.filter(F.col("categoria").isNotNull()).groupBy("categoria").agg(
        F.count(F.lit(1)).alias("productos"),
        F.sum(F.col("stock").cast("long")).alias("stock_total"),
    )
    c = categorias.select("id", "nombre", "activa")
    j = c.join(per_cat, c["nombre"] == per_cat["categoria"], "left")
    return j.select(
        "id",
        "nombre",
        "activa",
        F.coalesce(F.col("productos"), F.lit(0).cast("long")).alias("productos"),
        F.coalesce(F.col("stock_total"), F.lit(0).cast("long")).alias("stock_total"),
    )


def category_reconciliation(productos: DataFrame, categorias: DataFrame) -> DataFrame:
    """Product category texts that name no registered category, with product counts."""
    per_cat = productos.filter(F.col("categoria").isNotNull()).groupBy("categoria").agg(
        F.count(F.lit(1)).alias("productos")
    )
    names = categorias.select(F.col("nombre").alias("categoria"))
    return per_cat.join(names, "categoria", "left_anti")


def normalized_email(c: Column) -> Column:
    """Lower case, without Unicode white space at either end."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def customer_email_reconciliation(ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Sale emails (trimmed, lower-cased) that match no registered customer email."""
    s = distinct_sales(ventas.filter(F.col("cliente_email").isNotNull()), ["id", "cliente_email", "fecha_venta"]).select(
        "id", normalized_email(F.col("cliente_email")).alias("email"), "fecha_venta"
    )
    per_email = s.groupBy("email").agg(
        F.count(F.lit(1)).alias("ventas"),
        F.min("fecha_venta").alias("primera"),
        F.max("fecha_venta").alias("ultima"),
    )
    known = clientes.filter(F.col("email").isNotNull()).select(normalized_email(F.col("email")).alias("email"))
    return per_email.join(known, "email", "left_anti")


def reloaded_duplicates(df: DataFrame, content_columns: list[str]) -> DataFrame:
    """Rows equal in every content column (NULL equal to NULL) under different ids.

    One row per non-original member of each group: id and the group's smallest
    id.  Rows may come repeatedly.  A hash of the content, which is all that most
    rows send, finds those that may have an equal; only these are written, grouped by
    their content (partial aggregation first, so a large group is not gathered in
    one task) and joined back, with NULL-safe equality.  No pairs are generated.
    """
    rows = df.select("id", *content_columns, F.xxhash64(*content_columns).alias("_hash"))
    several = rows.groupBy("_hash").agg(F.min("id").alias("_first"), F.max("id").alias("_last")).filter("_first < _last").select("_hash")
    path = new_run_folder(df.sparkSession, "repetidos")
    rows.join(several, "_hash", "left_semi").select("id", *content_columns).distinct().write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    groups = (
        rows.groupBy(*content_columns)
        .agg(F.min("id").alias("original_id"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    g = groups.select("original_id", *[F.col(c).alias(f"_g_{c}") for c in content_columns])
    cond = [rows[c].eqNullSafe(g[f"_g_{c}"]) for c in content_columns]
    j = rows.join(g, cond, "inner")
    return j.filter(F.col("id") != F.col("original_id")).select("id", "original_id")


def reloaded_sale_duplicates(ventas: DataFrame) -> DataFrame:
    """Sales loaded twice under different ids: equal in every column but the id."""
    return reloaded_duplicates(ventas, SALE_COLUMNS[1:])


PRODUCT_CONTENT = [
    "nombre",
    "categoria",
    "precio",
    "stock",
    "descripcion",
    "fecha_creacion",
    "fecha_actualizacion",
]


def reloaded_product_duplicates(productos: DataFrame) -> DataFrame:
    """Products loaded twice under different ids: equal in every column but the id."""
    return reloaded_duplicates(productos, PRODUCT_CONTENT)
