"""What customers bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.operators.reports import normalized_email
from almacen.sources.workspace import new_run_folder

# Products of a basket that are paired with the basket in one row.
PART = 512
# Pairs that a task counts, and products of a popular product's customers that one of its shares holds.
PAIRS_PER_TASK, SHARE = 1 << 20, 1 << 20


def purchases(ventas: DataFrame, productos: DataFrame) -> DataFrame:
    """(cliente, producto_id) once for each product of the catalog that a customer bought.

    A customer is an e-mail as `normalized_email` writes it; sales without one
    or without a known product are left out.
    """
    named = ventas.filter(F.col("producto_id").isNotNull() & F.col("cliente_email").isNotNull())
    rows = named.select(normalized_email(F.col("cliente_email")).alias("cliente"), "producto_id").filter(F.col("cliente") != "")
    return rows.distinct().join(productos.select(F.col("id").alias("producto_id")), "producto_id", "left_semi")


def bought_together(ventas: DataFrame, productos: DataFrame, k: int = 5, part: int = PART, pairs_per_task: int = PAIRS_PER_TASK, share: int = SHARE) -> DataFrame:
    """For every product the k others that most of its customers also bought, ties by smaller id.

    Columns: producto_id, rango (from 1), otro_id, clientes.

    A basket of n products holds about n * n pairs.  They are not shuffled one
    by one: each product gets the baskets it is in, and its pairs are made,
    counted and ranked where these arrive, in as many tasks as the number of
    pairs asks for.  A large basket is dealt out in parts of its products, and a
    product in very many baskets has several tasks, each for a share of the
    other products.
    """
    spark = ventas.sparkSession
    path = new_run_folder(spark, "cestas")
    purchases(ventas, productos).groupBy("cliente").agg(F.collect_list("producto_id").alias("cesta")).select("cesta", F.size("cesta").cast("long").alias("n")).write.parquet(path)
    baskets = spark.read.parquet(path).filter("n > 1")
    tasks = 1 + (baskets.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0) // pairs_per_task

    path = new_run_folder(spark, "populares")
    popular = baskets.select(F.explode("cesta").alias("producto_id"), "n").groupBy("producto_id").agg(F.ceil(F.sum("n") / share).cast("int").alias("partes"))
    popular.filter("partes > 1").write.parquet(path)
    popular = spark.read.schema("producto_id long, partes int").parquet(path)

    large = baskets.filter(F.col("n") > part).select("cesta", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"), F.lit(part))).alias("desde")).repartition(tasks)
    own = baskets.filter(F.col("n") <= part).select("cesta", F.col("cesta").alias("propios")).unionByName(large.select("cesta", F.slice("cesta", F.col("desde"), part).alias("propios")))
    met = own.select(F.explode("propios").alias("producto_id"), "cesta").join(F.broadcast(popular), "producto_id", "left")
    shares = F.explode(F.sequence(F.lit(0), F.coalesce("partes", F.lit(1)) - 1)).alias("parte")
    others = F.when(F.col("partes").isNull(), F.col("cesta")).otherwise(F.filter("cesta", lambda q: F.pmod(F.xxhash64(q), F.col("partes")) == F.col("parte")))
    sent = met.select("producto_id", "cesta", "partes", shares).select("producto_id", "parte", others.alias("otros")).repartition(tasks, "producto_id", "parte")
    counts = sent.select("producto_id", "parte", F.explode("otros").alias("otro_id")).filter("otro_id != producto_id").groupBy("producto_id", "parte", "otro_id").agg(F.count("*").alias("clientes"))

    def best(rows: DataFrame, *group: str) -> DataFrame:
        ranked = Window.partitionBy(*group).orderBy(F.desc("clientes"), "otro_id")
        return rows.withColumn("rango", F.row_number().over(ranked)).filter(F.col("rango") <= k)

    return best(best(counts, "producto_id", "parte").drop("rango"), "producto_id").select("producto_id", "rango", "otro_id", "clientes")
