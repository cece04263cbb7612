"""Structured Streaming jobs over the sales and price-request feeds.

Sources are file streams read with the declared schema, in arrival (file)
order.  Every job keeps its progress in a checkpoint folder, so a stop and a
restart continue where the previous run ended.  Sinks are idempotent: a
micro-batch writes to its own `lote=<batch id>` folder in overwrite mode (a
batch replayed after a failure replaces what that batch wrote instead of
duplicating it), and whole-result sinks write each batch's full result to
its own folder, the newest being the current result.

Repeated deliveries of a sale id are removed by the stream's own
deduplication state (ids have no event-time bound on how late a copy can
arrive, so the state keeps every id seen; on a cluster this state belongs in
the RocksDB state store).  Late sales are never dropped: no watermark filters
them out, and month and category aggregates keep every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.columns import mean_from_exact_sum, month_start
from almacen.operators import pricing
from almacen.plans import loading
from almacen.schemas import TABLES


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files, oldest file first.

    `path` is a folder that receives the table's files, or a single stored
    file (read as a one-file stream).
    """
    r = spark.readStream.schema(TABLES[table].struct())
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if path.rstrip("/").endswith(".parquet"):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # A glob that matches exactly the one file; the stream's base is its folder.
        return r.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return r.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _overwrite_result(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/lote={batch_id}")

    return sink


def _latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The full result written by the newest batch of a whole-result sink."""
    all_batches = spark.read.parquet(path)
    newest = all_batches.agg(F.max("lote").alias("lote"))
    return all_batches.join(F.broadcast(newest), "lote").drop("lote")


def _per_batch(path: str, transform=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/lote={batch_id}")

    return sink


# ---------------------------------------------------------------- sales


def monthly_sales_stream(spark: SparkSession, source: str, run: str, files_per_batch: int | None = None) -> DataFrame:
    """Running sales count and revenue per calendar month from the sales stream."""
    s = read_stream(spark, source, "ventas", files_per_batch).dropDuplicates(["id"])
    s = s.filter(F.col("fecha_venta").isNotNull())
    agg = s.groupBy(month_start("fecha_venta").alias("mes")).agg(
        F.count(F.lit(1)).alias("total_ventas"), F.sum("total").cast("decimal(20,2)").alias("ingresos")
    )
    _run(
        agg.writeStream.outputMode("complete").foreachBatch(_overwrite_result(f"{run}/ventas_por_mes")),
        f"{run}/checkpoint",
    )
    return _latest_result(spark, f"{run}/ventas_por_mes")


def category_sales_stream(
    spark: SparkSession, source: str, productos: DataFrame, run: str, files_per_batch: int | None = None
) -> DataFrame:
    """Category sales summary maintained from the sales stream joined to the product table.

    The stream keeps running totals per (category, customer email); that grain
    makes the distinct-customer count exact.  The summary per category is a
    batch aggregate over the written grain table.
    """
    s = read_stream(spark, source, "ventas", files_per_batch).dropDuplicates(["id"])
    s = s.filter(F.col("producto_id").isNotNull())
    p = productos.select(F.col("id").alias("producto_id"), "categoria")
    j = s.join(p, "producto_id", "inner")
    grain = j.groupBy("categoria", "cliente_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("cantidad").cast("long")).alias("unidades"),
        F.sum("total").alias("ingresos"),
        F.count("total").alias("n_total"),
    )
    _run(
        grain.writeStream.outputMode("complete").foreachBatch(_overwrite_result(f"{run}/por_cliente")),
        f"{run}/checkpoint",
    )
    g = _latest_result(spark, f"{run}/por_cliente")
    agg = g.groupBy("categoria").agg(
        F.sum("n").cast("long").alias("total_ventas"),
        F.sum("unidades").cast("long").alias("unidades_vendidas"),
        F.sum("ingresos").cast("decimal(20,2)").alias("ingresos_totales"),
        F.sum("n_total").alias("_n"),
        F.count("cliente_email").alias("clientes_unicos"),
    )
    return agg.select(
        "categoria",
        "total_ventas",
        "unidades_vendidas",
        "ingresos_totales",
        mean_from_exact_sum(F.col("ingresos_totales"), F.col("_n")).alias("ticket_promedio"),
        "clientes_unicos",
    )


def ventas_stream_ingest(
    spark: SparkSession, source: str, product_ids: DataFrame, run: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the sales stream into the sales table, quarantining rejected rows.

    Each id is written once across batches and restarts; rows are checked with
    the sales loader's rules against the accepted product ids.
    """
    s = read_stream(spark, source, "ventas", files_per_batch).dropDuplicates(["id"])
    spec = TABLES["ventas"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        flagged = loading.flag_ventas(batch, product_ids).persist()
        try:
            loading.conform(flagged.filter(F.col("regla").isNull()), spec).write.mode("overwrite").parquet(
                f"{run}/ventas/lote={batch_id}"
            )
            flagged.filter(F.col("regla").isNotNull()).write.mode("overwrite").parquet(
                f"{run}/cuarentena/ventas/lote={batch_id}"
            )
        finally:
            flagged.unpersist()

    _run(s.writeStream.foreachBatch(sink), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/ventas").select(*spec.names)


# ---------------------------------------------------------------- price requests


def solicitudes_stream_scoring(
    spark: SparkSession, source: str, run: str, files_per_batch: int | None = None
) -> DataFrame:
    """Score price requests as they arrive; one result row per request.

    Bad requests become status rows.  Each micro-batch is scored as a whole
    (so the few bodies Spark's parser rejects get the Arrow-batched fallback)
    and written to its own folder.
    """
    s = read_stream(spark, source, "solicitudes_precio", files_per_batch)
    _run(s.writeStream.foreachBatch(_per_batch(f"{run}/resultados", pricing.score_requests)), f"{run}/checkpoint")
    cols = ["id", "status", "error", "precio_predicho", "confianza", "categoria_base", "factor_stock", "modelo_version"]
    return spark.read.parquet(f"{run}/resultados").select(*cols)
