"""Streams: a stop and restart over an arriving feed gives the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from almacen.operators import reports
from almacen.plans import loading
from almacen.streaming import jobs
from compare import assert_same_rows


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """The sales and request tables cut into six arrival-ordered parts each."""
    folder = os.path.join(data_root, "sf0.01")
    out = {}
    for table in ("ventas", "solicitudes_precio"):
        # Row positions follow file order: increasing within a file split, splits in order.
        src = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).withColumn(
            "_pos", F.monotonically_increasing_id()
        )
        bounds = src.agg(F.min("_pos"), F.max("_pos")).collect()[0]
        lo, hi = bounds[0], bounds[1] + 1
        step = (hi - lo) // 6 + 1
        out[table] = (src, [(lo + i * step, lo + (i + 1) * step) for i in range(6)])
    return folder, out


def wave(spark, target, chunks, lo, hi, table):
    src, cuts = chunks
    target.mkdir(exist_ok=True)
    for i in range(lo, hi):
        a, b = cuts[i]
        part = src.filter((F.col("_pos") >= a) & (F.col("_pos") < b)).drop("_pos")
        part.coalesce(1).write.parquet(str(target / f"parte={i:03d}"))


def test_monthly_stream_restart(spark, arrivals, tmp_path):
    folder, feeds = arrivals
    chunks = feeds["ventas"]
    src = tmp_path / "ventas"
    wave(spark, src, chunks, 0, 3, "ventas")
    run = str(tmp_path / "run")
    first = jobs.monthly_sales_stream(spark, str(src) + "/*", run, files_per_batch=1)
    assert first.count() > 0
    wave(spark, src, chunks, 3, 6, "ventas")
    final = jobs.monthly_sales_stream(spark, str(src) + "/*", run, files_per_batch=1)
    v = spark.read.parquet(os.path.join(folder, "ventas.parquet"))
    batch = (
        reports.distinct_sales(v.filter(F.col("fecha_venta").isNotNull()))
        .groupBy(F.trunc(F.col("fecha_venta").cast("date"), "month").cast("timestamp_ntz").alias("mes"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").cast("decimal(20,2)").alias("i"))
    )
    assert_same_rows(final.collect(), batch.collect())


def test_ingest_stream_restart_writes_each_id_once(spark, arrivals, tmp_path):
    folder, feeds = arrivals
    chunks = feeds["ventas"]
    src = tmp_path / "ventas"
    wave(spark, src, chunks, 0, 2, "ventas")
    run = str(tmp_path / "run")
    productos, _ = loading.load_productos(spark, spark.read.parquet(os.path.join(folder, "productos.parquet")), str(tmp_path / "p"))
    ids = productos.select("id")
    jobs.ventas_stream_ingest(spark, str(src) + "/*", ids, run, files_per_batch=2)
    wave(spark, src, chunks, 2, 6, "ventas")
    final = jobs.ventas_stream_ingest(spark, str(src) + "/*", ids, run, files_per_batch=2)
    assert final.groupBy("id").count().filter("count > 1").count() == 0
    batch, _ = loading.load_ventas(spark, spark.read.parquet(os.path.join(folder, "ventas.parquet")), ids, str(tmp_path / "b"))
    assert_same_rows(final.collect(), batch.collect())


def test_category_stream_equals_batch_summary(spark, arrivals, tmp_path):
    folder, feeds = arrivals
    chunks = feeds["ventas"]
    src = tmp_path / "ventas"
    wave(spark, src, chunks, 0, 6, "ventas")
    p = spark.read.parquet(os.path.join(folder, "productos.parquet"))
    got = jobs.category_sales_stream(spark, str(src) + "/*", p, str(tmp_path / "run"), files_per_batch=2)
    exp = reports.category_sales_summary(spark.read.parquet(os.path.join(folder, "ventas.parquet")), p)
    assert_same_rows(got.collect(), exp.collect())
