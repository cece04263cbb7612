"""Writing store data out: JSON report exports, a lookup-friendly layout,
timestamped backups and appends.

Every writer takes its destination folder as an argument and returns the
written data read back, so a caller can check what was stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almacen.functions.columns import month_start, ntz_literal

ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines with every field present: NULL is written as null, never omitted."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", ISO_TS)
        .option("timestampFormat", ISO_TS)
        .json(path)
    )


def json_export(spark: SparkSession, report: DataFrame, path: str, now: dt.datetime | None = None) -> DataFrame:
    """Export a report as JSON lines plus a manifest with generation time and row count.

    The row count is observed while the rows are written, in the same job.
    Returns the exported rows read back with the report's schema.
    """
    generado = now or dt.datetime.now()
    obs = Observation()
    write_json_lines(report.observe(obs, F.count(F.lit(1)).alias("filas")), f"{path}/filas")
    filas = obs.get["filas"]
    manifest = spark.range(1).select(
        ntz_literal(generado).alias("generado"), F.lit(filas).cast("long").alias("filas")
    )
    write_json_lines(manifest, f"{path}/manifiesto")
    return spark.read.schema(report.schema).option("timestampNTZFormat", ISO_TS).json(f"{path}/filas")


def clustered_write(spark: SparkSession, ventas: DataFrame, productos: DataFrame, path: str, buckets: int = 16) -> DataFrame:
    """Write sales by month (files bucketed by product, sorted by email) and products by category.

    Sales are partitioned by the month of `fecha_venta`, so a filter on the
    month reads only that month's folder; within it, rows are bucketed by
    `producto_id` and sorted by `cliente_email`, so a product lookup reads few row
    groups.  A file holds e-mails from A to Z, so their range tells little; Bloom
    filters let a customer lookup pass over row groups without that e-mail.  NULL months get their own folder.  Products
    are partitioned by `grupo`, their category with a mark in front, so that a
    NULL and an empty category stay apart; `categoria` itself is in the files.  The tables are registered as external tables over `path`, so
    readers see the bucketing.  Returns the written sales read back.
    """
    suffix = uuid.uuid4().hex[:10]
    # Range-partitioning on (month, product, email) gives each writing task a
    # contiguous slice, so it writes few files; the email in the range key
    # splits the hot product's months over several tasks.
    sales = ventas.withColumn("mes", month_start("fecha_venta").cast("date")).repartitionByRange(
        "mes", "producto_id", "cliente_email"
    )
    sales_table = f"ventas_por_mes_{suffix}"
    (
        sales.write.mode("errorifexists")
        .partitionBy("mes")
        .bucketBy(buckets, "producto_id")
        .sortBy("cliente_email")
        .option("parquet.bloom.filter.enabled#cliente_email", "true")
        # Filters as large as the e-mails of a row group need, not of the greatest size.
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option("path", f"{path}/ventas")
        .format("parquet")
        .saveAsTable(sales_table)
    )
    (
        productos.withColumn("grupo", F.concat(F.lit("="), "categoria")).repartitionByRange("grupo", "id")
        .write.mode("errorifexists")
        .partitionBy("grupo")
        .option("path", f"{path}/productos")
        .format("parquet")
        .saveAsTable(f"productos_por_categoria_{suffix}")
    )
    cols = [c for c in ventas.columns]
    return spark.table(sales_table).select(*cols)


def append_rows(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append a batch to the table at `path`; existing files are left as they are."""
    batch.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def snapshot_export(spark: SparkSession, tables: dict[str, DataFrame], root: str, stamp: str | None = None) -> DataFrame:
    """Back up every table under `root/stamp/<table>`; return (tabla, filas).

    A stamp folder that already exists is never written into: the write fails
    instead, so a later backup cannot overwrite an earlier one.
    """
    stamp = stamp or dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    if path_exists(spark, f"{root}/{stamp}"):
        raise FileExistsError(f"a backup stamped {stamp} already exists under {root}")
    manifest = None
    for name, df in tables.items():
        target = f"{root}/{stamp}/{name}"
        df.write.mode("errorifexists").parquet(target)
        row = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), "filas"
        )
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    conf_prefix: str = "spark.almacen.jdbc",
) -> DataFrame:
    """Read a database table in parallel, split into `partitions` ranges of `key`.

    Rows outside [lower, upper] are still read (the first and last ranges are
    open-ended).  The user and password come from the session configuration
    (`<conf_prefix>.user` and `<conf_prefix>.password`), never from code.
    """
    props = {}
    for k in ("user", "password", "driver"):
        v = spark.conf.get(f"{conf_prefix}.{k}", None)
        if v:
            props[k] = v
    # Columns without time zone stay so.
    return spark.read.option("preferTimestampNTZ", True).jdbc(
        url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props
    )
