"""Loading the store: validate each raw table, write the accepted rows and a
quarantine of rejected rows with the rule each broke, then publish the report
views.

Every load writes a new snapshot folder per table under the output folder and
returns it; nothing already stored is deleted.  Loading the whole store then
publishes its tables together, so a rerun replaces the current tables instead of
adding to them.  The tables are written once and read back, so later steps start
from the written files, not from a re-run of the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.operators import integrity, reports
from almacen.schemas import TABLES, TableSpec
from almacen.sources.current import CurrentTables, new_snapshot
from almacen.sources.tables import Store, table_path
from almacen.sources.workspace import new_run_folder


class RejectedRows(ValueError):
    """Raised when a load with quarantine disabled finds rows breaking a rule."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in declared order and type, carrying the declared comments."""
    return df.select(
        *[
            F.col(c.name).cast(c.dtype).alias(c.name, metadata={"comment": c.comment} if c.comment else {})
            for c in spec.columns
        ]
    )


def _too_long(spec: TableSpec, *names: str) -> Column:
    cond = F.lit(False)
    for n in names:
        c = spec.column(n)
        cond = cond | F.coalesce(F.length(F.col(n)) > F.lit(c.max_length), F.lit(False))
    return cond


def _split_and_write(
    spark: SparkSession,
    flagged: DataFrame,
    spec: TableSpec,
    out: str,
    quarantine: bool,
    snapshot: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write rows with NULL `regla` as the table and the rest as its quarantine.

    Both go to new snapshot folders (`<out>/<table>/<snapshot>`); a folder
    that already exists is never written into.
    """
    snapshot = snapshot or new_snapshot()
    accepted_path = f"{out}/{spec.name}/{snapshot}"
    quarantine_path = f"{out}/cuarentena/{spec.name}/{snapshot}"
    flagged = flagged.persist()
    try:
        rejected = flagged.filter(F.col("regla").isNotNull())
        if not quarantine and rejected.limit(1).count() > 0:
            raise RejectedRows(f"{spec.name}: rows break the declared rules and quarantine is off")
        conform(flagged.filter(F.col("regla").isNull()), spec).write.mode("errorifexists").parquet(accepted_path)
        if quarantine:
            rejected.select(*spec.names, "regla").write.mode("errorifexists").parquet(quarantine_path)
    finally:
        flagged.unpersist()
    accepted = spark.read.parquet(accepted_path)
    q = spark.read.parquet(quarantine_path) if quarantine else None
    return accepted, q


def _duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_veces"))
        .filter(F.col("_veces") > 1)
        .select(key, F.lit(True).alias("_repetido"))
    )


def flag_categorias(categorias: DataFrame) -> DataFrame:
    spec = TABLES["categorias"]
    basic = integrity.first_rule_broken(
        [
            ("not_null", F.col("id").isNull() | F.col("nombre").isNull()),
            ("length", _too_long(spec, "nombre")),
        ]
    )
    c = categorias.select(*spec.names).withColumn("regla", basic)
    valid = c.filter(F.col("regla").isNull())
    # The smallest id per name wins; then the first name per id, once.
    by_name = valid.groupBy("nombre").agg(F.min("id").alias("_id_min"))
    v = valid.join(by_name, "nombre").withColumn(
        "regla", F.when(F.col("id") != F.col("_id_min"), F.lit("unique"))
    ).drop("_id_min")
    keep = v.filter(F.col("regla").isNull())
    in_order = Window.partitionBy("id").orderBy("nombre", "descripcion", "activa")
    v2 = keep.withColumn("regla", F.when(F.row_number().over(in_order) > 1, F.lit("unique")))
    return (
        c.filter(F.col("regla").isNotNull())
        .unionByName(v.filter(F.col("regla").isNotNull()))
        .unionByName(v2.select(*spec.names, "regla"))
    )


def flag_productos(productos: DataFrame) -> DataFrame:
    spec = TABLES["productos"]
    dup = _duplicated_keys(productos, "id")
    p = productos.select(*spec.names).join(dup, "id", "left")
    rule = integrity.first_rule_broken(
        [
            ("not_null", F.col("id").isNull() | F.col("nombre").isNull()),
            ("length", _too_long(spec, "nombre", "categoria")),
            ("unique", F.col("_repetido").isNotNull()),
        ]
    )
    return p.withColumn("regla", rule).drop("_repetido")


def flag_clientes(clientes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customers with `regla`: not_null, length, or email_repetida for a skipped repeat."""
    spec = TABLES["clientes"]
    c = integrity.apply_defaults(clientes, spec, dt.datetime.now())
    rule = integrity.first_rule_broken(
        [
            ("not_null", F.col("id").isNull() | F.col("nombre").isNull()),
            ("length", _too_long(spec, "nombre", "email", "telefono")),
        ]
    )
    c = c.withColumn("regla", rule)
    valid = c.filter(F.col("regla").isNull()).drop("regla")
    if existing is not None:
        # The id is a key too: a row already stored under its id is not inserted again.
        target = existing.select(*spec.names)
        valid = valid.join(target.select("id"), "id", "left_anti")
    else:
        target = valid.limit(0)
    kept = integrity.insert_ignore(target.select(*spec.names), valid, "email", "id")
    kept_ids = kept.select("id", F.lit(True).alias("_kept"))
    skipped = valid.join(kept_ids, "id", "left_anti").withColumn("regla", F.lit("email_repetida"))
    inserted = kept.withColumn("regla", F.lit(None).cast("string"))
    return c.filter(F.col("regla").isNotNull()).unionByName(skipped).unionByName(inserted)


def flag_ventas(ventas: DataFrame, product_ids: DataFrame) -> DataFrame:
    spec = TABLES["ventas"]
    s = reports.distinct_sales(ventas)
    ids = product_ids.select(F.col(product_ids.columns[0]).alias("producto_id")).distinct().withColumn(
        "_existe", F.lit(True)
    )
    j = s.join(ids, "producto_id", "left")
    rule = integrity.first_rule_broken(
        [
            ("not_null", F.col("cantidad").isNull()),
            ("length", _too_long(spec, "cliente_nombre", "cliente_email")),
            ("foreign_key", F.col("producto_id").isNotNull() & F.col("_existe").isNull()),
        ]
    )
    return j.withColumn("regla", rule).select(*spec.names, "regla")


def flag_nodos(nodos: DataFrame) -> DataFrame:
    spec = TABLES["nodos"]
    n = integrity.apply_defaults(nodos, spec, dt.datetime.now())
    dup = _duplicated_keys(n, "id")
    n = n.join(dup, "id", "left")
    rule = integrity.first_rule_broken(
        [
            ("not_null", F.col("latitud").isNull() | F.col("longitud").isNull()),
            ("unique", F.col("_repetido").isNotNull()),
        ]
    )
    return n.withColumn("regla", rule).select(*spec.names, "regla")


def flag_aristas(aristas: DataFrame, node_ids: DataFrame) -> DataFrame:
    spec = TABLES["aristas"]
    a = integrity.apply_defaults(aristas, spec, dt.datetime.now())
    ids = node_ids.select(F.col(node_ids.columns[0]).alias("_nid")).distinct()
    o = ids.select(F.col("_nid").alias("nodo_origen"), F.lit(True).alias("_o"))
    d = ids.select(F.col("_nid").alias("nodo_destino"), F.lit(True).alias("_d"))
    j = a.join(o, "nodo_origen", "left").join(d, "nodo_destino", "left")
    rule = integrity.first_rule_broken(
        [
            (
                "foreign_key",
                (F.col("nodo_origen").isNotNull() & F.col("_o").isNull())
                | (F.col("nodo_destino").isNotNull() & F.col("_d").isNull()),
            ),
        ]
    )
    return j.withColumn("regla", rule).select(*spec.names, "regla")


def load_categorias(spark: SparkSession, categorias: DataFrame, out: str, quarantine: bool = True, snapshot: str | None = None):
    return _split_and_write(spark, flag_categorias(categorias), TABLES["categorias"], out, quarantine, snapshot)


def load_productos(spark: SparkSession, productos: DataFrame, out: str, quarantine: bool = True, snapshot: str | None = None):
    return _split_and_write(spark, flag_productos(productos), TABLES["productos"], out, quarantine, snapshot)


def load_clientes(
    spark: SparkSession, clientes: DataFrame, out: str, existing: DataFrame | None = None, quarantine: bool = True, snapshot: str | None = None
):
    return _split_and_write(spark, flag_clientes(clientes, existing), TABLES["clientes"], out, quarantine, snapshot)


def load_ventas(
    spark: SparkSession, ventas: DataFrame, product_ids: DataFrame, out: str, quarantine: bool = True, snapshot: str | None = None
):
    return _split_and_write(spark, flag_ventas(ventas, product_ids), TABLES["ventas"], out, quarantine, snapshot)


def load_road_graph(
    spark: SparkSession, nodos: DataFrame, aristas: DataFrame, out: str, quarantine: bool = True, snapshot: str | None = None
):
    """Accepted junctions, then segments whose endpoints are accepted junctions."""
    n_ok, n_q = _split_and_write(spark, flag_nodos(nodos), TABLES["nodos"], out, quarantine, snapshot)
    a_ok, a_q = _split_and_write(spark, flag_aristas(aristas, n_ok.select("id")), TABLES["aristas"], out, quarantine, snapshot)
    return (n_ok, n_q), (a_ok, a_q)


# The report views as SQL over the stored files.  A view kept as text lists the
# files anew at every use; one made from a DataFrame keeps the list it began with.
VIEWS = {
    "vista_ventas_detalle": """
        WITH v AS (SELECT DISTINCT * FROM parquet.`{ventas}`), p AS (SELECT id, nombre, categoria FROM parquet.`{productos}`)
        SELECT v.id AS venta_id, fecha_venta, cliente_nombre, cliente_email, nombre AS producto_nombre, categoria,
               cantidad, precio_unitario, total, precio_unitario * cantidad AS subtotal_calculado
        FROM v JOIN p ON p.id = producto_id""",
    "resumen_por_categoria": """
        WITH v AS (SELECT DISTINCT id, producto_id, cliente_email, cantidad, total FROM parquet.`{ventas}`),
             p AS (SELECT id AS producto_id, categoria FROM parquet.`{productos}`)
        SELECT categoria, count(*) AS total_ventas, sum(cantidad) AS unidades_vendidas,
               CAST(sum(total) AS DECIMAL(20,2)) AS ingresos_totales,
               CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS ticket_promedio,
               count(DISTINCT cliente_email) AS clientes_unicos
        FROM v JOIN p USING (producto_id) GROUP BY categoria""",
    "productos_top_ventas": """
        WITH v AS (SELECT DISTINCT id, producto_id, cantidad, total FROM parquet.`{ventas}`),
             vendido AS (SELECT producto_id, sum(cantidad) AS unidades, sum(total) AS ingresos, count(*) AS ventas FROM v GROUP BY producto_id)
        SELECT id, nombre, categoria, precio, stock, ifnull(unidades, 0) AS total_vendido,
               CAST(ifnull(ingresos, 0) AS DECIMAL(20,2)) AS ingresos_generados, ifnull(ventas, 0) AS numero_transacciones
        FROM parquet.`{productos}` LEFT JOIN vendido ON producto_id = id""",
}


def publish_views(spark: SparkSession, ventas: str, productos: str) -> DataFrame:
    """Register the three report views by name over two stored tables; return (vista, filas) as of now.

    Nothing is materialised: rows appended to a table later show in the views.
    """
    out = None
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text.format(ventas=ventas, productos=productos)}")
        count = spark.table(name).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("vista"), "filas")
        out = count if out is None else out.unionByName(count)
    return out


def initialize_store(spark: SparkSession, raw: Store, out: str) -> DataFrame:
    """Load every store table in dependency order, make them current together, then publish the views.

    One row per table with the rows accepted and rejected.  For sales, extra
    copies of a repeated id count in neither.  `CurrentTables(spark, out)` reads
    the tables; loading again into the same folder replaces them.
    """
    current, snapshot = CurrentTables(spark, out), new_snapshot()
    results = {}
    results["categorias"] = load_categorias(spark, raw.categorias, out, snapshot=snapshot)
    results["productos"] = load_productos(spark, raw.productos, out, snapshot=snapshot)
    results["clientes"] = load_clientes(spark, raw.clientes, out, snapshot=snapshot)
    results["ventas"] = load_ventas(spark, raw.ventas, results["productos"][0].select("id"), out, snapshot=snapshot)
    (results["nodos"], results["aristas"]) = load_road_graph(spark, raw.nodos, raw.aristas, out, snapshot=snapshot)
    current = current.publish({name: [f"{name}/{snapshot}"] for name in results})
    publish_views(spark, current.location("ventas"), current.location("productos"))
    rows = None
    for name in ("categorias", "productos", "clientes", "ventas", "nodos", "aristas"):
        ok, q = results[name]
        a = ok.agg(F.count(F.lit(1)).alias("aceptadas"))
        r = q.agg(F.count(F.lit(1)).alias("rechazadas"))
        row = a.crossJoin(r).select(F.lit(name).alias("tabla"), "aceptadas", "rechazadas")
        rows = row if rows is None else rows.unionByName(row)
    return rows


# ---------------------------------------------------------------- runnable jobs


def initialize_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return initialize_store(spark, Store(spark, folder), new_run_folder(spark, "tienda"))


def load_categorias_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_categorias(spark, Store(spark, folder).categorias, new_run_folder(spark, "categorias"))[0]


def load_productos_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_productos(spark, Store(spark, folder).productos, new_run_folder(spark, "productos"))[0]


def load_clientes_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_clientes(spark, Store(spark, folder).clientes, new_run_folder(spark, "clientes"))[0]


def load_ventas_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    out = new_run_folder(spark, "ventas")
    productos, _ = load_productos(spark, s.productos, out)
    return load_ventas(spark, s.ventas, productos.select("id"), out)[0]


def load_road_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    (_, _), (aristas, _) = load_road_graph(spark, s.nodos, s.aristas, new_run_folder(spark, "red_vial"))
    return aristas


def named_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_views(spark, table_path(folder, "ventas"), table_path(folder, "productos"))
