"""Integrity rules of the store, applied to whole batches.

Checks return the offending rows (table, row id, column, ...) rather than
raising, so a loader can quarantine them.  Rules come from the declared
schemas in `almacen.schemas`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.columns import ntz_literal
from almacen.schemas import NOW, TABLES, TableSpec
from almacen.sources.workspace import new_run_folder


def _rows_once(df: DataFrame, spec: TableSpec) -> DataFrame:
    # A repeated sale id is one sale delivered twice; its copies are identical.
    return df.dropDuplicates([spec.key]) if spec.name == "ventas" else df


def _unpivot(df: DataFrame, key: str, items: list[tuple[str, Column]], value_type: str) -> DataFrame:
    """One row per (row, item) whose value is not NULL: fila_id, columna, value."""
    arr = F.array(*[F.struct(F.lit(name).alias("columna"), value.cast(value_type).alias("v")) for name, value in items])
    return (
        df.select(F.col(key).alias("fila_id"), F.explode(arr).alias("e"))
        .select("fila_id", "e.columna", "e.v")
        .filter(F.col("v").isNotNull())
    )


def _with_any(df: DataFrame, items: list[tuple[str, Column]]) -> DataFrame:
    """Rows with a value for some item: filtered at the scan, so that only they are deduplicated."""
    return df.filter(F.coalesce(*[value.cast("int") for _, value in items]).isNotNull())


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values longer than the declared maximum (characters as stored, no trimming)."""
    cols = [c for c in spec.columns if c.max_length is not None and c.name in df.columns]
    if not cols:
        return None
    items = [
        (c.name, F.when(F.length(F.col(c.name)) > F.lit(c.max_length), F.length(F.col(c.name)))) for c in cols
    ]
    return _unpivot(_rows_once(_with_any(df, items), spec), spec.key, items, "int").select(
        F.lit(spec.name).alias("tabla"), "fila_id", "columna", F.col("v").alias("longitud")
    )


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Length violations of every given table, as (tabla, fila_id, columna, longitud)."""
    parts = [length_violations(df, TABLES[name]) for name, df in tables.items()]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    cols = [c for c in spec.columns if c.required and c.name != spec.key and c.name in df.columns]
    if not cols:
        return None
    items = [(c.name, F.when(F.col(c.name).isNull(), F.lit(1))) for c in cols]
    return _unpivot(_rows_once(_with_any(df, items), spec), spec.key, items, "int").select(
        F.lit(spec.name).alias("tabla"), "fila_id", "columna"
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows missing a required value, as (tabla, fila_id, columna)."""
    parts = [not_null_violations(df, TABLES[name]) for name, df in tables.items()]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of `column` held by two or more rows (NULLs never conflict)."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .filter(F.col("filas") > 1)
        .select(F.lit(table).alias("tabla"), F.lit(column).alias("columna"), F.col("_v").cast("string").alias("valor"), "filas")
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys and unique columns whose value is held by several rows."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        for column in (spec.key, *spec.unique):
            parts.append(duplicate_values(df, name, column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_references(child: DataFrame, child_spec: TableSpec, column: str, parent_ids: DataFrame) -> DataFrame:
    """Rows whose non-NULL `column` matches no parent id."""
    parents = parent_ids.select(F.col(parent_ids.columns[0]).alias(column)).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return _rows_once(orphans.select(*child.columns), child_spec).select(
        F.lit(child_spec.name).alias("tabla"), F.col(child_spec.key).alias("fila_id"), F.lit(column).alias("columna"), F.col(column).alias("valor")
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """References to parents that do not exist: sales to products, segments to junctions."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        for column, parent, parent_col in spec.foreign_keys:
            if parent in tables:
                parts.append(missing_references(df, spec, column, tables[parent].select(parent_col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_defaults(df: DataFrame, spec: TableSpec, now) -> DataFrame:
    """Give columns absent from `df` their declared default (NULL when none).

    Present columns keep their values, explicit NULLs included: a default only
    fills a column the batch omits, as an insert that names its columns does.
    """
    cols = []
    for c in spec.columns:
        if c.name in df.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default is NOW:
            cols.append(ntz_literal(now).cast(c.dtype).alias(c.name))
        elif c.default is not None:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def assign_serial_ids(df: DataFrame, order: list[Column], start: int | Column = 0, out: str = "nuevo_id") -> DataFrame:
    """Number rows start+1, start+2, ... in `order`, with no gaps.

    `order` must be a total order (end it with a unique column).  Rows are
    range-partitioned on the order and written with the number of their range,
    so that numbering and range sizes speak of the same ranges: a range split
    planned twice samples twice and may cut elsewhere.  Each range is numbered
    by a window within its own task and shifted by the sizes of the ranges
    before it (a broadcast of at most one row per range).  The numbers depend
    only on the order, not on how the input was split.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_folder(spark, "rangos")
    df.repartitionByRange(n, *order).withColumn("_rango", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    numbered = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_rango").orderBy(*order)))
    sizes = ranged.groupBy("_rango").agg(F.count(F.lit(1)).alias("_tam"))
    offsets = sizes.select(
        "_rango",
        (F.sum("_tam").over(Window.orderBy("_rango").rowsBetween(Window.unboundedPreceding, -1))).alias("_antes"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    j = numbered.join(F.broadcast(offsets), "_rango")
    return j.withColumn(out, (base + F.coalesce(F.col("_antes"), F.lit(0)) + F.col("_n")).cast("long")).drop(
        "_rango", "_n", "_antes"
    )


def first_per_key(batch: DataFrame, key: str, order: str) -> DataFrame:
    """The first row (by `order`) of each non-NULL key, plus every NULL-key row.

    Uses an aggregate with a map-side partial step (`min_by`), so a key held
    by many rows is reduced before the shuffle instead of sorted in one task.
    """
    cols = batch.columns
    keyed = batch.filter(F.col(key).isNotNull())
    firsts = keyed.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r")).select("_r.*")
    return firsts.unionByName(batch.filter(F.col(key).isNull()))


def insert_ignore(target: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Target plus the batch rows whose key is new; NULL keys never conflict."""
    fresh = first_per_key(batch, key, order)
    keyed = fresh.filter(F.col(key).isNotNull())
    existing = target.filter(F.col(key).isNotNull()).select(key).distinct()
    inserted = keyed.join(existing, key, "left_anti").unionByName(fresh.filter(F.col(key).isNull()))
    return target.unionByName(inserted.select(*target.columns))


def update_with_audit(productos: DataFrame, changed_ids: DataFrame, now) -> DataFrame:
    """Stamp `now` on every product named in the update set, changed or not."""
    ids = changed_ids.select(F.col(changed_ids.columns[0]).alias("_cid")).distinct()
    j = productos.join(ids, productos["id"] == ids["_cid"], "left")
    return j.select(
        "id",
        F.when(F.col("_cid").isNotNull(), ntz_literal(now))
        .otherwise(F.col("fecha_actualizacion"))
        .alias("fecha_actualizacion"),
    )


CHANGE_COLUMNS = ("precio", "stock", "descripcion")


def latest_changes(cambios: DataFrame) -> DataFrame:
    """Per product, the last non-NULL value of each changeable column.

    Changes apply in order of fecha_cambio, then id.  `max_by` with an
    ordering that is NULL where the value is NULL skips the changes that leave
    a column alone; the aggregate is partial, so a product with many changes
    is not gathered into one task.
    """
    order = F.struct("fecha_cambio", "id")
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_nuevo_{c}") for c in CHANGE_COLUMNS]
    return cambios.groupBy("producto_id").agg(*aggs)


def apply_product_changes(productos: DataFrame, cambios: DataFrame, now) -> DataFrame:
    """The catalog with the change log merged in and touched products stamped."""
    latest = latest_changes(cambios)
    j = productos.join(latest, productos["id"] == latest["producto_id"], "left")
    touched = F.col("producto_id").isNotNull()
    out = []
    for c in productos.columns:
        if c in CHANGE_COLUMNS:
            out.append(F.coalesce(F.col(f"_nuevo_{c}"), F.col(c)).alias(c))
        elif c == "fecha_actualizacion":
            out.append(F.when(touched, ntz_literal(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def changes_without_product(productos: DataFrame, cambios: DataFrame) -> DataFrame:
    """Change-log rows that name no existing product."""
    return cambios.join(productos.select(F.col("id").alias("producto_id")), "producto_id", "left_anti")


def first_rule_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule (in list order) whose violation condition holds, else NULL."""
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def product_price_history(productos: DataFrame, cambios: DataFrame) -> DataFrame:
    """Each price change of an existing product with the price it replaced.

    Changes apply in order of fecha_cambio, then id; changes with a NULL price
    leave the price alone and are not listed.  The first listed change
    replaces the catalog's stored price.  The previous price comes from a
    window over each product's own changes, which is sorted and streamed
    (spilling to disk if needed), not held in memory.
    """
    c = cambios.filter(F.col("precio").isNotNull()).select(
        "producto_id", F.col("id").alias("cambio_id"), "fecha_cambio", F.col("precio").alias("precio_nuevo")
    )
    p = productos.select(F.col("id").alias("producto_id"), F.col("precio").alias("_catalogo"))
    j = c.join(p, "producto_id")
    w = Window.partitionBy("producto_id").orderBy("fecha_cambio", "cambio_id")
    first = F.row_number().over(w) == 1
    prev = F.when(first, F.col("_catalogo")).otherwise(F.lag("precio_nuevo").over(w))
    return j.select(
        "producto_id",
        "cambio_id",
        "fecha_cambio",
        prev.alias("precio_anterior"),
        "precio_nuevo",
        (F.col("precio_nuevo") - prev).alias("variacion"),
    )
