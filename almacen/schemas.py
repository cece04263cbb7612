"""Declared schemas of the store and road tables.

Each table is described once: column types, which columns are required,
maximum text lengths, declared defaults, keys and column comments.  Readers,
loaders and integrity checks all take their rules from here, so a rule is
changed in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

# Sentinel for a default of "the load time"; loaders replace it with their `now`.
NOW = object()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    default: object = None
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str = "id"
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    comment: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def struct(self) -> T.StructType:
        fields = []
        for c in self.columns:
            meta = {"comment": c.comment} if c.comment else {}
            fields.append(T.StructField(c.name, c.dtype, True, meta))
        return T.StructType(fields)

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)


PRODUCTOS = TableSpec(
    "productos",
    (
        Column("id", T.LongType(), required=True),
        Column("nombre", T.StringType(), required=True, max_length=100),
        Column("categoria", T.StringType(), max_length=50),
        Column("precio", MONEY, comment="CLP, lista"),
        Column("stock", T.IntegerType()),
        Column("descripcion", T.StringType()),
        Column("fecha_creacion", TS, default=NOW),
        Column("fecha_actualizacion", TS, default=NOW),
    ),
    comment="Un producto a la venta por fila",
)

VENTAS = TableSpec(
    "ventas",
    (
        Column("id", T.LongType(), required=True),
        Column("producto_id", T.LongType()),
        Column("cantidad", T.IntegerType(), required=True),
        Column("precio_unitario", MONEY, comment="CLP por unidad al vender"),
        Column("total", MONEY, comment="CLP cobrado, con descuentos"),
        Column("fecha_venta", TS, default=NOW),
        Column("cliente_nombre", T.StringType(), max_length=100),
        Column("cliente_email", T.StringType(), max_length=100),
    ),
    foreign_keys=(("producto_id", "productos", "id"),),
    comment="Ventas, una fila por venta de un producto",
)

CLIENTES = TableSpec(
    "clientes",
    (
        Column("id", T.LongType(), required=True),
        Column("nombre", T.StringType(), required=True, max_length=100),
        Column("email", T.StringType(), max_length=100),
        Column("telefono", T.StringType(), max_length=20),
        Column("direccion", T.StringType()),
        Column("fecha_registro", TS, default=NOW),
        Column("activo", T.BooleanType(), default=True),
    ),
    unique=("email",),
    comment="Un cliente por fila, correo sin repetir",
)

CATEGORIAS = TableSpec(
    "categorias",
    (
        Column("id", T.LongType(), required=True),
        Column("nombre", T.StringType(), required=True, max_length=50),
        Column("descripcion", T.StringType()),
        Column("activa", T.BooleanType(), default=True),
    ),
    unique=("nombre",),
    comment="Nombres de categoria aceptados",
)

NODOS = TableSpec(
    "nodos",
    (
        Column("id", T.LongType(), required=True),
        Column("latitud", T.DoubleType(), required=True),
        Column("longitud", T.DoubleType(), required=True),
        Column("tipo", T.StringType(), max_length=50, default="intersection"),
        Column("nombre", T.StringType(), max_length=200),
        Column("comuna", T.StringType(), max_length=100),
    ),
    comment="Cruces de calles con su posicion",
)

ARISTAS = TableSpec(
    "aristas",
    (
        Column("id", T.LongType(), required=True),
        Column("nodo_origen", T.LongType()),
        Column("nodo_destino", T.LongType()),
        Column("distancia_metros", T.DoubleType()),
        Column("velocidad_maxima", T.IntegerType(), default=50),
        Column("nombre_calle", T.StringType(), max_length=200),
        Column("tipo_via", T.StringType(), max_length=50, default="street"),
        Column("tiempo_estimado", T.DoubleType(), comment="Tiempo estimado en minutos"),
    ),
    foreign_keys=(("nodo_origen", "nodos", "id"), ("nodo_destino", "nodos", "id")),
    comment="Aristas dirigidas de la red vial",
)

SOLICITUDES_PRECIO = TableSpec(
    "solicitudes_precio",
    (
        Column("id", T.LongType(), required=True),
        Column("recibido", TS, required=True),
        Column("cuerpo", T.StringType()),
    ),
    comment="Registro de solicitudes de prediccion de precio",
)

CAMBIOS_PRODUCTOS = TableSpec(
    "cambios_productos",
    (
        Column("id", T.LongType(), required=True),
        Column("producto_id", T.LongType(), required=True),
        Column("precio", MONEY),
        Column("stock", T.IntegerType()),
        Column("descripcion", T.StringType()),
        Column("fecha_cambio", TS, required=True),
    ),
    key="id",
    comment="Cambios pendientes del catalogo",
)

VECTORES_PRODUCTOS = TableSpec(
    "vectores_productos",
    (
        Column("producto_id", T.LongType(), required=True),
        Column("embedding", T.ArrayType(T.FloatType())),
    ),
    key="producto_id",
)

EMBEDDINGS = TableSpec(
    "embeddings",
    (
        Column("vec_id", T.LongType(), required=True),
        Column("embedding", T.ArrayType(T.FloatType())),
        Column("label", T.IntegerType()),
    ),
    key="vec_id",
)

TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        PRODUCTOS,
        VENTAS,
        CLIENTES,
        CATEGORIAS,
        NODOS,
        ARISTAS,
        SOLICITUDES_PRECIO,
        CAMBIOS_PRODUCTOS,
        VECTORES_PRODUCTOS,
        EMBEDDINGS,
    )
}

# The six tables of the store and its road network, in load order.
STORE_TABLES = ("categorias", "productos", "clientes", "ventas", "nodos", "aristas")

# The road hub that links the separate districts of the network.
HUB_NODE = 5_000_000_000_000
