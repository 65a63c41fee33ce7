"""Projections of a result table for serving: typed rows, text rows and
exact decimals. All are row-wise JVM expressions with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, LongType, MapType, StructField, StructType

from vantage.functions.decimals import exact_decimal, shortest_text, width_of

INT32_MIN, INT32_MAX = -2147483648, 2147483647


def _converted(col: Column, dt: DataType, precision: int, scale: int) -> tuple[Column, DataType]:
    """Column with every float and double, at any depth, as an exact decimal."""
    width = width_of(dt)
    if width:
        return exact_decimal(col, width, precision, scale), DecimalType(precision, scale)
    if isinstance(dt, ArrayType):
        _, et = _converted(F.lit(None).cast(dt.elementType), dt.elementType, precision, scale)
        return F.transform(col, lambda e: _converted(e, dt.elementType, precision, scale)[0]), ArrayType(et, True)
    if isinstance(dt, MapType):
        _, vt = _converted(F.lit(None).cast(dt.valueType), dt.valueType, precision, scale)
        return F.transform_values(col, lambda _, v: _converted(v, dt.valueType, precision, scale)[0]), MapType(dt.keyType, vt, True)
    if isinstance(dt, StructType):
        parts = [(f, *_converted(col[f.name], f.dataType, precision, scale)) for f in dt.fields]
        conv = F.when(col.isNotNull(), F.struct(*[c.alias(f.name) for f, c, _ in parts]))
        return conv, StructType([StructField(f.name, t, True) for f, _, t in parts])
    return col, dt


def _lost(orig: Column, conv: Column, dt: DataType) -> Column:
    """True where a non-null floating value has no exact decimal."""
    if width_of(dt):
        return orig.isNotNull() & conv.isNull()
    if isinstance(dt, ArrayType):
        return F.coalesce(
            F.exists(F.zip_with(orig, conv, lambda o, c: _lost(o, c, dt.elementType).alias("x")), lambda b: b),
            F.lit(False),
        )
    if isinstance(dt, MapType):
        return _lost(F.map_values(orig), F.map_values(conv), ArrayType(dt.valueType))
    if isinstance(dt, StructType):
        out = F.lit(False)
        for f in dt.fields:
            out = out | F.coalesce(_lost(orig[f.name], conv[f.name], f.dataType), F.lit(False))
        return out
    return F.lit(False)


def _has_floating(dt: DataType) -> bool:
    if width_of(dt):
        return True
    if isinstance(dt, ArrayType):
        return _has_floating(dt.elementType)
    if isinstance(dt, MapType):
        return _has_floating(dt.valueType)
    if isinstance(dt, StructType):
        return any(_has_floating(f.dataType) for f in dt.fields)
    return False


def exact_decimals(df: DataFrame, precision: int = 38, scale: int = 12) -> DataFrame:
    """Every float and double, at any depth, becomes the decimal of its shortest
    printed form; ``rejected`` is true when a value is NaN, infinite or does not
    fit ``decimal(precision, scale)`` (it is then null).

    The conversion runs once per value in one projection; ``rejected`` then
    compares each original with its converted value.
    """
    floating = [f for f in df.schema.fields if _has_floating(f.dataType)]
    staged = df.select(
        "*", *[_converted(F.col(f.name), f.dataType, precision, scale)[0].alias(f"__exact_{f.name}") for f in floating]
    )
    rejected = F.lit(False)
    for f in floating:
        rejected = rejected | _lost(F.col(f.name), F.col(f"__exact_{f.name}"), f.dataType)
    names = {f.name for f in floating}
    return staged.select(
        *[F.col(f"__exact_{c}").alias(c) if c in names else F.col(c) for c in df.columns],
        rejected.alias("rejected"),
    )


def _served(col: Column, dt: DataType) -> Column | None:
    """``col`` on its serving type; None for a type that cannot be served."""
    kind = dt.typeName()
    if isinstance(dt, ArrayType):
        if isinstance(dt.elementType, ArrayType) or _served(F.lit(None), dt.elementType) is None:
            return None
        return F.transform(col, lambda e: _served(e, dt.elementType))
    if kind in ("string", "boolean", "integer", "long", "double"):
        return col
    casts = {"short": ("int",), "float": ("double",), "decimal": ("string", "double")}
    for target in casts.get(kind, ()):
        col = col.cast(target)
    return col if kind in casts else None


def project_serving_types(df: DataFrame, key: str = "k") -> DataFrame:
    """Columns on their serving types; ``null_key`` flags a null key and
    ``int_overflow`` a bigint outside 32 bits. Columns without a serving type
    (structs, maps, timestamps) are dropped."""
    served = [(f.name, _served(F.col(f.name), f.dataType)) for f in df.schema.fields]
    overflow = F.lit(False)
    for f in df.schema.fields:
        if isinstance(f.dataType, LongType):
            overflow = overflow | F.coalesce(~F.col(f.name).between(INT32_MIN, INT32_MAX), F.lit(False))
    columns = [c.alias(name) for name, c in served if c is not None]
    return df.select(*columns, F.col(key).isNull().alias("null_key"), overflow.alias("int_overflow"))


def _as_text(col: Column, dt: DataType) -> Column:
    if isinstance(dt, (ArrayType, StructType)) or dt.typeName() == "map":
        return F.to_json(col, {"ignoreNullFields": "false"})
    if width := width_of(dt):
        return F.coalesce(shortest_text(col, width), col.cast("string"))
    return col.cast("string")


def stringify_rows(df: DataFrame) -> DataFrame:
    """Each row as ``values``: column name to the value's text; null stays null.

    Numbers in plain or shortest round-trip text, booleans as true/false,
    timestamps as ``yyyy-MM-dd HH:mm:ss[.fraction]``, nested values as compact
    JSON.
    """
    pairs = []
    for f in df.schema.fields:
        pairs += [F.lit(f.name), _as_text(F.col(f.name), f.dataType)]
    return df.select(F.create_map(*pairs).alias("values"))


def lookup_first(df: DataFrame, key: str, value: str) -> DataFrame:
    """At most one row whose ``key`` equals ``value`` exactly: the smallest by
    the other columns (nulls first). The comparison is a column expression, so
    quote characters are plain text, and the filter reaches the file scan."""
    others = [c for c in df.columns if c != key]
    ordered = df.filter(F.col(key) == F.lit(value)).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return ordered.limit(1)
