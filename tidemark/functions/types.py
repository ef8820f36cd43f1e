"""Which column types a change feed can carry, and the change row's schema.

A change row carries atomic values and one-level arrays of them. Nested
arrays, structs, maps, intervals and anything else are refused before any
job reads rows, naming the column and its type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

from tidemark.columns import OP, VERSION

ATOMIC = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.StringType,
    T.BinaryType,
    T.DecimalType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def accepted(dtype: T.DataType) -> bool:
    """True for an atomic type or a one-level array of one."""
    if isinstance(dtype, T.ArrayType):
        return isinstance(dtype.elementType, ATOMIC)
    return isinstance(dtype, ATOMIC)


def rejected_columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if not accepted(f.dataType)]


def require_supported(schema: T.StructType, what: str = "table") -> None:
    """Raise naming every column whose type a change feed cannot carry."""
    bad = rejected_columns(schema)
    if bad:
        detail = ", ".join(f"{name} {dtype}" for name, dtype in bad)
        raise TypeError(f"{what}: unsupported column types: {detail}")


def change_row_schema(table: T.StructType, keys: Sequence[str]) -> T.StructType:
    """The change row's schema: version, operation, keys in declared order, then other columns.

    Every field is nullable, keys included, because a delete has no row.
    """
    by_name = {f.name: f for f in table.fields}
    fields = [T.StructField(VERSION, T.LongType(), True), T.StructField(OP, T.StringType(), True)]
    fields += [T.StructField(k, by_name[k].dataType, True) for k in keys]
    fields += [T.StructField(f.name, f.dataType, True) for f in table.fields if f.name not in set(keys)]
    return T.StructType(fields)


def change_schema_rows(table_name: str, table: T.StructType, keys: Sequence[str]) -> list[tuple]:
    """(table_name, position, column_name, role, data_type, nullable) per change row column."""
    schema = change_row_schema(table, keys)
    roles = {VERSION: "version", OP: "operation", **{k: "key" for k in keys}}
    return [
        (table_name, i, f.name, roles.get(f.name, "value"), f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields, start=1)
    ]
