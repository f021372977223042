"""Putting a schema on text fields: from a record class or a declared schema."""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fields import field, int_or_null

_PY_TO_SPARK = {
    int: T.IntegerType(),
    str: T.StringType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
}


def schema_from_record(cls) -> T.StructType:
    """A ``StructType`` from a dataclass's annotations, in declared order.

    Spark's own inference from instances sorts fields by name and widens ints
    to bigint; this keeps the class's order and ``int`` as a 32-bit int.
    """
    hints = typing.get_type_hints(cls)
    fields = []
    for f in dataclasses.fields(cls):
        py_type = hints[f.name]
        nullable = False
        if typing.get_origin(py_type) in (typing.Union, getattr(__import__("types"), "UnionType")):
            args = [a for a in typing.get_args(py_type) if a is not type(None)]
            py_type, nullable = args[0], True
        fields.append(T.StructField(f.name, _PY_TO_SPARK[py_type], nullable))
    return T.StructType(fields)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int_or_null(text, data_type.simpleString())
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def apply_schema(fields: DataFrame, fields_col: str, schema: T.StructType,
                 required: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns from an array of text fields, field i -> schema column i.

    Rows where a ``required`` column is missing or does not convert are dropped.
    """
    cols = [_typed(field(fields_col, i), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    out = fields.select(*cols)
    for name in required:
        out = out.where(F.col(name).isNotNull())
    return out
