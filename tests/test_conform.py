from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.functions.types import accepted, require_supported


def one(spark, conv, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    value, ok = conv(F.col("x"))
    return [(r["v"], r["ok"]) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]


def test_type_acceptance():
    assert accepted(T.ArrayType(T.DecimalType(12, 2)))
    assert accepted(T.TimestampNTZType())
    assert not accepted(T.ArrayType(T.ArrayType(T.IntegerType())))
    assert not accepted(T.MapType(T.StringType(), T.StringType()))
    assert not accepted(T.StructType([T.StructField("a", T.IntegerType())]))
    assert not accepted(T.DayTimeIntervalType())
    with pytest.raises(TypeError, match="m map<string,int>"):
        require_supported(T.StructType([T.StructField("ok", T.IntegerType()), T.StructField("m", T.MapType(T.StringType(), T.IntegerType()))]))
