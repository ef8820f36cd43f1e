"""Validating declared keys against table columns, as a Spark job.

Declared keys come from people: names with stray spaces, other letter case,
blanks, names of columns that do not exist, repeats. Each element is trimmed
of spaces and resolved against the table's columns ignoring case.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def column_catalog(spark: SparkSession, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, column_name)`` for the known tables."""
    rows = [(t, c) for t, cols in columns.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def validate_keys(tracked: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per settings row and declared key element, with a status.

    Columns: table_name, position (from 1; 0 for a table with no key
    elements), declared (as written), resolved (the table's spelling or
    NULL) and status: ok, empty_name, missing_table, missing_column,
    duplicate (an earlier element resolved to the same column) or no_key.
    """
    elems = tracked.select("table_name", F.posexplode_outer("key_columns").alias("_pos", "declared"))
    trimmed = F.trim(F.coalesce(F.col("declared"), F.lit("")))
    elems = elems.select(
        "table_name",
        F.when(F.col("_pos").isNull(), F.lit(0)).otherwise(F.col("_pos") + 1).cast("int").alias("position"),
        "declared",
        F.lower(trimmed).alias("_want"),
        (trimmed == F.lit("")).alias("_blank"),
    )
    tables = catalog.select("table_name").distinct().withColumn("_known", F.lit(True))
    cols = catalog.select("table_name", F.col("column_name").alias("_resolved"), F.lower("column_name").alias("_want"))
    # A column name can only be matched once per table even if two columns differ only in case.
    cols = cols.groupBy("table_name", "_want").agg(F.min("_resolved").alias("_resolved"))
    joined = (
        elems.join(F.broadcast(tables), on="table_name", how="left")
        .join(F.broadcast(cols), on=["table_name", "_want"], how="left")
    )
    usable = (F.col("position") > 0) & ~F.col("_blank") & F.col("_known").isNotNull()
    resolved = F.when(usable, F.col("_resolved"))
    first = F.row_number().over(Window.partitionBy("table_name", "_rk").orderBy("position"))
    with_rank = joined.withColumn("_rk", resolved).withColumn("_nth", F.when(F.col("_rk").isNotNull(), first))
    status = (
        F.when(F.col("position") == 0, F.lit("no_key"))
        .when(F.col("_blank"), F.lit("empty_name"))
        .when(F.col("_known").isNull(), F.lit("missing_table"))
        .when(F.col("_rk").isNull(), F.lit("missing_column"))
        .when(F.col("_nth") > 1, F.lit("duplicate"))
        .otherwise(F.lit("ok"))
    )
    return with_rank.select("table_name", "position", "declared", F.col("_rk").alias("resolved"), status.alias("status"))
