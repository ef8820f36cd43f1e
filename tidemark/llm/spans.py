"""Cutting stretches out of a text, given as an ordered array of structs with ``start`` and ``end`` in characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, by: str = "") -> Column:
    """The text with each span replaced. Spans are in order and do not overlap; NULL or none leaves the text as it is."""
    edge = lambda start, end: F.array(F.struct(start.cast("long").alias("start"), end.cast("long").alias("end")))
    ends = F.concat(edge(F.lit(0), F.lit(0)), spans)
    starts = F.concat(spans, edge(F.length(text), F.length(text)))
    kept = F.zip_with(
        ends, starts, lambda a, b: F.substr(text, (a["end"] + 1).cast("int"), (b["start"] - a["end"]).cast("int"))
    )
    return F.when(F.size(spans) > 0, F.array_join(kept, by)).otherwise(text)
