"""Stretches of a text, as sorted arrays of structs with ``start`` and ``end`` in characters (the
end not included)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, filler: str = "") -> Column:
    """``text`` with ``filler`` in place of every span. Spans come in order and do not overlap."""
    before = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int")
    heads = F.transform(spans, lambda span, i: F.substring(
        text, before(i) + 1, span["start"].cast("int") - before(i)))
    tail = F.substring(text, before(F.size(spans)) + 1, F.length(text))
    return F.array_join(F.concat(heads, F.array(tail)), filler)
