"""Python functions over a text column, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: Characters handed to the function at once; one longer text goes alone.
SLICE_CHARS = 1_000_000


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters; null becomes ''."""
    part, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def text_function(build: Callable[[], Callable[[list[str]], list]], returns: DataType):
    """A column function. ``build`` runs once in each task and gives the function that turns a
    list of texts into a list of results; a null text counts as empty."""
    kind = to_arrow_type(returns)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = build()
        for texts in batches:
            parts = [pa.array(work(part), kind) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returns)
