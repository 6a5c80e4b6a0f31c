"""Reading fields out of JSON text columns.

Payloads stay JSON text at rest (set operations reject VARIANT columns) and are parsed once per row
into a VARIANT with ``try_parse_json``; bad JSON parses to NULL, so every field of it reads NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A timestamp written as ISO text: date, ``T``, time to the second, optional fraction.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL for NULL or unparsable text.

    Spark's parser stops after the first value. Read as the first of two array elements, text with
    anything behind its value no longer gives exactly that value and the marker 0.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(", 0]")))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == "0")
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def text_field(variant: Column | str, key: str) -> Column:
    """A top-level field as text: strings as they are, scalars in JSON spelling, JSON null as NULL."""
    return F.try_variant_get(_col(variant), f"$.{key}", "string")


def boolean_field(variant: Column | str, key: str) -> Column:
    """A top-level field that is a JSON ``true`` or ``false``; anything else, strings included, NULL."""
    v = _col(variant)
    path = f"$.{key}"
    return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "BOOLEAN",
                  F.try_variant_get(v, path, "boolean"))


def timestamp_field(variant: Column | str, key: str) -> Column:
    """A top-level ISO text field as a naive timestamp; NULL unless it is ``YYYY-MM-DDTHH:MM:SS[.f]``."""
    s = text_field(variant, key)
    return F.when(s.rlike(ISO_TIMESTAMP), s.try_cast("timestamp_ntz"))


def text_equals(text: Column | str, path: str, value: str) -> Column:
    """True when the JSON value at ``path`` reads as exactly ``value``; False otherwise, never NULL.

    JSON ``true`` and the string ``"true"`` both read as ``true``; ``"TRUE"`` does not.
    """
    return F.coalesce(F.try_variant_get(parse(text), path, "string") == F.lit(value), F.lit(False))


def is_json_true(text: Column | str, key: str) -> Column:
    """True only when the top-level field is the JSON literal ``true``; never NULL."""
    return F.coalesce(boolean_field(parse(text), key), F.lit(False))


def has_value(text: Column | str, path: str) -> Column:
    """True when ``path`` holds a non-null JSON value (an empty string counts)."""
    return F.try_variant_get(parse(text), path, "string").isNotNull()
