"""JSON expressions over Spark's VARIANT type.

API bodies are parsed once into VARIANT and inspected with built-in functions, so no
Python runs per row. ``schema_of_variant`` tells JSON null (``VOID``) from an absent
field (SQL NULL) and text from numbers, which a plain cast would blur: casting the text
``"12"`` or ``true`` to a number succeeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.common import col_of

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def with_parsed(df: DataFrame, body: str, name: str) -> DataFrame:
    """Add the body parsed into VARIANT as column ``name``, parsed once per row.

    The parse sits in a one-element generator: the optimizer would otherwise inline a
    projected parse into every predicate pushed below it and parse each body once per
    predicate.
    """
    return df.withColumn(name, F.explode(F.array(parse_body(F.col(body)))))


def parse_body(body) -> Column:
    """Parse text into VARIANT; null unless the whole text is one JSON value.

    Spark's parser stops after the first value. As the first of two elements of an array, a
    value with anything behind it no longer parses, or has no ``"end"`` right after it.
    """
    both = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), col_of(body), F.lit(',"end"]'))), "$", "array<variant>")
    end = F.try_variant_get(F.try_element_at(both, F.lit(2)), "$", "string")
    return F.when((F.size(both) == 2) & (end == "end"), F.try_element_at(both, F.lit(1)))


def is_json_object_text(body) -> Column:
    """True when the text is JSON whose top level is an object."""
    b = col_of(body)
    return F.coalesce(parse_body(b).isNotNull() & b.rlike(r"^\s*\{"), F.lit(False))


def field(v, path: str, type_name: str | None = None) -> Column:
    """A field of a VARIANT by JSON path, cast to a type when given; null when absent."""
    return F.try_variant_get(col_of(v), path, type_name or "variant")


def kind(v) -> Column:
    """The JSON kind of a VARIANT value, such as ``BIGINT``, ``STRING``, ``OBJECT<...>``."""
    return F.schema_of_variant(col_of(v))


def is_numeric(v) -> Column:
    """True when a VARIANT holds a JSON number."""
    k = kind(v)
    return k.isin(*_NUMERIC_KINDS) | k.startswith("DECIMAL")


def is_nonempty_text(v) -> Column:
    """True when a VARIANT holds a non-empty JSON string."""
    return (kind(v) == "STRING") & (F.length(F.try_variant_get(col_of(v), "$", "string")) > 0)


def numeric_as_long(v) -> Column:
    """A JSON number as bigint (fractions truncate); null for any other kind."""
    return F.when(is_numeric(v), F.try_variant_get(col_of(v), "$", "bigint"))
