"""Strict JSON parsing of text columns.

Spark's JSON parsers read the first JSON value of a text and ignore whatever
follows it, so ``{"a":1}\\n{"a":2}`` or ``{"a":1} junk`` parse as one object.
Wrapped in brackets, trailing content is a syntax error or a second array
element, unless it closes the bracket itself, as in ``{"a":1}] junk``.  Such a
text fails when wrapped as the member of an object, so both are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportkit.functions.dates import as_col


def parse_json_strict(text: Column | str) -> Column:
    """The text as a ``VARIANT`` when it is exactly one JSON value, else NULL (never an error)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), as_col(text), F.lit("]")))
    values = F.try_variant_get(wrapped, "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), as_col(text), F.lit("}")))
    return F.when((F.size(values) == 1) & member.isNotNull(), F.element_at(values, 1))


def is_object(v: Column) -> Column:
    """Whether a parsed ``VARIANT`` is a JSON object; false for NULL."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
