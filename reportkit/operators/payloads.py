"""JSON, XML and binary payload jobs over a table with one payload per row.

JSON is parsed JVM-side into Spark's ``VARIANT`` with a strict parse (the whole
text must be one JSON value), so a malformed or trailing-garbage body yields
NULL fields and never fails the job.  Spark's XPath
functions fail the whole job on a body that is not well-formed, so XML bodies
are parsed by a small Python helper applied per Arrow batch with
``mapInPandas``; it emits flat rows, and everything after it (casts, maps,
filters) is JVM-side again.  XML export is built from string expressions,
with escaping, entirely in the JVM.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.dates import as_col
from reportkit.functions.jsontext import parse_json_strict

# The parsing helpers below run in Python workers on executors.  Shipping this
# module by value means executors need only PySpark, not an installed reportkit.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- JSON ------------------------------------------------------------------------------


def json_fields(col: Column | str, fields: Mapping[str, str]) -> dict[str, Column]:
    """Top-level members of a JSON text by name, each read as a Spark type.

    A member that is absent, JSON ``null`` or not convertible gives NULL, as
    does a body that is not valid JSON.  Nested members of the same name do not
    count.
    """
    v = parse_json_strict(as_col(col))
    return {name: F.try_variant_get(v, f"$['{name}']", t) for name, t in fields.items()}


def extract_json_fields(df: DataFrame, col: str, fields: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL payload with the named top-level fields."""
    exprs = json_fields(col, fields)
    return df.where(F.col(col).isNotNull()).select(*keep, *[e.alias(n) for n, e in exprs.items()])


# --- XML parsing (per-row helper, applied per Arrow batch) -------------------------------


def _local(name: str) -> str:
    """A name without the address of its namespace."""
    return name.rpartition("}")[2]


def _parse(text: str | None) -> ET.Element | None:
    """The root of a well-formed body, else None; elements are named without their namespace.

    So are attributes, unless two of one element would then share a name.
    """
    if text is None:
        return None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    for el in root.iter():
        el.tag = _local(el.tag)
        if any(name.startswith("{") for name in el.attrib):
            names = [_local(name) for name in el.attrib]
            el.attrib = {own if names.count(own) == 1 else name: value for own, (name, value) in zip(names, el.attrib.items())}
    return root


def _text(el: ET.Element | None) -> str | None:
    return None if el is None else "".join(el.itertext())


def _first_below(root: ET.Element, tag: str) -> ET.Element | None:
    for el in root.iter(tag):
        if el is not root:
            return el
    return None


def _walk(root: ET.Element) -> Iterator[tuple[int, ET.Element]]:
    """Elements in document (pre-)order with their depth."""
    stack = [(0, root)]
    while stack:
        depth, el = stack.pop()
        yield depth, el
        stack.extend((depth + 1, child) for child in reversed(list(el)))


def first_tag_text_batches(key: str, col: str, tag: str):
    """mapInPandas function: ``(key, well_formed, value)`` per body."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ok, values = [], []
            for body in pdf[col]:
                root = _parse(body)
                ok.append(root is not None)
                values.append(None if root is None else _text(_first_below(root, tag)))
            yield pd.DataFrame({key: pdf[key], "well_formed": ok, "value": values})
    return run


def xml_first_tag_text(df: DataFrame, key: str, col: str, tag: str) -> DataFrame:
    """Per non-NULL body: whether it is well-formed and the text of the first element
    named ``tag`` below the root (NULL when none or malformed)."""
    src = df.where(F.col(col).isNotNull()).select(key, col)
    ktype = src.schema[key].dataType.simpleString()
    return src.mapInPandas(first_tag_text_batches(key, col, tag),
                           f"{key} {ktype}, well_formed boolean, value string")


def element_walk_batches(key: str, col: str):
    """mapInPandas function: one row per element, or one error row per malformed body."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k, body in zip(pdf[key], pdf[col]):
                root = _parse(body)
                if root is None:
                    rows.append((k, 0, None, None, None, "malformed"))
                    continue
                for pos, (depth, el) in enumerate(_walk(root), start=1):
                    rows.append((k, pos, depth, el.tag, json.dumps(dict(el.attrib)), None))
            yield pd.DataFrame(rows, columns=[key, "position", "depth", "tag", "attributes_json", "error"])
    return run


def explode_xml_elements(df: DataFrame, key: str, col: str, children_only: bool = False) -> DataFrame:
    """One row per element in document order with position, depth, tag and attributes.

    ``children_only`` keeps the root's children only.  A body that is not
    well-formed gives one row with position 0 and error ``malformed``.
    """
    src = df.where(F.col(col).isNotNull()).select(key, col)
    ktype = src.schema[key].dataType.simpleString()
    rows = src.mapInPandas(element_walk_batches(key, col),
                           f"{key} {ktype}, position int, depth int, tag string, attributes_json string, error string")
    out = rows.select(key, "position", "depth", "tag",
                      F.from_json("attributes_json", "map<string,string>").alias("attributes"), "error")
    if children_only:
        out = out.where((F.col("depth") == 1) | F.col("error").isNotNull())
    return out


def record_batches(key: str, col: str, record_tag: str, attr: Mapping[str, str], children: Mapping[str, str],
                   descendants: Mapping[str, str], paths: Mapping[str, str]):
    """mapInPandas function: one row per ``record_tag`` element, ``_ok`` false for malformed bodies."""
    names = [*attr, *children, *descendants, *paths]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k, body in zip(pdf[key], pdf[col]):
                root = _parse(body)
                if root is None:
                    rows.append((k, False, None, body, *([None] * len(names))))
                    continue
                doc = {n: _text(root.find(p)) for n, p in paths.items()}
                for pos, el in enumerate(root.iter(record_tag), start=1):
                    vals = [el.attrib.get(a) for a in attr.values()]
                    vals += [_text(el.find(c)) for c in children.values()]
                    vals += [_text(_first_below(el, d)) for d in descendants.values()]
                    vals += [doc[n] for n in paths]
                    rows.append((k, True, pos, None, *vals))
            yield pd.DataFrame(rows, columns=[key, "_ok", "position", "_body", *names])
    return run


def xml_records(df: DataFrame, key: str, col: str, record_tag: str, attr: Mapping[str, str] | None = None,
                children: Mapping[str, str] | None = None, descendants: Mapping[str, str] | None = None,
                paths: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of one element type from XML bodies, and the bodies that are not well-formed.

    Output fields come from the record's attributes (``attr``), the text of its
    direct children (``children``), the first descendant with a tag
    (``descendants``) and paths from the document root (``paths``), all as
    strings with entities decoded.  Returns ``(records, quarantine)``.
    """
    attr, children, descendants, paths = attr or {}, children or {}, descendants or {}, paths or {}
    names = [*attr, *children, *descendants, *paths]
    src = df.where(F.col(col).isNotNull()).select(key, col)
    ktype = src.schema[key].dataType.simpleString()
    schema = ", ".join([f"{key} {ktype}", "_ok boolean", "position int", "_body string",
                        *[f"{n} string" for n in names]])
    rows = src.mapInPandas(record_batches(key, col, record_tag, attr, children, descendants, paths), schema)
    records = rows.where(F.col("_ok")).drop("_ok", "_body")
    quarantine = rows.where(~F.col("_ok")).select(key, F.col("_body").alias(col))
    return records, quarantine


# --- XML export -------------------------------------------------------------------------

XML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]


def xml_escape(c: Column) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"`` for XML text and attribute values."""
    for ch, rep in XML_ESCAPES:
        c = F.replace(c, F.lit(ch), F.lit(rep))
    return c


def xml_element(tag: str, value: Column) -> Column:
    """``<tag>escaped</tag>``; NULL (so left out) when the value is NULL."""
    return F.concat(F.lit(f"<{tag}>"), xml_escape(value.cast("string")), F.lit(f"</{tag}>"))


def xml_parent(tag: str, children: Sequence[Column]) -> Column:
    """``<tag>children</tag>`` skipping NULL children; NULL when every child is NULL."""
    inner = F.concat_ws("", *children)
    any_child = F.greatest(*[c.isNotNull() for c in children]) if len(children) > 1 else children[0].isNotNull()
    return F.when(any_child, F.concat(F.lit(f"<{tag}>"), inner, F.lit(f"</{tag}>")))


def xml_document(tag: str, attributes: Mapping[str, Column], children: Sequence[Column]) -> Column:
    """One element with optional attributes (NULL ones left out) and children."""
    attrs = F.concat_ws("", *[F.concat(F.lit(f' {n}="'), xml_escape(v.cast("string")), F.lit('"'))
                              for n, v in attributes.items()])
    return F.concat(F.lit(f"<{tag}"), attrs, F.lit(">"), F.concat_ws("", *children), F.lit(f"</{tag}>"))


# --- Base64 ------------------------------------------------------------------------------


def base64_one_line(col: Column | str) -> Column:
    """Standard Base64 of a binary column on one line (Spark's encoder may wrap at 76)."""
    return F.translate(F.base64(as_col(col)), "\r\n", "")
