"""Link tool calls with their results and write conversations as canonical JSON.

Calls and results are joined by conversation and call identifier.  A linked
call comes before its result, and a call that names another call in ``after``
comes behind that one; otherwise turns keep their order.  Arguments are checked
against the tool's schema.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportkit.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and no escapes beyond those JSON needs; ValueError for numbers it can't hold."""
    return _escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _escaped(text: str) -> str:
    """Halves of surrogate pairs as escapes, since no text column can hold them."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _is(value: object, kind: str) -> bool:
    return isinstance(value, _KINDS.get(kind, ())) and (kind == "boolean" or not isinstance(value, bool))


def _mismatch(value: object, schema: Mapping, name: str) -> str | None:
    """What is wrong with a value called ``name``, with all it holds: type, enum, required, properties and items."""
    kinds = schema.get("type", ())
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{name} is not of type {' or '.join(kinds)}"
    if "enum" in schema and not any(value == v and isinstance(value, bool) == isinstance(v, bool) for v in schema["enum"]):
        return f"{name} is not one of its values"
    if isinstance(value, dict):
        inside = f"{name}." if name else ""
        for key in schema.get("required", ()):
            if key not in value:
                return f"missing {inside}{key}"
        known = schema.get("properties")
        for key in sorted(value) if known is not None else ():
            if key not in known:
                return f"unexpected {inside}{key}"
            if wrong := _mismatch(value[key], known[key], f"{inside}{key}"):
                return wrong
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (_mismatch(v, schema["items"], f"{name}[{i}]") for i, v in enumerate(value))), None)
    return None


def problem(arguments: str | None, schema: Mapping | None) -> tuple[str | None, str | None]:
    """(canonical arguments, what is wrong with them), for an object schema with properties and required names."""
    if schema is None:
        return None, "unknown tool"
    try:
        given = json.loads(arguments or "")
        if not isinstance(given, dict):
            return None, "arguments are not an object"
        # A tool without properties takes no arguments.
        wrong = _mismatch(given, {"properties": {}, **schema}, "")
        return canonical(given), wrong and _escaped(wrong)
    except ValueError:  # NaN and infinite numbers included
        return None, "arguments are not JSON"
    except RecursionError:
        return None, "arguments are nested too deeply"


def _levels(calls: DataFrame) -> DataFrame:
    """Where each call belongs: ``level``, the latest turn of it and all calls it must follow, and ``behind``, their number.

    ``calls`` has one row per ``conv_id`` and ``call_id``, with ``turn`` and
    ``after``.  Every round doubles the stretch of links that a call has
    followed.  Links still open after as many steps as a conversation has calls
    lead into a circle, and then they end on its calls; those follow nothing.
    """
    key = ["conv_id", "call_id"]
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    state = stored(calls.select(*key, F.col("turn").alias("level"), F.lit(0).cast("long").alias("behind"), F.col("after").alias("next")))
    steps = 1
    while steps <= 2 * most and state.where("next is not null").limit(1).count():
        ahead = state.select("conv_id", F.col("call_id").alias("next"), F.col("level").alias("_level"), F.col("behind").alias("_behind"),
                             F.col("next").alias("_next"))
        state = stored(state.join(ahead, ["conv_id", "next"], "left").select(
            *key, F.greatest("level", "_level").alias("level"), (F.col("behind") + F.coalesce(F.col("_behind") + 1, F.lit(0))).alias("behind"),
            F.col("_next").alias("next")))
        steps *= 2
    circle = state.where("next is not null").select("conv_id", F.col("next").alias("call_id"), F.lit(True).alias("_circle")).distinct()
    if not circle.limit(1).count():
        return state.drop("next")
    return _levels(calls.join(circle, key, "left").withColumn("after", F.when(F.col("_circle").isNull(), F.col("after"))).drop("_circle"))


def link_calls(events: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per event, in a valid order, with calls and results linked.

    ``events`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
    ``tool``, ``arguments`` (JSON text of a call) and ``after`` (identifier of a
    call that must come first).  A row with ``tool`` is a call; one with only
    ``call_id`` is a result; others are plain turns.

    Adds ``status``: ``ok``, ``no result``, ``no call``, ``repeated`` (an
    identifier used again; the first by turn counts) or what is wrong with the
    arguments; plain turns have none.  ``place`` numbers the events of a
    conversation from 0 in their new order, and ``message`` is the event as
    canonical JSON.  Calls that follow each other in a circle keep their turns'
    places.  Null identifiers link nothing.
    """
    known = {k: dict(v) for k, v in schemas.items()}

    def check(tools: pa.Array, arguments: pa.Array) -> pa.Array:
        found = [(None, None) if t is None else problem(a, known.get(t)) for t, a in zip(tools.to_pylist(), arguments.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["arguments", "wrong"])

    key = ["conv_id", "call_id"]
    kind = F.when(F.col("call_id").isNull(), "turn").when(F.col("tool").isNotNull(), "call").otherwise("result")
    same = Window.partitionBy(*key, "kind").orderBy("turn", "text", "arguments")
    rows = events.select("conv_id", "turn", "role", "text", "call_id", "tool", "after", kind.alias("kind"),
                         F.arrow_udf(check, "struct<arguments:string,wrong:string>")("tool", "arguments").alias("checked")) \
        .select("*", "checked.arguments", "checked.wrong").drop("checked")
    linked, plain = rows.where("kind != 'turn'"), rows.where("kind = 'turn'")
    linked = linked.withColumn("copy", F.row_number().over(same))
    calls = _levels(stored(linked.where("kind = 'call' and copy = 1 and conv_id is not null").select(*key, "turn", "after")))
    results = linked.where("kind = 'result' and copy = 1").select(*key, F.lit(True).alias("answered"))
    linked = linked.join(calls, key, "left").join(results, key, "left")
    status = F.when(F.col("copy") > 1, "repeated").when(F.col("kind") == "result", F.when(F.col("level").isNull(), "no call").otherwise("ok")) \
        .when(F.col("wrong").isNotNull(), F.col("wrong")).when(F.col("answered").isNull(), "no result").otherwise("ok")
    shape = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "kind"]
    # At the same level a call stands behind the calls it follows, and a result right behind its call.
    depth = 2 * F.coalesce("behind", F.lit(0)) + (F.col("kind") == "result").cast("int")
    everything = linked.select(*shape, status.alias("status"), F.greatest("turn", "level").alias("_at"), depth.alias("_depth")).unionByName(
        plain.select(*shape, F.lit(None).cast("string").alias("status"), F.col("turn").alias("_at"), F.lit(0).alias("_depth")))
    order = Window.partitionBy("conv_id").orderBy("_at", "_depth", "turn", "kind", "call_id", "text")

    def write(*columns: pa.Array) -> pa.Array:
        names = ("role", "content", "call_id", "tool", "arguments")
        return pa.array([canonical({n: json.loads(v) if n == "arguments" else v for n, v in zip(names, row) if v is not None})
                         for row in zip(*(c.to_pylist() for c in columns))], pa.string())

    return everything.withColumn("place", F.row_number().over(order) - 1).select(
        "conv_id", "place", "turn", "role", "call_id", "tool", "status",
        F.arrow_udf(write, "string")("role", "text", "call_id", "tool", "arguments").alias("message"))
