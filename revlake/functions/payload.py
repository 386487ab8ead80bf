"""Decoding and parsing message bodies.

Two parsers are used on purpose.  The stream parses bodies with Spark's
``from_json`` against a fixed three-field schema (fast, JVM-side).  The
admission gateway, the index relay and the legacy key check follow the
standard JSON reader of the services that receive messages (NaN and repeated
keys accepted, trailing text refused), which Spark's own parsers do not
reproduce, so they share one Arrow-batched helper.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, functions as F, types as T

from revlake.schemas import REVIEW_PAYLOAD


def decode_utf8(value: Column | str) -> Column:
    """Binary message value as text, invalid UTF-8 bytes replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


_LAST = "end of body"


def parse_review(value: Column | str, ids: Sequence[str] = ()) -> Column:
    """Struct of ``content``, ``rating`` and ``timeline.review_created_date``, then the keys of ``ids``.

    Keys are case-sensitive; a body that is not one JSON object and nothing
    else gives null; a rating that is not a 32-bit JSON integer is null, and so
    is an id that is not a 64-bit one; a JSON number in ``content`` becomes its
    text.
    """
    schema = T.StructType(REVIEW_PAYLOAD.fields + [T.StructField(name, T.LongType()) for name in ids])
    # Spark's reader stops after the first value.  As an element of a list, the body
    # must be followed by what comes next in the list, so text after it shows.
    body = F.concat(F.lit("["), decode_utf8(value), F.lit(f',{{"content": "{_LAST}"}}]'))
    read = F.array(F.from_json(body, T.ArrayType(schema)))
    alone = F.filter(read, lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["content"] == _LAST))
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


# What the standard reader makes of one body.
GATEWAY_PARSE = T.StructType(
    [
        T.StructField("parses", T.BooleanType()),
        T.StructField("truthy", T.BooleanType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
    ]
)


_BROKEN = object()


def _load(raw):
    """The body's JSON value; nesting too deep for the reader counts as broken."""
    if raw is None:
        return _BROKEN
    try:
        return json.loads(bytes(raw).decode("utf-8"))
    except (ValueError, RecursionError):
        return _BROKEN


def _valid_text(text: str) -> str:
    """The text with half surrogate pairs, which JSON can spell but UTF-8 can't, replaced."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _gateway_parse_one(raw) -> tuple:
    obj = _load(raw)
    if obj is _BROKEN:
        return (False, False, False, None)
    if isinstance(obj, dict):
        return (True, bool(obj), True, [_valid_text(k) for k in obj])
    return (True, bool(obj), False, None)


@F.pandas_udf(GATEWAY_PARSE)
def gateway_parse(values: pd.Series) -> pd.DataFrame:
    """Parse each body (bytes) as the receiving services' JSON reader does."""
    parses, truthy, is_object, keys = zip(*map(_gateway_parse_one, values)) if len(values) else ((), (), (), ())
    return pd.DataFrame({"parses": parses, "truthy": truthy, "is_object": is_object, "keys": keys})


def gateway_texts(value: Column, keys: list[str]) -> Column:
    """The strings under ``keys`` of a body that is a JSON object, null where there is none."""

    @F.pandas_udf("array<string>")
    def texts(values: pd.Series) -> pd.Series:
        objects = (obj if isinstance(obj := _load(v), dict) else {} for v in values)
        return pd.Series([[_valid_text(t) if isinstance(t := o.get(k), str) else None for k in keys] for o in objects], dtype=object)

    return texts(value.cast("binary"))


FIELD_TYPES = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())]))
_JSON_TYPES = {dict: "object", str: "string", bool: "boolean", int: "number", float: "number"}
_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))


def _fields_of(obj: dict) -> tuple[tuple[str, str], ...]:
    found, todo = set(), [(_valid_text(k), v) for k, v in obj.items()]
    while todo:
        path, value = todo.pop()
        if isinstance(value, list):
            todo.extend((path, v) for v in value)
        elif value is not None:
            found.add((path, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                todo.extend((f"{path}.{_valid_text(k)}", v) for k, v in value.items())
    return tuple(sorted(found))


@F.arrow_udf(FIELD_TYPES)
def field_types(values: pa.Array) -> pa.Array:
    """The fields of a body that is a JSON object, each with its JSON types; null for any other body.

    A path is made of the keys that lead to a value, joined by dots.  Elements
    of an array count under the array's own path.  Nulls have no type.
    Bodies of one shape share its list of fields.
    """
    read, shapes = (_load(v.as_py()) for v in values), {}
    shape_of = [shapes.setdefault(_fields_of(obj), len(shapes)) if isinstance(obj, dict) else None for obj in read]
    lists = pa.array([[{"path": path, "type": kind} for path, kind in shape] for shape in shapes], _FIELDS)
    return lists.take(pa.array(shape_of, pa.int32()))
