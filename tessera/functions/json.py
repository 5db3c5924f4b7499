"""JSON document helpers.

Spark's ``try_parse_json`` reads the first JSON value of a string and ignores what
follows it, so a body only counts as one JSON object if it also parses inside an array and
as a member. That settles almost every document in the JVM. Spark's parser refuses some
well-formed bodies for their depth or the length of their numbers, so what it refuses is
decided by Python's strict parser, in Arrow batches that hold nothing else.
"""

from __future__ import annotations

import functools
import json
import json.scanner
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The check runs in Python workers; shipping this module's functions by value means
# executors need pandas but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


STRING = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"')
BRACKET = re.compile(r"([\[\]{}])")


def _load(text: str):
    """Parse strictly; numbers stay text, so their length does not matter."""
    return json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)


def _is_deep_object(text: str) -> bool:
    """Check an object nested too deep for the parser: every array and object on its own.

    Strings count as empty and checked inner values as 0, so each piece is short and flat.
    """
    open_: list[list[str]] = [[]]
    for part in BRACKET.split(STRING.sub('""', text)):
        if part in ("[", "{"):
            open_.append([part])
        elif part in ("]", "}"):
            piece = "".join(open_.pop()) + part
            try:
                _load(piece)
            except ValueError:
                return False
            if not open_:
                return False
            open_[-1].append("0")
        else:
            open_[-1].append(part)
    return len(open_) == 1 and "".join(open_[0]).strip(" \t\n\r") == "0" and text.lstrip(" \t\n\r").startswith("{")


def _is_object(text: str | None) -> bool:
    if text is None:
        return False
    try:
        return isinstance(_load(text), dict)
    except ValueError:
        return False
    except RecursionError:
        return _is_deep_object(text)


def _is_object_batch(bodies: pd.Series) -> pd.Series:
    return bodies.map(_is_object).astype(bool)


@functools.cache
def _is_object_udf():
    return F.pandas_udf(_is_object_batch, "boolean")


def is_json_object(text: str | Column) -> Column:
    """True when ``text`` is one complete, well-formed JSON object (``{}`` included)."""
    text = F.col(text) if isinstance(text, str) else text
    inside = [F.concat(F.lit(before), text, F.lit(after)) for before, after in (("[", "]"), ('{"x":', "}"))]
    parsed = F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull()
    known = F.coalesce(parsed & text.startswith("{"), F.lit(False))
    return known | _is_object_udf()(F.when(~known, text))


class _DeepDecoder(json.JSONDecoder):
    """A decoder without a limit on nesting: it recurses in Python instead of in C."""

    def __init__(self, **options):
        super().__init__(**options)
        self.parse_object, self.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
        self.scan_once = json.scanner.py_make_scanner(self)


def _decode(text: str):
    """Parse strictly; every number becomes 0.0, since only its type matters."""
    numbers = dict(parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_reject_constant)
    try:
        return json.loads(text, **numbers)
    except RecursionError:
        before = sys.getrecursionlimit()
        sys.setrecursionlimit(max(before, 4 * len(text) + 1000))
        try:
            return _DeepDecoder(**numbers).decode(text)
        finally:
            sys.setrecursionlimit(before)


TYPE_NAMES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _fields(text: str | None) -> list[str] | None:
    """``type:path`` of every field of an object, once each, after an empty entry; null for anything else."""
    try:
        document = None if text is None else _decode(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    found, waiting = {""}, [("", document)]
    while waiting:
        prefix, parent = waiting.pop()
        for name, value in parent.items():
            # An escaped half of a surrogate pair has no UTF-8 form.
            path = prefix + name.encode("utf-8", "replace").decode()
            found.add(f"{TYPE_NAMES[type(value)]}:{path}")
            if isinstance(value, dict):
                waiting.append((path + ".", value))
    return sorted(found)


def _fields_batch(bodies: pd.Series) -> pd.Series:
    return bodies.map(_fields)


@functools.cache
def _fields_udf():
    return F.pandas_udf(_fields_batch, "array<string>")


def object_fields(text: str | Column) -> Column:
    """The fields of a JSON object at any depth as ``type:dotted.path``, after one empty entry.

    Null if ``text`` is not one well-formed object. Arrays are not entered, and the last value
    of a repeated name counts.
    """
    return _fields_udf()(F.col(text) if isinstance(text, str) else text)


#: Levels of a document that can be read if it is nested deeper than Spark's parser allows.
READABLE_LEVELS = 500
TOKEN = re.compile(STRING.pattern + r'|[\[\]{}]|[^"\[\]{}]+')
LONG_NUMBER = re.compile(r"-?[0-9][0-9.eE+-]{999,}")


def _short_number(match: re.Match) -> str:
    number = float(match[0])
    return repr(number) if math.isfinite(number) else "null"


def _readable(text: str | None) -> str | None:
    """An object that Spark's parser refuses, with null for all that lies too deep; null for anything else.

    Numbers of 1,000 digits and more are rounded, and null where no double holds them.
    """
    if not _is_object(text):
        return None
    level, kept = 0, []
    for token in TOKEN.findall(text):
        if token in ("[", "{"):
            level += 1
            if level == READABLE_LEVELS + 1:
                kept.append("null")
        if level <= READABLE_LEVELS:
            kept.append(token if token.startswith('"') else LONG_NUMBER.sub(_short_number, token))
        if token in ("]", "}"):
            level -= 1
    return "".join(kept)


def _readable_batch(bodies: pd.Series) -> pd.Series:
    return bodies.map(_readable)


@functools.cache
def _readable_udf():
    return F.pandas_udf(_readable_batch, "string")


def parse_document(text: str | Column) -> Column:
    """The body as a variant, or null if it is not JSON.

    With ``spark.sql.variant.allowDuplicateKeys`` the last value of a repeated key counts.
    Of an object that is too deep for Spark's parser, the upper ``READABLE_LEVELS`` are read.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_parse_json(text)
    return F.coalesce(parsed, F.try_parse_json(_readable_udf()(F.when(parsed.isNull(), text))))


def variant_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(value)


def json_path(field_path: str) -> str:
    """A variant path for a dotted field path, quoting every name."""
    parts = [p for p in field_path.split(".")]
    if not parts or any(p == "" for p in parts):
        raise ValueError(f"bad field path: {field_path!r}")
    quoted = "".join("['" + p.replace("'", "\\'") + "']" for p in parts)
    return "$" + quoted
