"""Fields of JSON objects with their kind and exact text.

Spark's JSON functions print numbers anew (12.50 becomes 12.5) and ignore text
after the first value. Catalogue pages need both exact, so each task parses its
own pages here, a hundred at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import functions as F

ELEMENTS_TYPE = "array<map<string, struct<kind: string, text: string>>>"


class Number(str):
    """A JSON number as it was written."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _clean(text: str) -> str:
    """Text with unpaired surrogates, which UTF-8 cannot hold, replaced."""
    return text.encode("utf-8", "replace").decode("utf-8")


def json_text(value) -> str:
    """JSON text of a parsed value, numbers as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def field(value) -> tuple[str, str | None]:
    """(kind, text): a string's own text, null for JSON null, else the value's JSON text."""
    if value is None:
        return "null", None
    if isinstance(value, Number):
        return "number", str(value)
    if isinstance(value, str):
        return "string", _clean(value)
    return "other", _clean(json_text(value))


def array_elements(body: str | None, key: str, fields: frozenset[str]) -> list[dict] | None:
    """The chosen fields of every element of the array under ``key``; an element that is no object has none.

    None when the body is null, is not exactly one JSON object or holds no such
    array. Of a repeated key the last value counts.
    """
    try:
        doc = json.loads(body or "", parse_int=Number, parse_float=Number, parse_constant=_not_json)
        items = doc.get(key) if isinstance(doc, dict) else None
        if not isinstance(items, list):
            return None
        return [{k: field(v) for k, v in ((_clean(k), v) for k, v in e.items()) if k in fields} if isinstance(e, dict) else {} for e in items]
    except (ValueError, RecursionError):
        return None


def elements_column(key: str, fields: Iterable[str]):
    """A function that turns a column of JSON bodies into the elements of the array under ``key``.

    Only the chosen fields leave Python: the others can be most of a page.
    Not with Arrow: its batches hold ten thousand pages, all of them parsed before the first is passed on.
    """
    chosen = frozenset(fields)
    return F.udf(lambda body: array_elements(body, key, chosen), ELEMENTS_TYPE, useArrow=False)
