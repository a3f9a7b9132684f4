"""Look into JSON payloads that no declared schema describes.

``recovered_events`` finds usable events inside payloads the strict check rejects;
``field_kinds`` reports which fields payloads have and what kinds of values they hold.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.functions.json_events import (
    EVENT_ARROW,
    EVENT_SCHEMA,
    IntText,
    check_event,
    fits_long,
)


def events_within(text: str) -> list[dict]:
    """The events among the complete JSON objects of ``text``, found from left to right.

    Objects inside another one are part of it and not looked at.
    """
    found, decoder = [], json.JSONDecoder(parse_int=IntText)
    at = text.find("{")
    while at >= 0:
        try:
            _, end = decoder.raw_decode(text, at)
        except (ValueError, RecursionError):
            end = at + 1
        else:
            reason, keys, event = check_event(text[at:end].encode("utf-8"))
            if reason is None and keys:
                found.append(event)
        at = text.find("{", end)
    return found


@F.arrow_udf(T.ArrayType(EVENT_SCHEMA))
def _recovered(data: pa.Array) -> pa.Array:
    out = []
    for payload in data.to_pylist():
        reason = check_event(payload)[0]
        rejected = payload is not None and reason not in (None, "not_utf8")
        out.append(events_within(payload.decode("utf-8")) if rejected else None)
    return pa.array(out, pa.list_(EVENT_ARROW))


_recovered_once = _recovered.asNondeterministic()


def recovered_events(data: str | Column) -> Column:
    """The events within a rejected payload; NULL for accepted payloads and those not in UTF-8."""
    return _recovered_once(data)


KINDS = ("strings", "booleans", "numbers", "records", "not_integers", "lists")
_KINDS_ARROW = pa.schema([("path", pa.list_(pa.string())), *((k, pa.int64()) for k in KINDS)])


def _count_kinds(doc: dict, seen: dict[tuple, dict]) -> None:
    todo = [((), doc)]
    while todo:
        above, record = todo.pop()
        for key, value in record.items():
            path = (*above, key.encode("utf-8", "replace").decode("utf-8"))
            field = seen.setdefault(path, dict.fromkeys(KINDS, 0))
            values = [value]
            while values:
                v = values.pop()
                if isinstance(v, list):
                    field["lists"] += 1
                    values += v
                elif isinstance(v, dict):
                    field["records"] += 1
                    todo.append((path, v))
                elif isinstance(v, bool):
                    field["booleans"] += 1
                elif isinstance(v, (IntText, float)):
                    field["numbers"] += 1
                    field["not_integers"] += not fits_long(v)
                elif v is not None:
                    field["strings"] += 1


def field_kinds(payloads: DataFrame, data: str = "data") -> DataFrame:
    """(path, strings, booleans, numbers, records, not_integers, lists): how often each field
    of the payloads that are one JSON object holds a value of each kind.

    A list counts its elements. Rows are sums over parts of the payloads; a path has several.
    """

    def count(batches):
        for batch in batches:
            seen: dict[tuple, dict] = {}
            for payload in batch.column(0).to_pylist():
                if check_event(payload)[1] is not None:  # one JSON object
                    _count_kinds(json.loads(payload.decode("utf-8"), parse_int=IntText), seen)
            rows = [{"path": list(path), **kinds} for path, kinds in seen.items()]
            yield pa.RecordBatch.from_pylist(rows, schema=_KINDS_ARROW)

    schema = "path array<string>, " + ", ".join(f"{k} bigint" for k in KINDS)
    return payloads.select(data).mapInArrow(count, schema)
