"""The single values inside JSON payloads of any shape.

Python's ``json`` reads a payload, because Spark's parsers refuse repeated keys, NaN or numbers
beyond a double. It runs over Arrow batches.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quill.functions.json_events import IntText

_VALUE = pa.struct(
    [
        ("path", pa.list_(pa.string())),
        ("kind", pa.string()),
        ("text", pa.string()),
        ("number", pa.float64()),
        ("integer", pa.int64()),
        ("flag", pa.bool_()),
    ]
)
_RESULT = pa.struct([("reason", pa.string()), ("found", pa.list_(_VALUE))])


def values_of(data: bytes | None) -> tuple[str | None, list[dict] | None]:
    """(reason, values) of one payload; the reason is None when it is accepted."""
    if data is None:
        return "not_json", None
    try:
        document = json.loads(data.decode("utf-8"), parse_int=IntText)
    except UnicodeDecodeError:
        return "not_utf8", None
    except (ValueError, RecursionError):
        return "not_json", None
    found, waiting = [], [((), document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            waiting += [((*path, key), inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [((*path, str(place)), inner) for place, inner in enumerate(value)]
        else:
            found.append({"path": path, **_single(value)})
    try:
        "".join([*(key for value in found for key in value["path"]), *(value.get("text") or "" for value in found)]).encode()
    except UnicodeEncodeError:  # an escape that stands for half a character
        return "not_text", None
    return None, found


def _single(value) -> dict:
    if isinstance(value, IntText):
        whole = int(value) if len(value) <= 20 else None
        fits = whole is not None and -(2**63) <= whole < 2**63
        return {"kind": "number", "number": float(value), "integer": whole if fits else None}
    if isinstance(value, bool):
        return {"kind": "boolean", "flag": value}
    if isinstance(value, float):
        return {"kind": "number", "number": value}
    return {"kind": "null"} if value is None else {"kind": "string", "text": value}


@F.arrow_udf(from_arrow_type(_RESULT))
def _payload_values(data: pa.Array) -> pa.Array:
    reasons, found = zip(*map(values_of, data.to_pylist())) if len(data) else ((), ())
    return pa.StructArray.from_arrays([pa.array(reasons, pa.string()), pa.array(found, pa.list_(_VALUE))], fields=list(_RESULT))


_payload_values_once = _payload_values.asNondeterministic()


def payload_values(data: str | Column) -> Column:
    """struct<reason, found>: why a binary payload is not one JSON value, or else the strings, numbers,
    booleans and nulls in it with the keys and list positions that lead there.

    It is marked non-deterministic so that Spark doesn't run it again for a filter on its result.
    """
    return _payload_values_once(F.col(data) if isinstance(data, str) else data)
