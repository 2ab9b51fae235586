"""Broker messages: subscription matching, device id from the topic, payload validation and decoding.

Validation follows the grammar of Python's ``json`` module: any single JSON value is valid, NaN /
Infinity literals and repeated keys are accepted, and anything after the value (other than space,
tab, CR, LF) is not; integers may have any length, and nesting is limited only by the parser's stack
(thousands of levels). Spark's JSON readers disagree with that grammar on those
edge cases, so the check runs in an Arrow-batched pandas UDF; it also decodes the reading fields in
the same pass so that a payload is parsed once.
"""

from __future__ import annotations

import json
import math
import sys
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_SUBSCRIPTION = "edge/sensors/#"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"

PAYLOAD_STRUCT = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("reading_us", T.LongType()),
])

_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1

# Ship the payload helpers with the UDF itself, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_matches(topic: str | Column, pattern: str = SENSOR_SUBSCRIPTION) -> Column:
    """Broker subscription matching: '+' is one level, a final '#' is the parent and all below it.

    Matching is literal and case-sensitive. A pattern starting with a wildcard does not match topics
    starting with '$' (broker-internal topics)."""
    t = col_(topic)
    levels = pattern.split("/")
    if "+" not in levels and levels[-1] == "#" and "#" not in levels[:-1] and len(levels) > 1:
        parent = "/".join(levels[:-1])
        return (t == F.lit(parent)) | t.startswith(parent + "/")
    if "+" not in levels and "#" not in levels:
        return t == F.lit(pattern)
    parts = []
    for i, level in enumerate(levels):
        if level == "#":
            regex_tail = "(/.*)?" if i > 0 else ".*"
            parts.append(regex_tail)
            break
        piece = "[^/]*" if level == "+" else "\\Q" + level.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        parts.append(("/" if i > 0 else "") + piece)
    cond = t.rlike("^(?s)" + "".join(parts) + "$")
    if levels[0] in ("+", "#"):
        cond = cond & ~t.startswith("$")
    return cond


def topic_device(topic: str | Column, level: int = 2, default: str = "unknown") -> Column:
    """The topic piece at ``level`` (0-based) split at every '/', exactly (may be empty);
    ``default`` when the topic has fewer pieces."""
    return F.coalesce(F.get(F.split(col_(topic), "/", -1), level), F.lit(default))


def is_telemetry_topic(topic: str | Column, prefix: str = "edge/sensors", leaf: str = "telemetry") -> Column:
    """Topics of exactly the form '<prefix>/<device>/<leaf>'."""
    parts = F.split(col_(topic), "/", -1)
    n_prefix = len(prefix.split("/"))
    return (F.size(parts) == n_prefix + 2) & col_(topic).startswith(prefix + "/") & \
        (F.get(parts, n_prefix + 1) == F.lit(leaf))


def _finite_number(value) -> float | None:
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
        return None
    try:
        out = float(value)
    except (OverflowError, ValueError):
        return None
    return out if math.isfinite(out) else None


def _epoch_micros(value) -> int | None:
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
        return None
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if isinstance(value, Decimal) and value.adjusted() > 20:
        return None
    try:
        us = int((Decimal(value) * 1_000_000).to_integral_value(rounding=ROUND_HALF_EVEN))
    except (ArithmeticError, ValueError):
        return None
    return us if _LONG_MIN <= us <= _LONG_MAX else None


def _exact_float(text: str) -> Decimal | float:
    """A JSON number with a fraction or exponent, exact unless its exponent is beyond any decimal."""
    try:
        return Decimal(text)
    except ArithmeticError:
        return float(text)


def _whole_number(text: str) -> int | float:
    """A JSON integer; one of thousands of digits, which no field can hold and ``int`` refuses, as infinity."""
    return int(text) if len(text) < 4000 else float(text)


def _storable(text: str) -> str:
    """The text with U+FFFD for each lone surrogate, which JSON escapes allow but UTF-8 can't hold."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def inspect_payload_bytes(payload: bytes | None) -> tuple:
    """(reason, is_object, device_id, seq, temperature, humidity, voltage, reading_us) of one payload."""
    if payload is None:
        return (INVALID_JSON, None, None, None, None, None, None, None)
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return (INVALID_UTF8, None, None, None, None, None, None, None)
    try:
        value = json.loads(text, parse_float=_exact_float, parse_int=_whole_number)
    except Exception:
        return (INVALID_JSON, None, None, None, None, None, None, None)
    if not isinstance(value, dict):
        return (None, False, None, None, None, None, None, None)
    device = value.get("device_id")
    seq = value.get("seq")
    seq = seq if isinstance(seq, int) and not isinstance(seq, bool) and _LONG_MIN <= seq <= _LONG_MAX else None
    return (
        None,
        True,
        _storable(device) if isinstance(device, str) else None,
        seq,
        _finite_number(value.get("temperature")),
        _finite_number(value.get("humidity")),
        _finite_number(value.get("voltage")),
        _epoch_micros(value.get("timestamp")),
    )


def _inspect_batch(payloads: pd.Series) -> pd.DataFrame:
    given = payloads[payloads.notna()]
    out = pd.DataFrame([inspect_payload_bytes(p) for p in given], columns=[f.name for f in PAYLOAD_STRUCT.fields], index=given.index)
    out["is_object"] = out["is_object"].astype("object")
    for name in ("seq", "reading_us"):
        out[name] = out[name].astype("Int64")
    return out.reindex(payloads.index)


# Declared non-deterministic only so that the optimizer never copies the call into both a filter and
# a projection: each payload is parsed exactly once per plan.
inspect_payload = F.pandas_udf(_inspect_batch, PAYLOAD_STRUCT).asNondeterministic()


def field_entries(payload: bytes) -> list[str]:
    """'<type><path>' of a payload that is a JSON object and of every field in it, objects within it included.

    A path has '/' before each key, as in JSON Pointer: '~' in a key is '~0' and '/' is '~1'. The object itself has an empty
    path. Other payloads give nothing."""
    try:
        # Only the types matter, so numbers are never converted.
        value = json.loads(bytes(payload).decode("utf-8"), parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    except Exception:
        return []
    if not isinstance(value, dict):
        return []
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "integer", float: "number"}
    entries, waiting = {"object"}, [("", value)]
    while waiting:
        path, parent = waiting.pop()
        for key, child in parent.items():
            field = path + "/" + _storable(key).replace("~", "~0").replace("/", "~1")
            entries.add(names[type(child)] + field)
            if isinstance(child, dict):
                waiting.append((field, child))
    return list(entries)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _inspect_fields(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda p: None if p is None else field_entries(p))


def payload_text(payload: str | Column) -> Column:
    """Payload bytes as text; exact for payloads that passed the UTF-8 check."""
    return col_(payload).cast("string")


# The producer's own serialisation of a reading, byte for byte (keys in order, ", " and ": " as
# separators, printable-ASCII device id without escapes, JSON number grammar, device time with at most
# nine fraction digits). Any text matching it is a single valid JSON object under Python's grammar, so
# such payloads are decoded with built-in functions and only the others need the Python parser.
_JSON_INT = "-?(?:0|[1-9][0-9]*)"
_JSON_NUMBER = _JSON_INT + "(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_EPOCH = "-?(?:0|[1-9][0-9]{0,18})(?:\\.[0-9]{1,9})?"
CANONICAL_READING = (
    '^\\{"device_id": "([\\x20\\x21\\x23-\\x5B\\x5D-\\x7E]*)", "seq": (' + _JSON_INT + '), '
    '"temperature": (' + _JSON_NUMBER + '), "humidity": (' + _JSON_NUMBER + '), '
    '"voltage": (' + _JSON_NUMBER + '), "timestamp": (' + _EPOCH + ')\\}\\z'
)


def is_canonical_reading(payload: str | Column) -> Column:
    """True for payloads in the producer's exact serialisation (never NULL)."""
    return F.coalesce(payload_text(payload).rlike(CANONICAL_READING), F.lit(False))


def _finite(c: Column) -> Column:
    return F.when(~c.isin(float("inf"), float("-inf")), c)


def _canonical_value(payload: str | Column, key: str, end: str) -> Column:
    """Text of a canonical reading's field, between its key and the next separator."""
    return F.substring_index(F.substring_index(payload_text(payload), f'"{key}": ', -1), end, 1)


def payload_fields(payload: str | Column) -> Column:
    """The entries of ``field_entries``, by built-in functions for canonical readings."""
    canonical = is_canonical_reading(payload)
    numbers = [("temperature", ","), ("humidity", ","), ("voltage", ","), ("timestamp", "}")]
    kinds = [F.concat(F.when(_canonical_value(payload, key, end).rlike("[.eE]"), "number").otherwise("integer"), F.lit("/" + key))
             for key, end in numbers]
    known = F.array(F.lit("object"), F.lit("string/device_id"), F.lit("integer/seq"), *kinds)
    return F.coalesce(_inspect_fields(F.when(~canonical, F.coalesce(col_(payload), F.lit(b"")))), known)


def canonical_reading_check(payload: str | Column) -> Column:
    """The payload check struct for a canonical reading, computed with built-in functions; values
    and rounding equal the Python decoder's (correctly rounded doubles, half-even microseconds).

    Only valid for payloads where ``is_canonical_reading`` holds: the layout is then fixed and the
    device id holds no quote, so each field is the text between its key and the next separator."""
    def after(key: str, end: str) -> Column:
        return _canonical_value(payload, key, end)

    device = F.substring_index(F.substring(payload_text(payload), len('{"device_id": "') + 1, 1 << 30), '"', 1)
    micros = F.bround(after("timestamp", "}").try_cast("decimal(28,9)")
                      * F.lit(1_000_000).cast("decimal(7,0)"), 0)
    return F.struct(
        F.lit(None).cast("string").alias("reason"),
        F.lit(True).alias("is_object"),
        device.alias("device_id"),
        after("seq", ",").try_cast("long").alias("seq"),
        _finite(after("temperature", ",").try_cast("double")).alias("temperature"),
        _finite(after("humidity", ",").try_cast("double")).alias("humidity"),
        _finite(after("voltage", ",").try_cast("double")).alias("voltage"),
        micros.try_cast("long").alias("reading_us"),
    )
