"""Judging one JSON message by the rules of the bridge and of the alert consumer.

The bridge and the alert consumer both read messages by Python's ``json`` grammar, which
Spark's JSON readers do not share: it accepts bare ``NaN`` and
``Infinity``, reads ``1e999`` as infinity, keeps the last of repeated keys and
treats booleans as integers.  These functions reproduce that grammar exactly
and are applied to Arrow batches by the operators in ``operators.messages``;
they hold no state and touch one message at a time.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

# Fields a sensor reading must carry, in the order the bridge checks them.
READING_FIELDS = ("sensor_id", "temperature", "humidity", "timestamp")

# Fields an alert message must carry, in the order the consumer reads them.
ALERT_FIELDS = ("sensor_id", "temperature", "z_score", "severity", "time")

# The alert severities a consumer accepts.
ALERT_SEVERITIES = frozenset({"LOW", "MEDIUM", "HIGH", "CRITICAL"})

# ISO-8601 UTC instant as the scoring job writes it, e.g. 2025-06-01T00:00:30.000Z.
_ISO_UTC = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z", re.ASCII)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class _Rejected(ValueError):
    pass


def _reject_constant(name):
    raise _Rejected(name)


def _unique_pairs(pairs):
    seen = {}
    for key, value in pairs:
        if key in seen:
            raise _Rejected("repeated key")
        seen[key] = value
    return seen


def _whole_number(digits: str) -> int:
    """Python refuses to read integers of over 4,300 digits.  Any that long lies
    beyond a double, as its first 4,000 digits do."""
    return int(digits[:4000])


def _decode(payload, strict: bool):
    """UTF-8 bytes to one JSON value, or raise."""
    if payload is None:
        raise _Rejected("null payload")
    text = bytes(payload).decode("utf-8")
    if strict:
        return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_unique_pairs,
                          parse_int=_whole_number)
    return json.loads(text, parse_int=_whole_number)


def _text(value: str) -> str:
    """A JSON string as valid UTF-8: a lone surrogate from a ``\\ud800`` escape
    cannot be encoded and becomes ``?``, as in Spark's own JSON reader."""
    return value.encode("utf-8", "replace").decode("utf-8")


def _is_number(value) -> bool:
    return isinstance(value, (int, float))


def _as_double(value):
    """A JSON number as a double; booleans have no numeric value here."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        try:
            return float(value)
        except OverflowError:
            return math.inf if value > 0 else -math.inf
    return float(value)


def _finite_number(value) -> bool:
    if isinstance(value, bool) or not _is_number(value):
        return False
    number = _as_double(value)
    return math.isfinite(number)


def _nan_mask(*values) -> int:
    """Bit i set when value i is a NaN double (Arrow would turn it into NULL)."""
    mask = 0
    for i, value in enumerate(values):
        if isinstance(value, float) and math.isnan(value):
            mask |= 1 << i
    return mask


def judge_reading(payload, strict: bool = False):
    """Return (reject_reason, sensor_id, temperature, humidity, timestamp, nan_mask).

    Lenient rules are the bridge's: a field is present when its key
    is; ``sensor_id`` must be a string (empty allowed), the three measures
    numbers, and a boolean passes as a number but carries no value.  Strict
    rules also refuse repeated keys and bare non-finite constants anywhere,
    booleans, and numbers that overflow a double.
    """
    empty = (None, None, None, None, 0)
    try:
        doc = _decode(payload, strict)
    except (ValueError, RecursionError, TypeError):
        return ("malformed",) + empty
    if not isinstance(doc, dict):
        return ("malformed",) + empty
    for field in READING_FIELDS:
        if field not in doc:
            return (f"missing:{field}",) + empty
    if not isinstance(doc["sensor_id"], str):
        return ("type:sensor_id",) + empty
    for field in READING_FIELDS[1:]:
        value = doc[field]
        if strict:
            if not _finite_number(value):
                return (f"type:{field}",) + empty
        elif not _is_number(value):
            return (f"type:{field}",) + empty
    numbers = [_as_double(doc[f]) for f in READING_FIELDS[1:]]
    return (None, _text(doc["sensor_id"]), *numbers, _nan_mask(*numbers))


def parse_iso_utc_micros(text):
    """Microseconds since the epoch for ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``, else None."""
    if not isinstance(text, str):
        return None
    match = _ISO_UTC.fullmatch(text)
    if match is None:
        return None
    year, month, day, hour, minute, second, fraction = match.groups()
    try:
        instant = datetime(int(year), int(month), int(day), int(hour), int(minute), int(second),
                           tzinfo=timezone.utc)
    except ValueError:
        return None
    delta = instant - _EPOCH
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000
    if fraction:
        micros += int(fraction.ljust(6, "0"))
    return micros


def judge_alert(payload):
    """Return (reject_reason, sensor_id, temperature, z_score, severity, time_micros).

    The record must be one JSON object.  A field that is absent or JSON null
    is missing; then ``sensor_id`` must be a string, ``temperature`` and
    ``z_score`` finite numbers, ``severity`` one of the four labels and
    ``time`` an ISO-8601 UTC text.  The first failure names the reason.
    """
    empty = (None, None, None, None, None)
    try:
        doc = _decode(payload, strict=False)
    except (ValueError, RecursionError, TypeError):
        return ("malformed",) + empty
    if not isinstance(doc, dict):
        return ("malformed",) + empty
    for field in ALERT_FIELDS:
        if doc.get(field) is None:
            return (f"missing:{field}",) + empty
    if not isinstance(doc["sensor_id"], str):
        return ("type:sensor_id",) + empty
    for field in ("temperature", "z_score"):
        if not _finite_number(doc[field]):
            return (f"type:{field}",) + empty
    if not isinstance(doc["severity"], str) or doc["severity"] not in ALERT_SEVERITIES:
        return ("type:severity",) + empty
    micros = parse_iso_utc_micros(doc["time"])
    if micros is None:
        return ("type:time",) + empty
    return (None, _text(doc["sensor_id"]), _as_double(doc["temperature"]),
            _as_double(doc["z_score"]), doc["severity"], micros)
