"""A plain-Python decoder of person payloads, used as the brute-force check of
the Spark decode: it states the decoding rules one message at a time."""

from __future__ import annotations

import json

FIELDS = {"id": int, "name": str, "dob_year": int, "dob_month": int, "gender": str, "salary": int}
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _field(value, kind):
    if value is None:
        return None
    if kind is int:
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        return value if INT_MIN <= value <= INT_MAX else None
    return value if isinstance(value, str) else None


def _record(obj):
    if obj is None:
        return tuple(None for _ in FIELDS)
    return tuple(_field(obj.get(name), kind) for name, kind in FIELDS.items())


def decode(payload: bytes | str | None) -> list[tuple]:
    """Records of one payload: an object is one record, an array one per
    element (a null element is all-null); text after the first complete JSON
    value is ignored; anything else gives none."""
    if payload is None:
        return []
    text = payload.decode("utf-8", errors="replace") if isinstance(payload, (bytes, bytearray)) else payload
    stripped = text.lstrip(" \t\r\n")
    if not stripped or stripped[0] not in "[{":
        return []
    try:
        value, _end = json.JSONDecoder().raw_decode(stripped)
    except ValueError:
        return []
    if isinstance(value, dict):
        return [_record(value)]
    if isinstance(value, list):
        if any(not (v is None or isinstance(v, dict)) for v in value):
            return []
        return [_record(v) for v in value]
    return []
