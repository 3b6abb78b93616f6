"""Plain-Python versions of the decoders, used as references in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

_WIRE_DATE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def decode(value: bytes | None):
    """(object?, id, date, user, text, retweets) of one message value."""
    if value is None:
        return (False, None, None, None, None, None)
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=_reject_duplicates)
    except (ValueError, _Duplicate):
        return (False, None, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None)
    tid = obj.get("id")
    tid = tid if _is_int(tid) and -(2**63) <= tid < 2**63 else None
    rt = obj.get("retweets")
    rt = rt if _is_int(rt) and -(2**31) <= rt < 2**31 else None
    date = obj.get("date")
    when = None
    if isinstance(date, str) and _WIRE_DATE.fullmatch(date):
        try:
            when = dt.datetime.strptime(date, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            when = None
    user = obj.get("user") if isinstance(obj.get("user"), str) else None
    body = obj.get("text") if isinstance(obj.get("text"), str) else None
    return (True, tid, when, user, body, rt)


class _Duplicate(Exception):
    pass


def _reject_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def decode_class(decoded) -> str:
    obj, tid, when, user, body, rt = decoded
    if not obj:
        return "not_object"
    for name, v in (("no_id", tid), ("no_date", when), ("no_user", user), ("no_text", body), ("no_retweets", rt)):
        if v is None:
            return name
    return "ok"


def parse_int_like(v):
    """A count as a browser's parseInt reads it."""
    if _is_int(v):
        return v
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str):
        m = re.match(r"\s*([+-]?\d+)", v)
        return int(m.group(1)) if m else None
    return None


def snapshot_elements(value: bytes | None):
    """Elements (user, count) of a readable snapshot, or None if it does not parse as an array."""
    if value is None:
        return None
    try:
        arr = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    if not isinstance(arr, list):
        return None
    out = []
    for e in arr:
        if isinstance(e, dict):
            user = e.get("user") if isinstance(e.get("user"), str) else None
            out.append((user, parse_int_like(e.get("count"))))
        else:
            out.append((None, None))
    return out
