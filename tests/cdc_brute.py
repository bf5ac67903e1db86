"""Plain-Python reading of change-capture messages, for comparison."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

TIME = re.compile(r"^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def load(text):
    """JSON value with exact decimals, or a marker when not parseable."""
    if text is None:
        return ValueError
    try:
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return ValueError


def month_of(text):
    if not isinstance(text, str):
        return None
    m = TIME.match(text)
    if not m or m.group(2) != m.group(4):
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in (1, 3, 5, 6, 7, 8))
    if y < 1 or h > 23 or mi > 59 or s > 59:
        return None
    try:
        dt.date(y, mo, d)
    except ValueError:
        return None
    return f"{y:04d}/{mo:02d}"


def route(value, prefix="out_"):
    """('routed', topic, payload) | ('reject', reason) | ('drop',)."""
    env = load(value)
    if not isinstance(env, dict):
        return ("reject", "bad_json")
    op = env.get("type")
    table = env.get("table")
    data = env.get("data")
    if op != "insert" or not isinstance(data, dict) or not data:
        return ("drop",)
    if not isinstance(table, str):
        return ("reject", "no_table")
    return ("routed", prefix + table, data)


def movement(payload):
    """(reason, fields) for a routed movement payload."""
    i = payload.get("id")
    if isinstance(i, bool) or not isinstance(i, Decimal) or i != i.to_integral_value() or abs(i) >= 2 ** 63:
        return "bad_id", None
    item = payload.get("item_cd")
    if not isinstance(item, str) or item == "":
        return "bad_item", None
    q = payload.get("quantity")
    if isinstance(q, bool):
        q = None
    elif isinstance(q, str):
        q = Decimal(q) if DECIMAL_TEXT.match(q) else None
    elif not isinstance(q, Decimal):
        q = None
    if q is None:
        return "bad_quantity", None
    month = month_of(payload.get("insert_datetime"))
    if month is None:
        return "bad_datetime", None
    desc = payload.get("item_desc")
    return None, (int(i), item, desc, payload.get("insert_datetime"), month, float(q))
