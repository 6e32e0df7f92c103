"""Row-at-a-time model of the row equality rule, for checking the Spark jobs.

Small inputs only: whole tables are loaded into Python lists.
"""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _freeze_json(v):
    if isinstance(v, dict):
        return ("O", tuple(sorted((k, _freeze_json(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("A", tuple(_freeze_json(x) for x in v))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
        return ("N", str(v))
    return ("N", Decimal(repr(v)).normalize() + 0)


def json_value(text):
    try:
        return ("J", _freeze_json(json.loads(text)))
    except ValueError:
        return ("R", text)


def double_value(x: float):
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    return Decimal(repr(x)).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP).normalize() + 0


def value(v, kind: str):
    if v is None:
        return None
    if kind == "json":
        return json_value(v)
    if kind == "double":
        return double_value(v)
    if kind == "decimal":
        return v.normalize() + 0
    if kind == "ts":
        return v.isoformat(timespec="microseconds")
    if kind == "array":
        return tuple(v)
    return v


def row_key(rec: dict, kinds: dict[str, str]) -> tuple:
    return tuple(value(rec.get(c), kinds[c]) for c in sorted(kinds))


AUDIT_KINDS = {"tenant": "str", "actor_id": "int", "action": "str", "entity": "str",
               "entity_key": "str", "payload": "json", "amount": "decimal", "score": "double",
               "tags": "array", "is_system": "bool", "note": "str", "event_time": "ts"}
MEMBER_KINDS = {"member_id": "int", "org_code": "str", "email": "str", "display_name": "str",
                "country": "str", "status": "str", "referred_by": "int", "balance": "decimal",
                "attrs": "json"}
