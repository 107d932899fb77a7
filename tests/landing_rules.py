"""Plain-Python statement of the landing rules, used as a brute-force check.

It reads every landed file on the test machine and applies the envelope and
record rules with Python's strict JSON parser. Only for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from vitrine.schema import ENTITIES

ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
ISO_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def _reject_constant(_):
    raise ValueError("non-standard JSON token")


def parse_one(text: str):
    """The single JSON document of ``text`` or None."""
    if text.startswith("﻿"):
        return None
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None


def envelope_ok(doc) -> bool:
    return isinstance(doc, dict) and all(isinstance(doc.get(e.section), list) for e in ENTITIES)


def typed(value, kind):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, bool):
        return None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) and math.isfinite(value) else None
    if kind == "bigint":
        if isinstance(value, int):
            return value
        if isinstance(value, float) and value.is_integer():
            return int(value)
        return None
    if kind == "date":
        if not isinstance(value, str) or not ISO_DATE.match(value):
            return None
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    if kind == "timestamp":
        if not isinstance(value, str) or not ISO_TS.match(value):
            return None
        try:
            v = value.replace("Z", "+00:00")
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return t
    raise ValueError(kind)


def violations(doc):
    out = []
    for e in ENTITIES:
        for pos, rec in enumerate(doc[e.section]):
            if not isinstance(rec, dict):
                out.append((e.section, pos, None))
                continue
            for f in e.fields:
                present = f.name in rec and rec[f.name] is not None
                if not present and f.required:
                    out.append((e.section, pos, f.name))
                elif present and typed(rec[f.name], f.kind) is None:
                    out.append((e.section, pos, f.name))
    return out


def manifest(files: dict[str, str]):
    """files: name -> content. Returns name -> (status, counts per section)."""
    result = {}
    for name, text in files.items():
        if not name.endswith(".json"):
            result[name] = ("ignorado", (0, 0, 0))
            continue
        doc = parse_one(text)
        if doc is None or not envelope_ok(doc) or violations(doc):
            result[name] = ("rejeitado", (0, 0, 0))
            continue
        counts = tuple(len(doc[e.section]) for e in ENTITIES)
        result[name] = ("vazio" if sum(counts) == 0 else "sucesso", counts)
    return result
