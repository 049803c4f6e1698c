"""A brute-force, single-process model of the pin jobs, used as a test
oracle.  It works row by row with Python's ``json`` module, independently of
the Spark expressions it checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

WIRE = [
    "index", "unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location", "category",
]
INT_FIELDS = {"index", "downloaded"}
CLEAN = [
    "index", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "save_location", "category", "downloaded",
]
CONTRACT = [
    "category", "index", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location",
]
_NO = object()


def _reject_constant(name):
    raise ValueError(name)


def parse_json(text):
    """The JSON value of a text, or _NO if it is not exactly one value."""
    if text is None:
        return _NO
    if isinstance(text, bytes):
        try:
            text = text.decode("utf-8")
        except UnicodeDecodeError:
            return _NO
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return _NO


def _json_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _field(name, v):
    if v is None:
        return None
    if name in INT_FIELDS:
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v
        return None
    if isinstance(v, str):
        return v
    return _json_text(v)


def decode_text(text):
    """Records of one payload (list of dicts over the wire fields)."""
    o = parse_json(text)
    if o is _NO:
        return []
    if isinstance(o, dict):
        elems = [o]
    elif isinstance(o, list):
        if not all(e is None or isinstance(e, dict) for e in o):
            return []
        elems = o
    else:
        return []
    out = []
    for e in elems:
        e = e or {}
        out.append({f: _field(f, e.get(f)) for f in WIRE})
    return out


_LENIENT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*$")


def clean_follower(raw):
    if raw is None:
        return None
    s = raw.replace("k", "000").replace("M", "000000")
    m = _LENIENT.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def informative(r):
    t, d = r["title"], r["description"]
    return (t is not None and t != "No Title Data Available") or (
        d is not None and d != "No description available Story format"
    )


def clean_record(r):
    """Clean row of a decoded record, or None if cleaning drops it."""
    if not informative(r):
        return None
    out = dict(r)
    out["follower_count"] = clean_follower(r["follower_count"])
    if r["save_location"] is not None:
        out["save_location"] = r["save_location"].replace("Local save in", "")
    if r["tag_list"] is not None:
        out["tag_list"] = r["tag_list"].replace("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", "No Tags Available")
    out["downloaded"] = r["downloaded"] == 1
    return {c: out[c] for c in CLEAN}


def decoded_messages(messages):
    """(message, position, record) for every record of every message."""
    for m in messages:
        for pos, r in enumerate(decode_text(m["value"])):
            yield m, pos, r


def clean_rows(messages):
    for m, pos, r in decoded_messages(messages):
        c = clean_record(r)
        if c is not None:
            yield m, pos, c


def snapshot(messages):
    best = {}
    for m, pos, c in clean_rows(messages):
        uid = c["unique_id"]
        if uid is None:
            continue
        k = (m["timestamp"], m["partition"], m["offset"], pos)
        if uid not in best or k > best[uid][0]:
            best[uid] = (k, c)
    return [v[1] for v in best.values()]


def utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date()


def tags_of(tag_list):
    if tag_list is None:
        return []
    out = []
    for t in tag_list.split(","):
        t = t.strip().lower()
        if t and t != "no tags available" and t not in out:
            out.append(t)
    return out


def validate_body(body):
    """(reasons, record) of one request body."""
    o = parse_json(body)
    if o is _NO or not isinstance(o, dict):
        return ["not_object"], None
    reasons, rec = [], {}
    for f in CONTRACT:
        v = o.get(f)
        if v is None:
            reasons.append(f"missing:{f}")
            continue
        if f in INT_FIELDS:
            val = None
            if isinstance(v, bool):
                val = int(v)
            elif isinstance(v, int):
                val = v
            elif isinstance(v, float):
                if math.isfinite(v) and v == math.floor(v):
                    val = int(v)
            elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
                val = int(v)
            if val is None or not (-(2**63) <= val < 2**63):
                reasons.append(f"type:{f}")
                continue
            rec[f] = val
        else:
            if not isinstance(v, str):
                reasons.append(f"type:{f}")
                continue
            rec[f] = v
    return reasons, (rec if not reasons else None)


def counter_of(rows):
    return Counter(tuple(r) if isinstance(r, (list, tuple)) else r for r in rows)


def group_count(items):
    d = defaultdict(int)
    for k in items:
        d[k] += 1
    return dict(d)
