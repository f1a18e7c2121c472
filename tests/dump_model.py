"""A plain-Python model of the dump reading rules, line by line, to test the Spark reader against.

It scans attributes with a position-anchored loop rather than one regular
expression, and validates dates with ``datetime``, so it shares no code with the
library.
"""

from __future__ import annotations

import datetime as dt
import re

_WS = " \t\n\x0b\f\r"
_PAIR = re.compile(r'[ \t\n\x0b\f\r]*([A-Za-z0-9_:.\-]+)="([^"]*)"')
_INT = re.compile(r"-?[0-9]+")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def strip_start(line: str) -> str:
    i = 0
    while i < len(line) and (line[i] == "﻿" or line[i] in _WS):
        i += 1
    return line[i:]


def is_row(line: str) -> bool:
    text = strip_start(line)
    return text.startswith("<row ") or text.startswith("<row/")


def attributes(line: str) -> dict[str, str]:
    rest = strip_start(line)[4:]
    out: dict[str, str] = {}
    pos = 0
    while True:
        m = _PAIR.match(rest, pos)
        if not m:
            return out
        out[m.group(1)] = m.group(2)
        pos = m.end()


def as_int(text, bits: int = 64):
    if text is None or not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def epoch_ms(text):
    if text is None or not _DATE.fullmatch(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return (t - _EPOCH) // dt.timedelta(milliseconds=1)


def reason(line: str, source: str):
    a = attributes(line)
    if not line.rstrip(_WS).endswith("/>"):
        return "unterminated"
    if as_int(a.get("Id")) is None:
        return "bad_id"
    if source == "post_dump" and epoch_ms(a.get("CreationDate")) is None:
        return "bad_date"
    return None


def parsed(lines, source):
    """``(file, line_no, line, attrs, reason)`` for every row line."""
    return [(f, n, l, attributes(l), reason(l, source)) for f, n, l in lines if l is not None and is_row(l)]


def posts(lines):
    out = []
    for _, _, _, a, r in parsed(lines, "post_dump"):
        if r is None:
            out.append((as_int(a.get("Id")), as_int(a.get("PostTypeId"), 32), as_int(a.get("AcceptedAnswerId")),
                        a.get("CreationDate"), as_int(a.get("OwnerUserId"))))
    return out


def users(lines):
    return [
        (as_int(a.get("Id")), a.get("DisplayName"), as_int(a.get("Reputation"), 32))
        for _, _, _, a, r in parsed(lines, "user_dump")
        if r is None
    ]


def delays(post_rows):
    """``(owner, delay_ms)`` per kept pair at millisecond precision."""
    answers = {}
    for pid, ptype, _, created, owner in post_rows:
        if ptype == 2 and pid is not None:
            answers.setdefault(pid, []).append((owner, epoch_ms(created)))
    out = []
    for _, ptype, accepted, created, _ in post_rows:
        if ptype != 1 or accepted is None:
            continue
        q = epoch_ms(created)
        for owner, a in answers.get(accepted, []):
            if owner is not None and q is not None and a is not None and a - q > 18000:
                out.append((owner, a - q))
    return out


def ranking(delay_rows, user_rows, per_minute=60000, min_answers=2):
    """``(mean, owner, name, count)`` ordered by mean then owner."""
    sums: dict[int, list[int]] = {}
    for owner, d in delay_rows:
        s = sums.setdefault(owner, [0, 0])
        s[0] += d
        s[1] += 1
    out = []
    for owner, (total, n) in sums.items():
        if n < min_answers:
            continue
        for uid, name, _ in user_rows:
            if uid == owner:
                out.append((total / (per_minute * n), owner, name, n))
    return sorted(out, key=lambda r: (r[0], r[1]))
