"""Line outcomes and user actions against a plain-Python model, on random malformed lines.

The model states the rules directly: trim the whole payload of characters
up to U+0020, cut at newlines, drop lines of four characters or fewer,
route by prefix, split user lines on ',', '|' or ':' dropping trailing
empty tokens, then check arity, action code and digits in that order.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from logpulse.operators import lines as L
from logpulse.operators import records as R
from logpulse.schemas import ENVELOPE

PREFIXES = {"用户ID:": "user", "商家ID:": "merchant", "错误ID:": "error"}


def java_trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def java_split(s: str) -> list[str]:
    parts = re.split(r"[,|:]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_outcome(line: str) -> str:
    if len(line) <= 4:
        return "short"
    route = next((r for p, r in PREFIXES.items() if line.startswith(p)), "unknown")
    if route != "user":
        return route
    tokens = java_split(line)
    if len(tokens) != 14:
        return "arity"
    if tokens[-1] not in ("0", "1", "2", "3"):
        return "action"
    if not all(re.fullmatch(r"[0-9]+", tokens[i]) for i in range(1, 12, 2)):
        return "numeric"
    return "valid"


# Value pieces, some of them malformed on purpose (made up for the test).
VALUES = ["1", "42", "007", "9999999999999999999999999", "", "-4", "5.0", "１２", "٣", " 12", "12 ", "x"]
ACTIONS = ["0", "1", "2", "3", "4", "12", "2 ", "2\r", "２", ""]
LABELS = ["item", "cat", "seller", "brand", "day", "act", "", "i", "标签", " sp"]
SEPS = [",", "|", ":"]
TAILS = ["", ",", ":|", "|", ",,", " ", "\r"]
STARTS = ["用户ID:", "用户ID:", "用户ID:", " 用户ID:", "用户ID：", "商家ID:", "错误ID:", "ping", "other:"]


def random_line(rng: random.Random) -> str:
    start = rng.choice(STARTS)
    if not start.startswith(("用户", " 用户")):
        return start + rng.choice(["1,status:1", "9,code:500", "", "x"])
    pairs = rng.choice([7, 7, 7, 7, 6, 8])
    text = start + rng.choice(VALUES[:4] + VALUES)
    for i in range(1, pairs):
        value = rng.choice(ACTIONS) if i == pairs - 1 else rng.choice(VALUES[:4] * 3 + VALUES)
        text += rng.choice(SEPS) + rng.choice(LABELS) + rng.choice(SEPS) + value
    return text + rng.choice(TAILS)


def random_messages(rng: random.Random, n: int) -> list[str | None]:
    out = []
    for _ in range(n):
        if rng.random() < 0.03:
            out.append(None)
            continue
        body = rng.choice(["\n", "\r\n"]).join(random_line(rng) for _ in range(rng.choice([1, 1, 2, 5])))
        out.append(rng.choice(["", "\t ", " "]) + body + rng.choice(["", "\r\n", "\n", " "]))
    return out


def test_outcomes_match_the_model(spark):
    rng = random.Random(20251111)
    payloads = random_messages(rng, 3000)
    ts = dt.datetime(2025, 11, 11, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("t", 0, i, ts, v) for i, v in enumerate(payloads)], ENVELOPE)
    lines = L.split_lines(df)
    got = {(r.src_offset, r.line_no): r.outcome for r in R.line_outcomes(lines).collect()}
    expected = {}
    for i, v in enumerate(payloads):
        if v is None:
            continue
        for n, line in enumerate(java_trim(v).split("\n")):
            expected[(i, n)] = model_outcome(line)
    assert got == expected
    outcomes = set(expected.values())
    assert {"valid", "arity", "action", "numeric", "short", "unknown"} <= outcomes
    valid = {(r.src_offset, r.line_no): (r.merchant_id, r.brand_id, r.action_type)
             for r in R.project_user_actions(lines).collect()}
    model_valid = {}
    for i, v in enumerate(payloads):
        if v is None:
            continue
        for n, line in enumerate(java_trim(v).split("\n")):
            if model_outcome(line) == "valid":
                t = java_split(line)
                model_valid[(i, n)] = (t[7], t[9], t[13])
    assert valid == model_valid
