"""Secret scan: known credential formats, and values that would be hard to guess.

Three patterns find assigned credentials, cloud access keys and long hex
strings.  Besides these, every value that stands in a credential context
(`DB_PWD = …`, `bearer …`) gets a guess cost: the cheapest way to write it as
dictionary words, dates, repeated characters, keyboard walks and brute-force
spans, found by dynamic programming.  Values that cost enough are secrets too.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .words import text_function

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
#: All places where a credential stands, with the whole value as the last group.  Names may have more parts: DB_PWD, secretKey.
CONTEXT = re.compile(
    rb"""(?:(?:password|passwd|secret|token|api[_-]?key
              |(?:(?<![a-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))
               (?:pwd|passphrase|passcode|credentials?|private[_-]?key|access[_-]?key|auth))
            (?:(?:[_0-9-]|(?-i:(?<=[a-z])[A-Z]))[a-z0-9_-]{0,100})?
            ["']?\x20*[:=]\x20*
          |\bbearer\x20+)
         ["']?([^\s"'<>]{6,})""", re.IGNORECASE | re.VERBOSE)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api")
_CONTEXT_WORDS = _ASSIGN_WORDS + (b"pwd", b"passphrase", b"passcode", b"credential", b"private", b"access", b"auth", b"bearer")
KINDS = ("assign", "access", "hex", "guess")

#: log2 of the guesses from which on a value counts as a secret.
LEAST_COST = 36.0
#: Words that people build passwords and placeholders from, most common first.
COMMON_WORDS = (
    "password pass admin login user test guest root welcome secret master hello love dragon monkey letme in sun shine "
    "prince princess football baseball summer winter spring autumn shadow super star the and you your example sample "
    "change changeme default demo none null true false token key value string enter here insert my new old home work "
    "office server database data system access account mail web cloud public private").split()
#: Rows of common keyboards; a walk follows one of them in either direction.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "yxcvbnm", "azertyuiop",
            "abcdefghijklmnopqrstuvwxyz")
_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST = max(map(len, COMMON_WORDS))
_STEPS = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_DATE = re.compile(r"(?:(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d)")

SECRETS = pa.struct([
    ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
    ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("cost", pa.float64())])))])


def guess_cost(value: str) -> float:
    """log2 of the guesses needed for `value` under its cheapest segmentation.

    A word costs its rank, a date the days of two centuries, a repeat or a
    keyboard walk its alphabet and length, and any other character its class.
    Every segment costs one more bit, so that long segments win.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    repeat = walk = 0
    runs = []
    for i in range(n):
        repeat = repeat + 1 if i and value[i] == value[i - 1] else 1
        walk = walk + 1 if i and (low[i - 1], low[i]) in _STEPS else 1
        runs.append((repeat, walk))
    dates = {}
    for start in range(n):
        if low[start].isdigit() and (date := _DATE.match(low, start)):
            dates.setdefault(date.end(), []).append(start)
    for end in range(1, n + 1):
        c = value[end - 1]
        brute = 3.33 if c.isdigit() else 4.71 if c.isalpha() else 5.05
        if c.isupper() and end > 1 and not value[end - 2].isupper():
            brute += 1
        cost = best[end - 1] + brute
        for length in range(2, min(_LONGEST, end) + 1):
            if rank := _RANK.get(low[end - length:end]):
                capitals = value[end - length:end] != low[end - length:end]
                cost = min(cost, best[end - length] + math.log2(rank + 1) + 1 + capitals)
        for length in runs[end - 1]:
            if length >= 3:
                cost = min(cost, best[end - length] + 5.7 + math.log2(length) + 1)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + math.log2(73_000) + 1)
        best[end] = cost
    return best[n]


def find_secrets(text: bytes | None) -> dict:
    text = text or b""
    low, found = text.lower(), []
    if any(word in low for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    base = len(found)
    if any(word in low for word in _CONTEXT_WORDS):
        for m in CONTEXT.finditer(text):
            # A known format may end within a value; punctuation after the value is no part of it.
            upto = m.start(1) + len(m[1].rstrip(b",;:.)]}"))
            taken = any(start <= m.start(1) and upto <= end for _, start, end, _ in found[:base])
            if not taken and guess_cost(m[1].decode("utf-8", "replace")) >= LEAST_COST:
                found.append(("guess", m.start(1), m.end(1), m[1]))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    spans, at, characters = [], 0, 0
    for kind, start, end, value in found:
        characters += len(text[at:start].decode("utf-8", "replace")) if start >= at else 0
        at = start
        spans.append({"kind": kind, "start": characters, "end": characters + len(text[start:end].decode("utf-8", "replace")),
                      "cost": guess_cost(value.decode("utf-8", "replace"))})
    return {f"n_{kind}": sum(s["kind"] == kind for s in spans) for kind in KINDS[:3]} | {"found": spans}


def secrets_in(text: Column) -> Column:
    """A struct of counts by kind and all spans, in characters, with the guess cost of each value."""
    return text_function(SECRETS, lambda: lambda texts: pa.array([find_secrets(t) for t in texts], SECRETS))(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex and found of every document; a null text is an empty one.

    Spans are ordered by start, then kind.  Other columns are neither read nor returned.
    """
    return docs.select("doc_id", secrets_in(docs["text"]).alias("secrets")).select("doc_id", "secrets.*")
