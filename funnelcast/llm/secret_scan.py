"""Secret scan: literals that source or configuration text assigns to sensitive names.

Two layers find spans in every whole text.  The first matches three fixed shapes: a
credential-like name followed by a value (``assign``), cloud access key ids (``access``)
and long hexadecimal strings (``hex``).  The second reads the text as assignments: each
``name = literal``, ``name: literal``, ``name => literal`` or ``name: type = literal`` becomes a pair, a name that is
assigned another name takes over that one's literal, and a literal counts as a secret
(``literal``) when its target name is sensitive and the literal could be a credential.

Null and empty texts have no spans; every input row gives one output row.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from funnelcast.llm.common import per_text

KINDS = ("assign", "access", "hex", "literal")

_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r":=|=>|[:=]")
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;()\[\]{}]+))""")
_TYPE = r"""(?:&(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?[A-Za-z_][\w.]*(?:[<\[][^=\n"'(){};]{0,200}[>\]])?[?!]?"""
#: What stands between the colon of a typed declaration and its value.
_TYPED = re.compile(rf"[ \t]*{_TYPE}(?:[ \t]*\|[ \t]*{_TYPE})*[ \t]*=(?![=>~])")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w.$-]*\Z", re.ASCII)

#: How strongly one part of a target name speaks for a credential.
SENSITIVE_PARTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "secret": 0.9,
    "credential": 0.8,
    "credentials": 0.8,
    "apikey": 0.9,
    "token": 0.8,
    "auth": 0.5,
    "key": 0.4,
    "private": 0.4,
    "access": 0.3,
    "api": 0.3,
}
_PLACEHOLDERS = {"password", "changeme", "example", "placeholder", "undefined", "string", "required"}


def name_score(name: str) -> float:
    """Sensitivity of a target name: the sum over its parts, so ``private_key`` outranks ``key``."""
    return min(1.0, sum(SENSITIVE_PARTS.get(part.lower(), 0.0) for part in _NAME_PARTS.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like a credential: its entropy per character against 3 bits."""
    if len(value) < 6 or value.lower() in _PLACEHOLDERS or " " in value or value.startswith(("$", "<", "{", "http")):
        return 0.0
    counts, n = Counter(value), len(value)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in counts.values()) / 3.0)


def assignments(text: str) -> Iterator[tuple[str, str, int, int, bool]]:
    """(target name, value, start, end, quoted) of each assignment in the text, in order."""
    at = 0
    while (op := _OPERATOR.search(text, at)) is not None:
        at = op.end()
        end = op.start()
        while end > 0 and text[end - 1] in " \t\"'":
            end -= 1
        start = end
        while start > 0 and (text[start - 1].isalnum() or text[start - 1] in "_-.$"):
            start -= 1
        if start == end or text.startswith(("=", "/"), at):
            continue
        if op.group() == ":" and (typed := _TYPED.match(text, at)) is not None:
            at = typed.end()
        value = _VALUE.match(text, at)
        if value is not None:
            group = value.lastindex
            yield text[start:end], value.group(group), value.start(group), value.end(group), group != 3
            if group != 3:
                at = value.end()


def assigned_secrets(text: str, threshold: float = 0.6) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    bound: dict[str, tuple[str, int, int]] = {}
    found = set()
    for name, value, start, end, quoted in assignments(text):
        literal = (value, start, end)
        if not quoted and _IDENTIFIER.match(value) and value in bound:
            literal = bound[value]
        bound[name] = literal
        if name_score(name) * literal_score(literal[0]) >= threshold:
            found.add(literal[1:])
    return found


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every span, by start and then by the order of ``KINDS``; code points, end exclusive."""
    text = text or ""
    spans = [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    covered: list[tuple[int, int]] = []
    lowered = text.lower()
    if any(hint in lowered for hint in _HINTS):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                spans.append((m.start(), "assign", m.end()))
                covered.append(m.span())
    if ":" in text or "=" in text:
        for start, end in assigned_secrets(text):
            before = bisect_right(covered, (start, len(text))) - 1
            if before < 0 or end > covered[before][1]:
                spans.append((start, "literal", end))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _scan(texts: list[str | None]) -> dict[str, list]:
    out: dict[str, list] = {f"n_{kind}": [] for kind in KINDS} | {"base_sha256": [], "spans": []}
    for text in texts:
        spans = find_secrets(text)
        told = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        shapes = ",".join(t for t, s in zip(told, spans, strict=True) if s[1] != "literal")
        counts = Counter(s[1] for s in spans)
        for kind in KINDS:
            out[f"n_{kind}"].append(counts[kind])
        out["base_sha256"].append(hashlib.sha256(shapes.encode()).hexdigest())
        out["spans"].append(",".join(told))
    return out


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document (``doc_id``, ``text``): counts by kind, all spans and a digest of the fixed shapes."""
    return per_text(
        docs,
        ["doc_id"],
        _scan,
        "n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string",
    )
