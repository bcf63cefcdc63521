"""Secret scan: textual patterns, and encoded keys and tokens confirmed by their structure.

Base64 and hex text is only reported as a key after it decodes to a key encoding
whose nested lengths add up, whether it stands on one line or on several; signed tokens only after their header and
payload decode to JSON with an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("key", "sshkey", "signed")
KINDS = BASE_KINDS + STRUCTURE_KINDS

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Where a key may start, anywhere in a text: base64 of a sequence or of the
# OpenSSH mark, and their hex digits with the integer that a sequence begins with.
_START = re.compile(r"M[A-I]|b3BlbnNzaC1rZXktdjEA")
_HEX_START = re.compile(r"30(?:[0-7].|81.{2}|82.{4}|83.{6}|84.{8})02|6f70656e7373682d6b65792d763100", re.IGNORECASE)
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]+")
_HEX_DIGITS = re.compile(r"[0-9a-fA-F]+")
# What may stand between the lines of one block: line ends, also escaped ones,
# with indentation, quotes or comment marks; and the escape before a slash.
_GAP = re.compile(r"""(?:[ \t"',]*(?:(?:\\+r)?\\+n|\\?\r?\n))+[ \t"'>#*]*|\\+(?=/)""")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]+)\.(ey[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
_URL_SAFE = str.maketrans("-_", "+/")
_INTEGER, _OCTETS, _SEQUENCE, _PARAMETERS, _PUBLIC = 0x02, 0x04, 0x30, 0xA0, 0xA1
_SSH_MAGIC = b"openssh-key-v1\0"


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and end of the length-prefixed element at ``at``, if it lies within the data."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return (tag, start, start + size) if start + size <= len(data) else None


def key_length(data: bytes) -> int:
    """Length of the DER private key (PKCS#1, PKCS#8, SEC1 or DSA) that the data starts with, else 0."""
    outer = _element(data, 0)
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    _, at, end = outer
    tags = []
    while at < end:
        inner = _element(data[:end], at)
        if inner is None:
            return 0
        tags.append(inner[0])
        at = inner[2]
    integers = tags == [_INTEGER] * len(tags) and len(tags) in (6, 9)
    wrapped = tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
    curve = tags[:2] == [_INTEGER, _OCTETS] and set(tags[2:]) <= {_PARAMETERS, _PUBLIC} and len(tags) > 2
    return end if integers or wrapped or curve else 0


def ssh_key_length(data: bytes) -> int:
    """Length of the OpenSSH private key that the data starts with, else 0."""
    if not data.startswith(_SSH_MAGIC):
        return 0
    at = len(_SSH_MAGIC)
    for field in ("cipher", "kdf", "options", "count", "public", "private"):
        if at + 4 > len(data):
            return 0
        at += 4 + (0 if field == "count" else int.from_bytes(data[at : at + 4], "big"))
    return at if at <= len(data) else 0


def _claimed_length(head: bytes) -> int:
    """Length that a DER sequence of an integer and more claims in its first bytes, else 0."""
    if len(head) < 8 or head[0] != _SEQUENCE:
        return 0
    width = head[1] & 0x7F if head[1] & 0x80 else 0
    start = 2 + width
    if width > 4 or head[1] == 0x80 or head[start] != _INTEGER:
        return 0
    return start + (int.from_bytes(head[2:start], "big") if width else head[1])


def _block(text: str, at: int, characters: int, encoded: re.Pattern) -> tuple[str, int]:
    """Up to so many encoded characters from ``at`` on, without gaps between lines, and the index after them."""
    parts, end = [], at
    while characters and (line := encoded.match(text, at, at + characters)):
        parts.append(line[0])
        characters -= len(line[0])
        end = line.end()
        gap = _GAP.match(text, end)
        at = gap.end() if gap else end
    return "".join(parts), end


def _from_base64(text: str) -> bytes:
    # A single character after the last group of four encodes nothing.
    text = text[: len(text) - (len(text) % 4 == 1)].translate(_URL_SAFE)
    return binascii.a2b_base64(text + "=" * (-len(text) % 4))


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text[: len(text) // 2 * 2])


def _keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of private keys in base64 or hex, wherever they start."""
    for starts, encoded, decode, up, down in (
        (_START, _ENCODED, _from_base64, 4, 3),
        (_HEX_START, _HEX_DIGITS, _from_hex, 2, 1),
    ):
        at = 0
        while start := starts.search(text, at):
            at = start.start() + 1
            kind, measure, length = "key", key_length, _claimed_length(decode(_block(text, start.start(), 16, encoded)[0]))
            if start[0][0] in "b6":
                kind, measure, length = "sshkey", ssh_key_length, len(text)
            if not length or (kind == "key" and length > len(text)):
                continue
            found = measure(decode(_block(text, start.start(), -(-length * up // down), encoded)[0]))
            if found:
                at = _block(text, start.start(), -(-found * up // down), encoded)[1]
                yield kind, start.start(), at


def _is_signed(header: str, payload: str) -> bool:
    try:
        head, body = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of a text, by start and then by kind as in ``KINDS``."""
    spans = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    spans += _keys(text)
    if "ey" in text:
        spans += [("signed", m.start(), m.end()) for m in _SIGNED.finditer(text) if _is_signed(m[1], m[2])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` per text, in code points, end exclusive; empty for a null text."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = texts.map(lambda t: [] if t is None else find_secrets(t))
        return found.map(lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans])

    return scan(text)


def span_list(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of the given kinds as ``kind:start:end``, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every character of a span removed; overlapping spans count once."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(value: str | None, own: list[dict]) -> str | None:
            if value is None or not len(own):
                return value
            kept, at = [], 0
            for span in own:
                kept.append(value[at : max(at, span["start"])])
                at = max(at, span["end"])
            return "".join(kept) + value[at:]

        return pd.Series([one(t, s) for t, s in zip(texts, found)], index=texts.index)

    return cut(text, spans)
