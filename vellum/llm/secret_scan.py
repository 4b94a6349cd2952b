"""Secret scan: patterns, confirmed by decoding what they match.

Assignments, access keys and long hex strings are reported where their patterns
match.  Encoded candidates are reported only if their structure holds up: a
signed token must have a JSON header that names its algorithm, and a base64 or
hex block must decode to a private key whose nested lengths add up.  A key ends
where its own lengths say, whatever text follows it.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import hashlib
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import free_name

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "signed_token", "private_key"]
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]{16,}")
# DER sequences start with M in base64, OpenSSH key files with b3BlbnNzaC1rZXkt.  The n of a line break written as \\n may stand before them.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M|b3BlbnNzaC1rZXkt)(?=[A-Za-z0-9+/]{30})")
# Lines of a key: broken as such, with indentation, or by \\n within a quoted string.
LINE = re.compile(r"[A-Za-z0-9+/]+")
LINE_BREAK = re.compile(r"\r?\n[ \t]*(?=[A-Za-z0-9+/])|(?:\\+r)?\\+n(?=[A-Za-z0-9+/])")
PADDING = re.compile("={0,2}")
HEX_KEY_START = re.compile(r"(?<![0-9A-Fa-f])30(?=[0-9A-Fa-f]{30})[0-9A-Fa-f]+")
OPENSSH = b"openssh-key-v1\0"
# No form of private key has more parts.
MAX_PARTS = 12

REDACTED = "[REDACTED]"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


# Gives the bytes from one place to another; a key is followed through its lengths without decoding all of it.
Read = Callable[[int, int], bytes]


def der_items(read: Read, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, start and end of each value between two places, or None if their lengths don't add up or they are too many."""
    items = []
    while at < end:
        if at + 2 > end or len(items) == MAX_PARTS:
            return None
        tag, length = read(at, at + 2)
        at += 2
        if length & 0x80:
            size = length & 0x7F
            if not 0 < size <= 4 or at + size > end:
                return None
            length = int.from_bytes(read(at, at + size))
            at += size
        if at + length > end:
            return None
        items.append((tag, at, at + length))
        at += length
    return items


def private_key_size(read: Read, available: int) -> int:
    """How many bytes the private key takes that starts here: PKCS#1, PKCS#8, SEC 1, DSA or OpenSSH; 0 if there is none."""
    if read(0, min(len(OPENSSH), available)) == OPENSSH:
        at = len(OPENSSH)
        for field in range(5):  # cipher, key derivation and its options; then the public and the private part of one key
            if field == 3:
                at += 4
            if at + 4 > available:
                return 0
            at += 4 + int.from_bytes(read(at, at + 4))
        # A text that breaks off within the private part holds a part of the key.
        return min(at, available)
    if available < 2 or read(0, 1) != b"\x30":
        return 0
    length = read(1, 2)[0]
    size = length & 0x7F if length & 0x80 else 0
    if size > 4 or length == 0x80 or 2 + size > available:
        return 0
    start = 2 + size
    end = start + (int.from_bytes(read(2, start)) if size else length)
    parts = der_items(read, start, end) if end <= available else None
    if not parts or parts[0][0] != 2 or read(*parts[0][1:]) not in (b"\0", b"\1"):
        return 0
    tags = [tag for tag, _, _ in parts]
    numbers = set(tags) == {2} and len(tags) in (6, 9) or set(tags[:9]) == {2} and len(tags) == 10  # DSA, RSA, RSA with more primes
    wrapped = tags[1:3] == [0x30, 4] and bool(der_items(read, *parts[1][1:]))
    curve = read(*parts[0][1:]) == b"\1" and tags[1:2] == [4] and parts[1][2] - parts[1][1] >= 16
    return end if numbers or wrapped or curve else 0


def _decoded(candidate: str) -> bytes:
    text = re.sub(r"\s", "", candidate).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _names_algorithm(header: str) -> bool:
    try:
        fields = json.loads(_decoded(header.replace("-", "+").replace("_", "/")))
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


class KeyLines:
    """Lines of base64 digits that follow each other in a text, read as one string of digits."""

    def __init__(self, text: str, start: int):
        self.starts, self.before, lines, total = [], [], [], 0
        line = LINE.match(text, start)
        while line:
            self.starts.append(line.start())
            self.before.append(total)
            lines.append(line[0])
            total, self.end = total + len(line[0]), line.end()
            gap = LINE_BREAK.match(text, self.end)
            line = gap and LINE.match(text, gap.end())
        self.digits = "".join(lines)

    def digit_at(self, place: int) -> int:
        """Number of the digit at a place in the text."""
        line = bisect.bisect_right(self.starts, place) - 1
        return self.before[line] + place - self.starts[line]

    def place_of(self, digit: int) -> int:
        line = bisect.bisect_right(self.before, digit) - 1
        return self.starts[line] + digit - self.before[line]

    def reader(self, first: int) -> Read:
        """Reads bytes of what starts at the digit ``first``."""

        def read(start: int, end: int) -> bytes:
            skipped = start // 3
            digits = self.digits[first + 4 * skipped : first + 4 * -(-end // 3)]
            return base64.b64decode(digits + "A" * (-len(digits) % 4))[start - 3 * skipped : end - 3 * skipped]

        return read


def find_encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key written in base64, on one line or several.

    Lines are gathered once and a candidate is checked by its lengths alone, so the time grows with the text.
    """
    end, lines = 0, None
    for m in KEY_START.finditer(text):
        if m.start() < end:
            continue
        if lines is None or m.start() >= lines.end:
            lines = KeyLines(text, m.start())
        first = lines.digit_at(m.start())
        size = private_key_size(lines.reader(first), (len(lines.digits) - first) * 3 // 4)
        if size:
            end = PADDING.match(text, lines.place_of(first + -(-size * 4 // 3) - 1) + 1).end()
            yield m.start(), end


def find_hex_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key written in hex digits of either case."""
    for m in HEX_KEY_START.finditer(text):
        start = m.start()
        size = private_key_size(lambda a, b: bytes.fromhex(text[start + 2 * a : start + 2 * b]), len(m[0]) // 2)
        if size:
            yield start, start + 2 * size


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Secrets in a whole text as (kind, start, end), in code points, end exclusive."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "." in text:
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if _names_algorithm(m[1])]
    found += [("private_key", *span) for find in (find_hex_keys, find_encoded_keys) for span in find(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every stretch covered by spans replaced by one mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def written_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``secrets`` (``secrets_`` if that name is taken).

    Fields: ``spans``; ``written``, the spans as ``kind:start:end`` joined by
    commas; ``base_sha256``, the digest of the same for the pattern kinds
    alone; ``redacted``, the text with its secrets replaced, null if it has
    none.  Every row comes back once; a null or empty text has no spans.
    """

    @F.pandas_udf(f"spans {SPANS_TYPE}, written string, base_sha256 string, redacted string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [find_spans(t) for t in texts]
            base = [written_spans([s for s in found if s[0] in BASE_KINDS]) for found in spans]
            yield pd.DataFrame(
                {
                    "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in spans],
                    "written": [written_spans(found) for found in spans],
                    "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
                    "redacted": [redact(t, found) if found else None for t, found in zip(texts, spans)],
                }
            )

    return docs.withColumn(free_name(docs, "secrets"), scan(F.col(text)))
