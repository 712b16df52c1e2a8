"""Find credentials in text: plain patterns, and key material confirmed by its structure.

Runs of base64 or hex are decoded and only reported when the bytes parse as a
private key (nested DER lengths that add up, or an OpenSSH key container) or
when a dotted token starts with a JSON header that names its signature
algorithm.  Random identifiers, hashes and long words fail these tests.
"""

from __future__ import annotations

import base64
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.sources import tables as tb

KINDS = ["assign", "access", "hex", "signed_token", "private_key"]

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
ARMOURED = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:[^-]|-(?!----))++)-----END [A-Z0-9 ]*PRIVATE KEY-----")
# In source code, an armoured key may be joined from quoted lines, with its line breaks and slashes escaped.
JOINT = re.compile(r"""(["'`])\s*[+.,]?\s*\1""")
ESCAPED_BREAK = re.compile(r"\\+(?:[nr]|\s)")
ESCAPED = re.compile(r"\\+(?:u003d|(?=/))", re.IGNORECASE)
HEADER = re.compile(r"^\s*([A-Za-z][A-Za-z0-9-]*):.*$", re.MULTILINE)
# Password-based encryption in PKCS #5 and PKCS #12.
ENCRYPTION = (b"\x2a\x86\x48\x86\xf7\x0d\x01\x05", b"\x2a\x86\x48\x86\xf7\x0d\x01\x0c\x01")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")

# What a text must hold for any of the patterns above to match somewhere.
MAYBE = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{24}|"""
         r"""[A-Za-z0-9_-]{12}\.[A-Za-z0-9_-]{2,}\.|-----BEGIN |[A-Za-z0-9+/_-]{40}""")

SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def unbase64(text: str) -> bytes:
    """Bytes of base64 in either alphabet, padded or not; empty when it is none."""
    plain = re.sub(r"\s+", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except ValueError:
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER value in data, or None unless their lengths fill it exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """PKCS#1, PKCS#8 (plain or encrypted), SEC 1 or DSA in DER, or an OpenSSH key container."""
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")  # the cipher's name follows, then more fields
        return 0 < size <= 64 and len(data) > 19 + size and data[19:19 + size].isascii()
    outer = der_fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_fields(outer[0][1])
    tags = [tag for tag, _ in inner or []]
    if tags == [0x30, 0x04]:    # hashes in signatures look the same but for the algorithm
        algorithm = der_fields(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and algorithm[0][1].startswith(ENCRYPTION)
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    if tags == [0x02] * 6:      # version, p, q, g and the two keys
        return inner[0][1] == b"\0" and len(inner[1][1]) >= 64 > len(inner[2][1]) >= 20
    if tags[1:3] == [0x30, 0x04]:
        algorithm = der_fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags == [0x02] * 9 or tags[1:2] == [0x04]


def is_armoured_key(body: str) -> bool:
    """Whether a private key stands between the marks, with or without header lines.

    A body encrypted as its header says has no structure but whole cipher blocks.
    """
    lines = ESCAPED.sub("", ESCAPED_BREAK.sub("\n", JOINT.sub("", body)))
    data = unbase64(HEADER.sub("", lines))
    encrypted = any(name.lower() == "dek-info" for name in HEADER.findall(lines))
    return is_private_key(data) or encrypted and len(data) >= 40 and len(data) % 8 == 0


def is_signed_token(header: str) -> bool:
    """Whether the first part of a dotted token is a JSON object that names an algorithm."""
    try:
        found = json.loads(unbase64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, by start and then in the order of KINDS.

    Positions count code points, the end exclusive.  Matches of one kind never
    overlap; matches of different kinds may.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1])]
    keys = [m.span() for m in ARMOURED.finditer(text) if is_armoured_key(m[1])]
    for m in ENCODED.finditer(text):
        if any(a <= m.start() < b for a, b in keys):
            continue
        if is_private_key(unbase64(m[0])) or (
                len(m[0]) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", m[0]) and is_private_key(bytes.fromhex(m[0]))):
            keys.append(m.span())
    found += [("private_key", *span) for span in keys]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every found stretch replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 redacted: bool = False) -> DataFrame:
    """`row` (the kept columns) and `spans`, the findings of each text, in order.

    With `redacted`, `redacted` holds the text without them.  Null and empty
    texts have no spans, and a null text stays null.  Only texts that hold a
    trigger string anywhere are searched in Python.
    """

    def scan(texts: pa.Array) -> list:
        spans: list = [[]] * len(texts)
        clean = texts.to_pylist() if redacted else []
        maybe = pc.fill_null(pc.match_substring_regex(texts, MAYBE), False)
        for i in pc.indices_nonzero(maybe).to_pylist():
            text_i = texts[i].as_py()
            found = find_secrets(text_i)
            spans[i] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
            if redacted:
                clean[i] = redact(text_i, found)
        return [pa.array(spans, SPAN)] + [pa.array(clean, pa.string())] * redacted

    return cl.map_texts(docs, text, keep or docs.columns,
                        f"spans {SPANS}" + ", redacted string" * redacted, scan)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number of findings of each plain kind per document, all spans, and a digest of the plain ones."""
    found = scan_secrets(tb.read_table(spark, base, "documents"), keep=["doc_id"])
    plain = F.filter("spans", lambda s: s["kind"].isin(KINDS[:3]))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}")
              for kind in KINDS[:3]]
    return found.select("row.doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
