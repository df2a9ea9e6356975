"""Finding credentials in texts, confirmed by their structure.

Three patterns report what looks like a secret: assignments to telling names,
access key ids and long hex strings. Base64 and hex runs are also decoded, and
reported when the bytes prove to be a key or a signed token: DER with nested
lengths that fit exactly, an OpenSSH private key with its length-prefixed
fields, or a token whose header is JSON naming a signing algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# Order of kinds among spans that start together. The first three are patterns.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
PATTERN_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_RUN = re.compile(r"[0-9A-Fa-f]{64,}")
ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ARMOUR = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[^-]|-(?!----))++)-----END [A-Z ]*PRIVATE KEY-----")
# Line ends, slashes and equals signs as JSON and environment files write them.
ESCAPED = re.compile(r"\\+(?:([nrt])|u003[dD]|(?=[/\s]))")
ARMOUR_HEADER = re.compile(r"""[A-Za-z][A-Za-z-]*:\x20*(?:"[^"\n]*"|\S+)""")
# Object identifiers of encryption by password, as in encrypted keys.
PASSWORD_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

SPAN_FIELDS = "secrets array<struct<kind:string,start:int,end:int>>"


def decode_base64(text: str) -> bytes | None:
    """The bytes of standard or URL-safe base64, padded or not; None if invalid."""
    body = re.sub(r"\s+", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER values that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length = int.from_bytes(data[at:at + size], "big")
            at += size
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def is_private_key(data: bytes | None) -> bool:
    """Whether bytes are a private key: an OpenSSH key file, or one DER sequence
    that begins with a version and holds either the integers of a key or an
    algorithm with the wrapped key, or that holds a password encryption and the
    encrypted key."""
    if not data:
        return False
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    if data[0] != 0x30:
        return False
    outer = der_items(data)
    if not outer or len(outer) != 1:
        return False
    fields = der_items(outer[0][1])
    if fields and [tag for tag, _ in fields] == [0x30, 0x04]:
        algorithm = der_items(fields[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and algorithm[0][1].startswith(PASSWORD_ENCRYPTION)
    if not fields or len(fields) < 3 or fields[0][0] != 0x02 or fields[0][1] not in (b"\0", b"\1"):
        return False
    if all(tag == 0x02 for tag, _ in fields):
        return len(fields) >= 6
    if fields[1][0] == 0x04:  # elliptic-curve key: the secret, then tagged parameters
        return all(tag & 0xA0 == 0xA0 for tag, _ in fields[2:])
    algorithm = der_items(fields[1][1]) if fields[1][0] == 0x30 else None
    return bool(algorithm) and algorithm[0][0] == 0x06 and fields[2][0] == 0x04


def is_armoured_key(body: str) -> bool:
    """Whether the text between the BEGIN and END lines of a private key is one. A
    key encrypted as its header lines say has no structure but whole cipher blocks."""
    body = ESCAPED.sub(lambda m: "\n" if m[1] else "", body)
    headers = ARMOUR_HEADER.findall(body)
    data = decode_base64(ARMOUR_HEADER.sub("", body))
    if any(h.startswith("DEK-Info:") for h in headers):
        return bool(data) and len(data) % 8 == 0
    return is_private_key(data)


def is_token_header(text: str) -> bool:
    """Whether base64 text is the JSON header of a signed token."""
    try:
        header = json.loads(decode_base64(text) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = set()
    for m in ENCODED_RUN.finditer(text):
        if is_private_key(decode_base64(m[0])):
            keys.add(m.span())
    for m in HEX_RUN.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            keys.add(m.span())
    if "-----BEGIN" in text:
        keys |= {m.span() for m in ARMOUR.finditer(text) if is_armoured_key(m[1])}
    found += [("private_key", *span) for span in keys]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask_secrets(text: str) -> str:
    """The text with each run of overlapping secrets replaced by ``[secret]``."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def scan_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each row and ``secrets``: the spans found in its whole
    text in code points, end exclusive. Null and empty texts have none."""
    def start():
        names = ("kind", "start", "end")
        return lambda texts: [([dict(zip(names, s)) for s in find_secrets(t)],) for t in texts]

    return map_texts(docs, text, keep, SPAN_FIELDS, start)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs``, with secrets masked in column ``text``. A null
    text becomes empty, and a column ``n_chars`` is counted anew."""
    def start():
        return lambda texts: [(mask_secrets(t),) for t in texts]

    masked = map_texts(docs, text, docs.columns, f"`{text}` string", start)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def joined_spans(spans) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of each pattern kind, a digest of the
    pattern spans, and all spans as text."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    patterns = F.filter("secrets", lambda s: s.kind.isin(*PATTERN_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERN_KINDS],
                        F.sha2(joined_spans(patterns), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
