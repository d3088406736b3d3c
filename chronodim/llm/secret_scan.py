"""Secrets in texts: patterns first, then structural confirmation of encoded candidates.

Three patterns report assignments of credentials, cloud access keys and long hexadecimal runs.
Beyond them, runs of base64 or hexadecimal characters are decoded and reported only when the
bytes parse as what they seem to be:

* ``der_key``: an ASN.1 sequence whose nested lengths fill it exactly and that begins like a
  private or public key; its own length tells where it ends, whatever text follows
* ``ssh_key``: length-prefixed fields, the first of which names a key type
* ``signed_token``: a header of JSON with an algorithm, a payload of JSON, and a signature
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chronodim.llm.spans import Rule, Span, digest, joined, matches
from chronodim.llm.texts import map_texts

HEX = regex.compile(r"[0-9a-f]{24,}")
BASE = (
    Rule("assign", regex.compile(
        r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]"""
        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    Rule("access", regex.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("hex", HEX, lambda m: True),
)
STRUCTURED = ("der_key", "ssh_key", "signed_token")
KINDS = {kind: i for i, kind in enumerate([*(r.kind for r in BASE), *STRUCTURED])}

# Encoded keys may be wrapped in lines, which may be indented, and may have escaped slashes.
ENCODED = regex.compile(r"[A-Za-z0-9+/]{40,}+(?:(?:[\r\n]++[\x20\t]*+|\\++(?=/))[A-Za-z0-9+/]++)*+={0,2}")
HEXADECIMAL = regex.compile(r"[0-9A-Fa-f]{24,}+(?:[\r\n]++[\x20\t]*+[0-9A-Fa-f]++)*+")
LINE = regex.compile(r"[A-Za-z0-9+/]+")
# Line ends as quoted strings write them, quoted once or more often.
ESCAPED_END = regex.compile(r"\\+[rn]")
# Characters of a run that tell whether a key may begin there.
HEAD = 48
# A signed token has three parts with dots between.
TOKEN = regex.compile(r"(?<![A-Za-z0-9_.-])[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]{16,}")
SSH_TYPES = (b"ssh-", b"ecdsa-sha2-", b"sk-ssh-", b"sk-ecdsa-")
SSH_PRIVATE = b"openssh-key-v1\0"
SSH_FIELDS = {b"ssh-ed25519": 2, b"ssh-rsa": 3, b"ssh-dss": 5, b"ecdsa-sha2-nistp256": 3, b"ecdsa-sha2-nistp384": 3,
              b"ecdsa-sha2-nistp521": 3, b"sk-ssh-ed25519@openssh.com": 3, b"sk-ecdsa-sha2-nistp256@openssh.com": 4}
# Object identifiers that follow in a key's algorithm field: RSA, elliptic curve, Ed25519, X25519.
KEY_ALGORITHMS = ("2a864886f70d010101", "2a8648ce3d0201", "2b6570", "2b656e")


def _der_header(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, content start and content end that the ASN.1 field at ``at`` declares."""
    if at + 2 > len(data):
        raise ValueError("field header cut off")
    size, start = data[at + 1], at + 2
    if size & 0x80:
        more = size & 0x7F
        if not 1 <= more <= 4 or start + more > len(data):
            raise ValueError("impossible length")
        size, start = int.from_bytes(data[start:start + more]), start + more
    return data[at], start, start + size


def _der_field(data: bytes, at: int) -> tuple[int, int, int]:
    """As ``_der_header``; ValueError if the content overruns ``data``."""
    tag, start, end = _der_header(data, at)
    if end > len(data):
        raise ValueError("content cut off")
    return tag, start, end


def _der_children(data: bytes) -> list[tuple[int, bytes]]:
    """Fields of the sequence that ``data`` is; ValueError unless the lengths fill it exactly."""
    tag, at, end = _der_field(data, 0)
    if tag != 0x30 or end != len(data):
        raise ValueError("not one whole sequence")
    fields = []
    while at < end:
        tag, start, stop = _der_field(data, at)
        fields.append((tag, data[start:stop]))
        at = stop
    return fields


def is_der_key(data: bytes) -> bool:
    try:
        fields = _der_children(data)
        if fields and fields[0][0] == 0x30:  # public key: algorithm, then bits
            header = fields[0]
        elif len(fields) > 1 and fields[0][0] == 0x02:
            if len(fields) >= 9 and all(tag == 0x02 for tag, _ in fields[:9]):
                return True  # RSA private key: version and eight numbers
            if fields[1][0] == 0x04:
                return len(fields[1][1]) >= 24  # elliptic curve private key
            header = fields[1]  # private key: version, algorithm, key
        else:
            return False
        return header[0] == 0x30 and any(
            header[1][2:].startswith(bytes.fromhex(oid)) for oid in KEY_ALGORITHMS)
    except ValueError:
        return False


def _ssh_key_end(read: Callable[[int, int], bytes], size: int) -> int | None:
    """Where the key ends that begins ``size`` bytes of which ``read`` gives any part; None if there is none.

    Public keys of a known type end after their fields; private, cut off and other keys take everything.
    Only lengths and the key's type are read, so a long text behind the key costs nothing.
    """
    private = len(SSH_PRIVATE) if read(0, len(SSH_PRIVATE)) == SSH_PRIVATE else 0
    ends = [private]
    while len(ends) < 3 and ends[-1] + 4 <= size:
        ends.append(ends[-1] + 4 + int.from_bytes(read(ends[-1], ends[-1] + 4)))
        if ends[-1] > size:
            return None
    if len(ends) < 3:
        return None
    if private:
        return size
    kind = read(4, min(ends[1], 4 + max(map(len, SSH_FIELDS)) + 1))
    if not kind.startswith(SSH_TYPES) or ends[2] == ends[1] + 4:
        return None
    at = 0
    for _ in range(SSH_FIELDS.get(kind, 0)):
        at += 4 + int.from_bytes(read(at, at + 4))
    return at if 0 < at <= size else size


def _json_part(part: str) -> object:
    return json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))


def is_signed_token(text: str) -> bool:
    header, payload, _ = text.split(".")
    try:
        head, body = _json_part(header), _json_part(payload)
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _from_base64(run: str) -> bytes:
    run = run[:len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _from_hexadecimal(run: str) -> bytes:
    return bytes.fromhex(run[:len(run) & ~1])


def _key_at(run: str, at: int, decode: Callable[[str], bytes], bits: int) -> tuple[str, int] | None:
    """Kind and end of the key that begins at ``at`` of a run with ``bits`` in each character."""
    head = decode(run[at:at + HEAD])
    if head[:1] == b"\x30":
        try:
            end = at - (-8 * _der_header(head, 0)[2] // bits)
        except ValueError:
            return None
        if end <= len(run) and is_der_key(decode(run[at:end])):
            return "der_key", end
    elif head.startswith(SSH_PRIVATE) or head[4:].startswith(SSH_TYPES):
        step = 24 // bits  # characters that hold three bytes

        def read(first: int, stop: int) -> bytes:
            start = first // 3
            return decode(run[at + start * step:at - (-stop // 3) * step])[first - 3 * start:stop - 3 * start]

        size = (len(run) - at) * bits // 8
        if end := _ssh_key_end(read, size):
            return "ssh_key", len(run) if end == size else at - (-8 * end // bits)
    return None


def _keys(text: str, match: regex.Match, decode: Callable[[str], bytes], bits: int) -> Iterator[Span]:
    """Keys that begin with a line of the run ``match`` and take as many lines as they need."""
    lines = [m.span() for m in LINE.finditer(text, match.start(), match.end())]
    run = "".join(text[a:b] for a, b in lines)
    first, begin, kind, past = 0, 0, None, 0
    for start, stop in lines:
        if first >= past and (found := _key_at(run, first, decode, bits)):
            begin, (kind, past) = start, found
        first += stop - start
        if kind and past <= first:
            yield Span(begin, kind, match.end() if past == len(run) else stop - (first - past))
            kind = None


def confirmed(text: str) -> Iterator[Span]:
    """Encoded candidates whose bytes have the structure of a key or a signed token."""
    plain = ESCAPED_END.sub(lambda m: "\n" * len(m[0]), text) if "\\" in text else text
    for match in ENCODED.finditer(plain):
        yield from _keys(plain, match, _from_base64, 6)
    # A lower-case run may begin right after a capital that belongs to something else.
    yield from sorted({span for pattern in (HEXADECIMAL, HEX) for match in pattern.finditer(plain)
                       for span in _keys(plain, match, _from_hexadecimal, 4)})
    for match in TOKEN.finditer(text) if "eyJ" in text else ():
        if is_signed_token(match[0]):
            yield Span(match.start(), "signed_token", match.end())


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that structure confirms."""
    return list(matches(BASE, text)), list(confirmed(text))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id, text``), in code points, end exclusive.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: ``spans`` lists all of them
    as ``kind:start:end``, ``base_sha256`` is the hash of the list of the three patterns' spans
    alone. NULL and empty texts have none.
    """
    def work(texts: pa.Array) -> dict[str, object]:
        found = [find_secrets(t) for t in texts.to_pylist()]
        out: dict[str, list] = {f"n_{r.kind}": [sum(s.kind == r.kind for s in base) for base, _ in found]
                                for r in BASE}
        out["base_sha256"] = [digest(joined(base, KINDS)) for base, _ in found]
        out["spans"] = [joined([*base, *more], KINDS) for base, more in found]
        return out

    return map_texts(docs, work, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                                 "spans string")
