"""Status, headers and decoded text of a stored HTTP response."""

from __future__ import annotations

import codecs
import re
import zlib
from typing import NamedTuple

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
#: Codecs of Python that no page is written in.
_NOT_TEXT = {"idna", "punycode", "raw-unicode-escape", "undefined", "unicode-escape", "utf-7"}

_GZIP, _PART = b"\x1f\x8b", 1 << 14


class Response(NamedTuple):
    status: str
    headers: list[str]
    payload: bytes
    text: str


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body as one; one that isn't chunked, as in many archives, stays as it is."""
    out, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at, at + 200)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            return b"".join(out) if out else body
        if int(size, 16) == 0:
            break
        out.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(out)


def _unpacked(body: bytes, how: str) -> bytes:
    """The body before compression, as far as it is intact; empty if the method is unknown."""
    if how in ("", "identity"):
        return body
    if how in ("gzip", "x-gzip"):  # some archives unpack the body and leave the header as it was
        return _inflated(body, 31) if body[:2] == _GZIP else body
    return _inflated(body, 15) or _inflated(body, -15) if how == "deflate" else b""


def _inflated(body: bytes, window: int) -> bytes:
    """``window`` is 31 for gzip, whose body may have several members, 15 for zlib and -15 for plain deflate."""
    out, at, one = [], 0, zlib.decompressobj(window)
    try:
        while at < len(body):
            part = body[at:at + _PART]
            out.append(one.decompress(part))
            at += len(part) - len(one.unused_data)
            if one.eof:
                if window != 31 or body[at:at + 2] != _GZIP:
                    break
                one = zlib.decompressobj(window)
    except zlib.error:
        pass  # what came before the damage stays
    return b"".join(out)


def _decoded(body: bytes, content_type: bytes) -> str:
    """Text by the charset of the header, or of the page's own first bytes, or UTF-8."""
    found = _CHARSET.search(content_type) or _CHARSET.search(body[:1024])
    try:
        codec = codecs.lookup(found[1].decode()).name if found else "utf-8"
        return body.decode("utf-8" if codec in _NOT_TEXT else codec, "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def read_response(message: bytes) -> Response:
    """``payload`` is the body as stored; ``text`` is free of chunks, compression and charset."""
    head, _, payload = message.partition(b"\r\n\r\n")
    status, *headers = head.decode("utf-8", "replace").split("\r\n")
    values = {name.strip().lower(): value.strip() for name, _, value in (h.partition(":") for h in headers)}
    body = _joined_chunks(payload) if "chunked" in values.get("transfer-encoding", "").lower() else payload
    for how in reversed(values.get("content-encoding", "").lower().split(",")):
        body = _unpacked(body, how.strip())
    return Response(status, headers, payload, _decoded(body, values.get("content-type", "").encode()))
