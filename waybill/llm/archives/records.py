"""WARC record serialisation and parsing. Each record is one gzip member, framed by Content-Length and verified by digests."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 15
# Higher levels are slower, and save little on records of a few kilobytes.
_COMPRESSION_LEVEL = 4


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is truncated, has invalid framing or fails digest verification."""


class Record(NamedTuple):
    """A parsed record with lower-case field names. The payload is the content block without any HTTP header."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC form, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(digest_field: str) -> tuple[str, bytes]:
    """Parse a hexadecimal or base32 digest field into its algorithm and raw digest."""
    label, _, value = digest_field.partition(":")
    algorithm = label.lower().replace("-", "")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith(
            "="
        ):
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptArchiveError(f"unreadable digest {digest_field!r}") from error


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a gzip member, adding its length and block digest and omitting ``None`` fields."""
    framing = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **framing}.items()
        if value is not None
    )
    header = "\r\n".join(("WARC/1.1", *lines)).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed size and decompressed content of each gzip member, holding only one record in memory.

    A member longer than its record, such as a whole archive gzipped at once, is fully consumed but not fully buffered.
    """
    pending = b""
    while pending := pending or file.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        size = 0
        while not decompressor.eof:
            if not (chunk := pending or file.read(_CHUNK_BYTES)):
                raise CorruptArchiveError("the file ends inside a gzip member")
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"unreadable gzip member ({error})"
                ) from error
            if not _exceeds_declared_length(content):
                content += decompressed
            pending = decompressor.unused_data
            size += len(chunk) - len(pending)
        yield size, bytes(content)


def _exceeds_declared_length(prefix: bytearray) -> bool:
    """Return whether a partially read member already exceeds its declared length or is not a WARC record."""
    if not b"WARC/".startswith(prefix[:5]):
        return True
    if (header_length := prefix.find(_HEADER_TERMINATOR)) < 0:
        return False
    length = (
        parse_number(_parse_fields(prefix[:header_length]).get("content-length")) or 0
    )
    return len(prefix) > header_length + length + 2 * len(_HEADER_TERMINATOR)


def parse_record(member: bytes) -> Record:
    """Parse a decompressed gzip member into a record, validating its framing and digests."""
    header, _, rest = member.partition(_HEADER_TERMINATOR)
    fields = _parse_fields(header)
    length = parse_number(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length < 0:
        raise CorruptArchiveError("no WARC header with a Content-Length")
    block = rest[:length]
    if rest[length:] != _HEADER_TERMINATOR:
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )
    _verify_digest(fields, "warc-block-digest", block)

    record = Record(fields, {}, block)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        record = Record(fields, _parse_fields(http_header), b"".join(body))
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if fields.get("warc-type") != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(fields, "warc-payload-digest", record.payload)
    return record


def parse_number(text: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning ``None`` if it is missing, invalid or out of range."""
    if text is None or not re.fullmatch(r"-?[0-9]{1,19}", text):
        return None
    return number if -(2**63) <= (number := int(text)) < 2**63 else None


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding continuation lines that start with whitespace."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, expected = parse_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise CorruptArchiveError(f"{name} does not match")
