"""Read and write WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
READ_BYTES = 2**14
MAX_HEADER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when a record cannot be decompressed, has invalid framing, or fails digest verification."""


@dataclass
class Record:
    """A WARC record at `offset` in its file. Header names are lowercase. `damage` is None for a valid record."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: bytes | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    damage: str | None = None


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding the WARC-Block-Digest and Content-Length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items()
    ).encode()
    return zlib.compress(
        b"".join([VERSION_LINE, header_bytes, BLANK_LINE, block, BLANK_LINE]),
        level,
        GZIP_WINDOW,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records one at a time from a seekable stream, resuming at the next gzip member after corruption."""
    offset, buffered = 0, b""
    while buffered := buffered or stream.read(READ_BYTES):
        member = _GzipMemberReader(stream, buffered)
        record = Record(offset)
        try:
            block = _read_framed(io.BufferedReader(member), record.headers)
        except (CorruptArchiveError, zlib.error) as error:
            record.damage = str(error)
            offset, buffered = _find_next_member(stream, offset + 1)
        else:
            _unpack_and_verify(record, block)
            offset, buffered = stream.tell() - len(member.following), member.following
        yield record


class _GzipMemberReader(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO, initial_bytes: bytes):
        self._stream = stream
        self._compressed = initial_bytes
        self._inflater = zlib.decompressobj(GZIP_WINDOW)

    @property
    def following(self) -> bytes:
        """Bytes read from the stream past the end of this member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._compressed or self._stream.read(READ_BYTES)
            content = self._inflater.decompress(compressed, len(buffer))
            self._compressed = self._inflater.unconsumed_tail
            if not compressed and not content:
                raise CorruptArchiveError("the file ends inside a gzip member")
        buffer[: len(content)] = content
        return len(content)


def _read_framed(reader: io.BufferedReader, headers: dict[str, str]) -> bytes:
    """Populate `headers` in place and return the content block, which is delimited only by Content-Length."""
    if not reader.readline(len(VERSION_LINE) + 1).startswith(b"WARC/"):
        raise CorruptArchiveError("the member does not start with a WARC version")
    name, remaining_bytes = "", MAX_HEADER_BYTES
    while (line := reader.readline(remaining_bytes)).rstrip(b"\r\n"):
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            headers[name] = value.strip()

    length = headers.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise CorruptArchiveError("the record has no valid Content-Length")
    # Read in chunks so that an incorrect Content-Length cannot cause an oversized allocation.
    block = bytearray()
    while len(block) < int(length) and (
        chunk := reader.read(min(int(length) - len(block), 2**20))
    ):
        block += chunk
    if reader.read(len(BLANK_LINE) + 1) != BLANK_LINE:
        raise CorruptArchiveError("the member does not end where Content-Length says")
    return bytes(block)


def _unpack_and_verify(record: Record, block: bytes) -> None:
    headers = record.headers
    record.payload = block
    if headers.get("content-type", "").startswith("application/http"):
        record.http_headers, _, record.payload = block.partition(BLANK_LINE)
    # These records do not contain the full payload, so their payload digest cannot be verified.
    is_partial = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    try:
        _verify_digest(headers, "warc-block-digest", block)
        record.payload_digest = _verify_digest(
            headers, "warc-payload-digest", None if is_partial else record.payload
        )
    except ValueError as error:
        record.damage = str(error)


def _verify_digest(
    headers: Mapping[str, str], name: str, content: bytes | None
) -> str | None:
    """Verify a base32 or hex digest header against `content`, if given, and return the digest as hex."""
    if name not in headers:
        return None
    algorithm, _, expected = headers[name].lower().replace("sha-", "sha").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        raise CorruptArchiveError(f"{name} uses an unknown algorithm")
    actual = hashlib.new(algorithm, content or b"").hexdigest()
    expected = expected.rstrip("=")
    if len(expected) != len(actual):
        expected = base64.b32decode(
            expected + "=" * (-len(expected) % 8), casefold=True
        ).hex()
    if content is not None and expected != actual:
        raise CorruptArchiveError(f"{name} does not match")
    return expected


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Scan from `offset` for the gzip magic number. Return the match's offset and initial bytes (empty at EOF)."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[1 - len(GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(GZIP_MAGIC)) >= 0:
            return stream.tell() - len(window) + magic_index, window[magic_index:]
    return stream.tell(), b""
