"""Serialize and parse ``.warc.zst`` files: a dictionary frame followed by one Zstandard frame per WARC 1.1 record."""

import base64
import re
import struct
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Defined by the WARC standard and its Zstandard extension.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = struct.Struct("<II")
_END_OF_HEADERS = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


@dataclass(frozen=True)
class Capture:
    """The page id, URL and SHA-1 payload digest that identify a page's WARC record."""

    page_id: int
    url: str | None
    digest: bytes

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id}/{self.digest.hex()}")

    @property
    def uri(self) -> str:
        return _NOT_IN_URI.sub(
            lambda match: quote(match[0]), self.url or f"urn:page:{self.page_id}"
        )

    def response(self, date: str, payload: bytes) -> bytes:
        """Build a ``response`` record containing the payload."""
        return _record(
            self._headers("response", date), _http_head(len(payload)) + payload
        )

    def revisit(self, date: str, content_length: int, original: "Capture") -> bytes:
        """Build a ``revisit`` record that references the ``original`` record with the same payload."""
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
        }
        return _record(
            self._headers("revisit", date) | revisit_headers, _http_head(content_length)
        )

    def _headers(self, record_type: str, date: str) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": date,
            "WARC-Target-URI": self.uri,
            "WARC-Page-ID": str(self.page_id),
            "WARC-Payload-Digest": f"sha1:{base32(self.digest)}",
            "Content-Type": "application/http;msgtype=response",
        }


def build_warcinfo_record(path: str, date: str) -> bytes:
    """Build the ``warcinfo`` record for the archive at ``path``."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(path),
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: deskpulse\r\nformat: WARC File Format 1.1\r\n")


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC headers (keyed by lowercase name) and HTTP body of each record in an archive.

    Raises:
        ValueError: If the file does not start with a dictionary frame, or a record is malformed or truncated.
    """
    magic, size = _FRAME_HEADER.unpack(
        file.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frames = _decompress_frames(file, decompressor)
    for record in frames:
        raw_headers, _, block = record.partition(_END_OF_HEADERS)
        version, *lines = raw_headers.decode("utf-8").split("\r\n")
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(headers.get("content-length", 0))
        while len(block) < length + len(_END_OF_HEADERS) and (
            next_frame := next(frames, None)
        ):
            block += next_frame
        if not version.startswith("WARC/") or block[length:] != _END_OF_HEADERS:
            raise ValueError(f"record {headers.get('warc-record-id')} is malformed")
        yield headers, block[:length].partition(_END_OF_HEADERS)[2]


def _decompress_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield each non-empty frame, decompressed. A stream reader would silently ignore a truncated final frame."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        decoder = decompressor.decompressobj()
        chunks = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError("the archive is cut off")
            chunks.append(decoder.decompress(buffer))
        buffer = decoder.unused_data
        if any(chunks):
            yield b"".join(chunks)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _http_head(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def _record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(
        ["\r\n".join(lines).encode("utf-8"), _END_OF_HEADERS, block, _END_OF_HEADERS]
    )
