"""Parse and serialize the Zstandard-compressed WARC file format.

A file may start with a skippable frame containing an optionally compressed dictionary. Each record is
stored in its own frame, and other skippable frames are ignored. See ISO 28500, RFC 8878 and the
IIPC's "Zstandard Compression for WARC Files".
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, the dictionary frame and all skippable frames.
_DATA_MAGIC = 0xFD2FB528
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_RUN_LENGTH_BLOCK = 1

EMPTY_SKIPPABLE_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS.start, 0)

# Headers required on every record, and additional ones required by record type.
_REQUIRED_HEADERS = ["warc-type", "warc-record-id", "warc-date", "content-length"]
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ["warc-target-uri"],
    "request": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "conversion": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_HEADER_VALUE_PATTERNS = {
    "content-length": r"[0-9]{1,18}",
    "warc-record-id": r"<\S+>",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
}
_HEADER_LINE_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_HEADER_TERMINATOR = b"\r\n\r\n"


class DamagedArchive(ValueError):
    """Raised when archive data does not conform to the format."""


class Record(NamedTuple):
    """The parsed frame at ``offset``: either its headers (keyed by lowercase name) and payload, or an error."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores an archive's compression dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield the records of an archive, holding one in memory at a time.

    An invalid record yields an error record and reading continues. If frame boundaries can no
    longer be determined, as in a truncated file, reading stops after the error record.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _DATA_MAGIC:
                frame = _read_frame(stream, magic_bytes, max_record_bytes)
                yield _decode_record(offset, frame, decompressor, max_record_bytes)
            elif magic in _SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                _require(
                    size <= max_record_bytes,
                    f"a skippable frame is longer than {max_record_bytes} bytes",
                )
                content = _read_exactly(stream, size)
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content, max_record_bytes)
            else:
                raise DamagedArchive("no Zstandard frame begins here")
            offset = stream.tell()
    except (DamagedArchive, zstandard.ZstdError) as error:
        yield Record(offset, error=str(error))


def _require(condition: object, message: str) -> None:
    if not condition:
        raise DamagedArchive(message)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    _require(len(data) == size, "the file ends inside a frame")
    return data


def _read_frame(stream: BinaryIO, magic_bytes: bytes, max_bytes: int) -> bytearray:
    """Read one frame by following its block headers. Nothing is decompressed, so corrupt content is tolerated."""
    frame = bytearray(magic_bytes + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    checksum_size = 4 * zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = _read_exactly(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        frame += header + _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else size
        )
        _require(
            len(frame) <= 2 * max_bytes, f"a frame is longer than {2 * max_bytes} bytes"
        )
    return frame + _read_exactly(stream, checksum_size)


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    _require(
        zstandard.frame_content_size(frame) <= max_bytes,
        f"the record is longer than {max_bytes} bytes",
    )
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == _DATA_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_record(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        header_bytes, terminator, body = _decompress(
            frame, decompressor, max_bytes
        ).partition(_HEADER_TERMINATOR)
        _require(terminator, "the header does not end")
        headers = _parse_header(header_bytes.decode(errors="replace"))
        length = int(headers["content-length"])
        _require(
            body[length:] == _HEADER_TERMINATOR,
            f"Content-Length {length} does not match the frame's one record",
        )
        return Record(
            offset, headers, _extract_verified_payload(headers, body[:length])
        )
    except (DamagedArchive, zstandard.ZstdError) as error:
        return Record(offset, error=str(error))


def _parse_header(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    _require(
        version in ("WARC/1.0", "WARC/1.1"),
        "the record does not begin with a known WARC version",
    )
    headers = {}
    for match in map(_HEADER_LINE_PATTERN.fullmatch, lines):
        _require(match, "a header line is not a field")
        name, value = match[1].lower(), match[2].strip()
        _require(
            name not in headers or name not in _REQUIRED_HEADERS, f"{name} is repeated"
        )
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), []
    ):
        _require(headers.get(name), f"{name} is missing")
    for name, pattern in _HEADER_VALUE_PATTERNS.items():
        _require(re.fullmatch(pattern, headers[name]), f"{name} is malformed")
    return headers


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes | None:
    """Verify digests and strip any HTTP header. Return None for revisit records, whose payload is stored elsewhere."""
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    if "warc-truncated" not in headers and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return payload


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        _require(
            expected_digest.rstrip("=") in encoded_digests, f"{name} does not match"
        )
