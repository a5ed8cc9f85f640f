"""The WARC 1.1 record format, and its Zstandard container (IIPC, "Zstandard Compression for WARC Files").

An archive may start with a skippable frame containing a dictionary, which may itself be compressed.
Each remaining frame is either skippable or contains exactly one record.
"""

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 256 << 20

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = 0x184D2A5D
_DICTIONARY_BYTES = 64 << 10
_MAX_DICTIONARY_BYTES = 32 << 20
_SEARCH_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"

_HEADER_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):[ \t]*([^\r\n]*)")
# Header fields required in every record, and the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"[A-Za-z-]+"),
    "warc-record-id": re.compile(r"<[A-Za-z][A-Za-z0-9+.-]*:[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,19}"),
}
# Additional header fields required by specific record types.
_MANDATORY_FIELDS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A frame's offset and size, with either its record's headers (lowercase names) and payload, or an error."""

    offset: int
    frame_bytes: int
    headers: dict[str, str] | None
    payload: bytes | None
    error: str | None


class _Frame(NamedTuple):
    offset: int
    size: int
    data: bytes | None
    error: str | None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a complete record into headers and payload, validating its fields, length and digests."""
    header_bytes, separator, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not separator:
        raise WarcError("no WARC header")
    fields = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(fields):
        raise WarcError("malformed header line")
    headers: dict[str, str] = {}
    for name, value in ((field[1].lower(), field[2].rstrip(" \t")) for field in fields):
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    invalid = [
        name
        for name, pattern in _MANDATORY_FIELDS.items()
        if not pattern.fullmatch(headers.get(name, ""))
    ]
    invalid += [
        name
        for name in _MANDATORY_FIELDS_BY_TYPE.get(headers.get("warc-type"), [])
        if not headers.get(name)
    ]
    if invalid:
        raise WarcError(f"missing or malformed {invalid[0]}")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise WarcError("content-length doesn't match the block")

    payload = block = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def write_archive(
    sink: BinaryIO, samples: Sequence[bytes], records: Iterable[bytes], level: int
) -> int:
    """Write a dictionary trained on `samples`, then one frame per record. Return the number of records."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, and the container format makes the dictionary optional.
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        sink.write(
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    n_records = 0
    for record in records:
        sink.write(compressor.compress(record))
        n_records += 1
    return n_records


def read_archive(
    source: BinaryIO,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    end: float = math.inf,
) -> Iterator[Record]:
    """Stream the records of a seekable archive whose frames begin in the byte range [`start`, `end`).

    Only one record is held in memory at a time. After an error, reading resumes at the next frame.
    """
    for frame in _iter_frames(source, max_record_bytes, start, end):
        try:
            content = (
                (None, None, frame.error)
                if frame.error
                else (*parse_record(frame.data), None)
            )
        except WarcError as exc:
            content = None, None, str(exc)
        yield Record(frame.offset, frame.size, *content)


def find_frame_boundaries(
    source: BinaryIO, max_record_bytes: int, start: int, end: int
) -> tuple[int, int]:
    """Return the offset of the first valid frame in [`start`, `end`) and the offset where reading would resume.

    `start` need not be aligned to a frame. If the range has no valid frame, the two offsets are equal.
    """
    valid_offsets = (
        frame.offset
        for frame in _iter_frames(source, max_record_bytes, start, end)
        if not frame.error
    )
    first_offset = min(valid_offsets, default=math.inf)
    return min(first_offset, source.tell()), source.tell()


def _iter_frames(
    source: BinaryIO, max_bytes: int, start: int, end: float
) -> Iterator[_Frame]:
    try:
        decompressor = zstandard.ZstdDecompressor(_read_dictionary(source))
    except (WarcError, zstandard.ZstdError) as exc:
        size = source.seek(0, 2)
        if start == 0:
            yield _Frame(0, size, None, f"unreadable dictionary: {exc}")
        return
    source.seek(max(start, source.tell()))
    while (offset := source.tell()) < end and (magic := source.read(4)):
        try:
            if int.from_bytes(magic, "little") >> 4 == _DICTIONARY_MAGIC >> 4:
                _read_skippable(source, max_bytes)
                continue
            data = _decompress(
                decompressor, _read_frame(source, magic, max_bytes), max_bytes
            )
        except (WarcError, zstandard.ZstdError) as exc:
            yield _Frame(
                offset, _seek_frame(source, offset + 1) - offset, None, str(exc)
            )
        else:
            yield _Frame(offset, source.tell() - offset, data, None)


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{name} doesn't match")


def _read_dictionary(source: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    if int.from_bytes(source.read(4), "little") != _DICTIONARY_MAGIC:
        source.seek(0)
        return None
    dict_data = _read_skippable(source, _MAX_DICTIONARY_BYTES)
    if dict_data.startswith(_FRAME_MAGIC):
        dict_data = _decompress(
            zstandard.ZstdDecompressor(), dict_data, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(dict_data)


def _read_exactly(source: BinaryIO, size: int) -> bytes:
    data = source.read(size)
    if len(data) < size:
        raise WarcError("truncated frame")
    return data


def _read_skippable(source: BinaryIO, max_bytes: int) -> bytes:
    size = int.from_bytes(_read_exactly(source, 4), "little")
    if size > max_bytes:
        raise WarcError(f"frame exceeds {max_bytes} bytes")
    return _read_exactly(source, size)


def _read_frame(source: BinaryIO, start: bytes, max_bytes: int) -> bytes:
    """Read the frame that opened with the magic bytes `start`, using block headers to find its end (RFC 8878)."""
    if start != _FRAME_MAGIC:
        raise WarcError("no Zstandard frame")
    frame = bytearray(start + _read_exactly(source, 1))
    frame += _read_exactly(source, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        header = _read_exactly(source, 3)
        bits = int.from_bytes(header, "little")
        is_last, is_rle = bits & 1, bits >> 1 & 3 == 1
        frame += header + _read_exactly(source, 1 if is_rle else bits >> 3)
        if len(frame) > 2 * max_bytes:
            raise WarcError(f"frame exceeds {max_bytes} bytes")
    return bytes(
        frame
        + _read_exactly(source, 4 * zstandard.get_frame_parameters(frame).has_checksum)
    )


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"frame exceeds {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _seek_frame(source: BinaryIO, position: int) -> int:
    """Seek to the first frame at or after `position`, or to EOF if there is none, and return the new offset."""
    while True:
        source.seek(position)
        window = source.read(_SEARCH_BYTES)
        if _FRAME_MAGIC in window:
            return source.seek(position + window.index(_FRAME_MAGIC))
        if len(window) < _SEARCH_BYTES:
            return source.tell()
        position += _SEARCH_BYTES - len(_FRAME_MAGIC)
