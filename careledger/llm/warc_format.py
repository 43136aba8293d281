"""The ``.warc.zst`` binary format: WARC 1.1 records (ISO 28500), each in its own Zstandard frame (RFC 8878).

A file may start with a skippable frame holding the dictionary shared by all its frames, either raw or compressed.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers in on-disk byte order. Skippable frames have 16 variants, differing in the first byte's low nibble.
DATA_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"

SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields required in every record, followed by the additional fields required for each record type.
MANDATORY_FIELDS = ("WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type")
FIELDS_BY_TYPE = {
    "response": ("WARC-Target-URI",),
    "resource": ("WARC-Target-URI",),
    "request": ("WARC-Target-URI",),
    "revisit": ("WARC-Target-URI", "WARC-Profile"),
    "conversion": ("WARC-Target-URI",),
}
BLANK_LINE = b"\r\n\r\n"
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class ArchiveError(ValueError):
    """Raised when an archive is malformed or corrupt."""


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32 for use in a WARC header field."""
    return base64.b32encode(digest).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores ``dictionary`` at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's digest and length."""
    digest = encode_base32(hashlib.sha1(block).digest())
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            SUPPORTED_VERSIONS[-1],
            *(f"{name}: {value}" for name, value in fields.items()),
        ]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def read_archive(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record as parsed by ``parse_record``, with the ``offset`` and ``length`` of its frame.

    A corrupt record yields an ``error`` instead, and reading continues with the next frame. If the framing or the
    dictionary is corrupt, a final error is yielded and reading stops.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        for frame in _iter_frames(stream):
            if frame.startswith(DATA_FRAME_MAGIC):
                try:
                    record = parse_record(
                        decompressor.decompressobj().decompress(frame)
                    )
                except (ArchiveError, zstandard.ZstdError) as error:
                    record = {"error": str(error)}
                yield {"offset": offset, "length": len(frame), **record}
            elif offset == 0 and frame.startswith(DICTIONARY_FRAME_MAGIC):
                dictionary = frame[8:]
                if dictionary.startswith(DATA_FRAME_MAGIC):
                    dictionary = decompressor.decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {
            "offset": offset,
            "error": f"{error}; the rest of the file is unreadable",
        }


def _iter_frames(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw frames of a file, finding their boundaries from the block headers without decompressing."""

    def read_exact(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise ArchiveError("the file ends inside a frame")
        return data

    while magic := stream.read(4):
        if (
            magic[1:] == DICTIONARY_FRAME_MAGIC[1:]
            and magic[0] >> 4 == DICTIONARY_FRAME_MAGIC[0] >> 4
        ):
            yield magic + (size := read_exact(4)) + read_exact(
                int.from_bytes(size, "little")
            )
            continue
        if magic != DATA_FRAME_MAGIC:
            raise ArchiveError("no Zstandard frame begins here")
        header = magic + read_exact(1)
        header += read_exact(zstandard.frame_header_size(header) - len(header))
        parts, is_last_block = [header], False
        while not is_last_block:
            bits = int.from_bytes(block_header := read_exact(3), "little")
            is_last_block, is_rle_block, size = bits & 1, bits >> 1 & 3 == 1, bits >> 3
            parts += [block_header, read_exact(1 if is_rle_block else size)]
        yield b"".join(
            [
                *parts,
                read_exact(4 * zstandard.get_frame_parameters(header).has_checksum),
            ]
        )


def parse_record(data: bytes) -> dict:
    """Parse and validate exactly one record, returning its ``headers`` keyed by lowercase name and its ``payload``.

    If the block is an HTTP message, its headers are returned in ``http_headers`` and the payload is its raw body.
    """
    header, separator, rest = data.partition(BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in SUPPORTED_VERSIONS or not separator:
        raise ArchiveError("the frame does not begin with a WARC header")
    headers = _parse_fields(lines)
    if (
        not re.fullmatch("[0-9]{1,18}", length := headers["content-length"])
        or rest[int(length) :] != BLANK_LINE
    ):
        raise ArchiveError(f"the block does not end at its Content-Length of {length}")
    block = rest[: int(length)]
    _check_digest(headers, "WARC-Block-Digest", block)
    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    # Skip the payload digest check when the digest may cover more bytes, or different bytes, than the record stores.
    is_partial = (
        "warc-truncated" in headers
        or "warc-segment-number" in headers
        or headers["warc-type"] == "revisit"
    )
    if not is_partial and "transfer-encoding:" not in (http_headers or "").lower():
        _check_digest(headers, "WARC-Payload-Digest", payload)
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def _parse_fields(lines: list[str]) -> dict[str, str]:
    """Parse and validate header lines, keyed by lowercase name. Values of a repeated field are joined with commas."""
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not name or not colon:
            raise ArchiveError(f"a header line is not a field: {line[:80]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (*MANDATORY_FIELDS, *FIELDS_BY_TYPE.get(headers.get("warc-type"), ())):
        if not headers.get(name.lower()):
            raise ArchiveError(f"the header has no {name}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError(
            f"WARC-Date is not a time in UTC: {headers['warc-date'][:80]!r}"
        )
    return headers


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field.lower(), "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != encode_base32(
            digest
        ).lower().rstrip("="):
            raise ArchiveError(f"{field} does not match the content")
