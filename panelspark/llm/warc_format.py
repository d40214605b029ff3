"""WARC 1.1 records and the layout of a Zstandard-compressed archive.

An archive starts with a skippable frame that contains its dictionary. Each record follows in a
separate frame, which allows random access by offset.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# The magic number that the format reserves for the dictionary's skippable frame.
_DICTIONARY_MAGIC = 0x184D2A5D
RECORD_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's header fields (excluding ``Content-Length``) and content block."""

    fields: Mapping[str, str | int | None]
    block: bytes

    def serialize(self) -> bytes:
        """Serialize the record to WARC format, omitting fields that are ``None``."""
        lines = [
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return b"".join(
            (header.encode(), RECORD_TERMINATOR, self.block, RECORD_TERMINATOR)
        )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the leading frame with the compressed dictionary, or empty bytes if there is none."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)


def create_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the file's dictionary, if any, and advance to the first record."""
    magic, size = struct.unpack("<II", file.read(8).ljust(8))
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Stream an archive's records, starting at the first record or at the frame at ``offset``."""
    decompressor = create_decompressor(file)
    if offset is not None:
        file.seek(offset)
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip(" \t")
        block = stream.read(int(fields.pop("Content-Length", 0)))
        if stream.read(len(RECORD_TERMINATOR)) != RECORD_TERMINATOR:
            raise ValueError(
                f"the WARC record {fields.get('WARC-Record-ID')} is cut short"
            )
        yield Record(fields, block)
