"""Encode and decode length-delimited binary records using TFRecord framing.

Each frame consists of an 8-byte payload length, a checksum of the length, the payload, and a
checksum of the payload. Integers are little-endian. Checksums are CRC-32C values, masked so that
they remain reliable for data with embedded checksums.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np

from panelspark.llm.arrays import counts_to_bounds, concat_ranges

# The reflected Castagnoli polynomial and the TFRecord checksum mask constant.
_POLYNOMIAL, _MASK_DELTA = 0x82F63B78, 0xA282EAD8
_HEAD_BYTES, _TAIL_BYTES = 12, 4
_LANE_BITS = 7


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord frame."""
    length_crcs = masked_crc32c(
        [len(payload).to_bytes(8, "little") for payload in payloads]
    )
    return [
        b"".join(
            (
                struct.pack("<QI", len(payload), length_crc),
                payload,
                struct.pack("<I", data_crc),
            )
        )
        for payload, length_crc, data_crc in zip(
            payloads, length_crcs.tolist(), masked_crc32c(payloads).tolist()
        )
    ]


def decode_frames(frames: Sequence[bytes]) -> list[bytes]:
    """Validate each frame's length and both checksums, and return the payloads."""
    payloads = [frame[_HEAD_BYTES:-_TAIL_BYTES] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecordError("a record does not match its length or checksums")
    return payloads


def iter_payload_batches(
    stream: BinaryIO, size: int, batch_bytes: int = 2 << 20
) -> Iterator[list[bytes]]:
    """Yield batches of validated payloads from a stream of ``size`` bytes."""
    while size:
        frames = []
        target_remaining = max(size - batch_bytes, 0)
        while size > target_remaining:
            header = stream.read(_HEAD_BYTES)
            body_size = int.from_bytes(header[:8], "little") + _TAIL_BYTES
            size -= _HEAD_BYTES + body_size
            if size < 0:
                raise CorruptRecordError("a record runs past the end of its file")
            frames.append(header + stream.read(body_size))
        yield decode_frames(frames)


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute each message's CRC-32C, then mask it by rotating 15 bits and adding a constant."""
    crc = crc32c(messages)
    return (crc >> 15 | crc << 17) + np.uint32(_MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute CRC-32C for a batch of messages; the standard library only provides IEEE CRC-32.

    Because a CRC is linear, messages can be split into equal-length lanes and checksummed in one
    vectorized pass. Each lane's state is then advanced by one zero byte for every byte that follows
    it in its message.
    """
    lengths = np.array([len(message) for message in messages], np.int64)
    n_lanes = (lengths >> _LANE_BITS) + 1
    widths = (n_lanes << _LANE_BITS).tolist()
    padded = b"".join(
        message.rjust(width, b"\0") for message, width in zip(messages, widths)
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, 1 << _LANE_BITS - 2)

    zero_tables = _zero_byte_tables(max(widths, default=4).bit_length())
    states = np.zeros(len(lanes), np.uint32)
    for word in lanes.T.copy():
        states = _apply_crc_table(zero_tables[2], states ^ word)
    trailing_bytes = (
        np.repeat(n_lanes, n_lanes) - concat_ranges(1, n_lanes)
    ) << _LANE_BITS
    states = np.bitwise_xor.reduceat(
        _advance_crc(states, trailing_bytes, zero_tables),
        counts_to_bounds(n_lanes)[:-1],
    )
    return ~(
        states
        ^ _advance_crc(
            np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths, zero_tables
        )
    )


def _zero_byte_tables(n_tables: int) -> list[np.ndarray]:
    """Build lookup tables, where table k advances each byte of a CRC state by 2^k zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(_POLYNOMIAL)
    tables = [table]
    while len(tables) < n_tables:
        tables.append(_apply_crc_table(tables[-1], tables[-1]))
    return tables


def _apply_crc_table(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    low = table[0].take(states & 255) ^ table[1].take(states >> 8 & 255)
    return low ^ table[2].take(states >> 16 & 255) ^ table[3].take(states >> 24)


def _advance_crc(
    states: np.ndarray, n_bytes: np.ndarray, zero_tables: list[np.ndarray]
) -> np.ndarray:
    for power, table in enumerate(zero_tables):
        indices = np.flatnonzero(n_bytes >> power & 1)
        states[indices] = _apply_crc_table(table, states[indices])
    return states
