"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into bit chunks, least significant first. Level 0 stores the first chunk of every value, level 1
the second chunk of those that need one, and so on. Each level has a continuation bitmap marking the values with more
chunks. The number of set bits before a value, its *rank*, is its index in the next level. A rank directory stores the
rank at every 512th bit.

A sequence is stored in little-endian 64-bit words::

    number of levels, then (chunk width, number of chunks) for each level
    for each level: its packed chunks, and for all levels but the last, the bitmap and the rank directory
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ReadAt = Callable[[int, int], bytes]

_WORD = np.dtype("<u8")
_BITS_PER_DIRECTORY_ENTRY = 512
# Chunks of these widths either fit within one byte or are byte-aligned.
_CHUNK_BITS = (1, 2, 4, 8, 16, 32)


def choose_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming over bit offsets."""
    length_counts = np.bincount(np.frexp(values)[1], minlength=2)
    max_bits = len(length_counts) - 1
    n_longer_than = [
        len(values),
        *(
            int(length_counts[bit_offset + 1 :].sum())
            for bit_offset in range(1, max_bits)
        ),
    ]
    continuation_cost = 1 + 64 / _BITS_PER_DIRECTORY_ENTRY
    best: dict[int, tuple[float, list[int]]] = {}
    for bit_offset in reversed(range(max_bits)):
        candidates = []
        for width in _CHUNK_BITS:
            remaining_cost, remaining_widths = best.get(bit_offset + width, (0, []))
            cost = n_longer_than[bit_offset] * (
                width + continuation_cost * bool(remaining_widths)
            )
            candidates.append((cost + remaining_cost, [width, *remaining_widths]))
        best[bit_offset] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned 32-bit integers. If given, ``widths`` must sum to at least the largest value's bit length."""
    widths = widths or choose_widths(values)
    if not set(widths) <= set(_CHUNK_BITS):
        raise ValueError(f"chunk widths must be among {_CHUNK_BITS}")
    if int(values.min(initial=0)) < 0 or int(values.max(initial=0)) >> min(
        32, sum(widths)
    ):
        raise ValueError("a number is negative or too large for the chunk widths")
    header = [len(widths)]
    sections = []
    remaining = values.astype(np.uint32, copy=False)
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        sections.append(_pack_chunks(remaining & np.uint32(2**width - 1), width))
        if level < len(widths):
            remaining = remaining >> width
            nonzero = remaining > 0
            bitmap = _pad_to_multiple(
                np.packbits(nonzero, bitorder="little").tobytes(),
                _BITS_PER_DIRECTORY_ENTRY // 8,
            )
            popcounts = np.bitwise_count(np.frombuffer(bitmap, _WORD)).reshape(
                -1, _BITS_PER_DIRECTORY_ENTRY // 64
            )
            sections += [
                bitmap,
                bytes(8),
                np.cumsum(popcounts.sum(axis=1), dtype=_WORD).tobytes(),
            ]
            remaining = np.compress(nonzero, remaining)
    return b"".join([np.array(header, _WORD).tobytes(), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodedSequence:
    """Random-access reader for an encoded sequence. Fetches only the required bytes via ``read_at(size, position)``."""

    def __init__(self, read_at: ReadAt, position: int = 0):
        self._read_at = read_at
        (n_levels,) = self._words(position, 1)
        header = self._words(position + 8, 2 * n_levels)
        position += 8 + 16 * n_levels
        self._levels = []
        for width, count in zip(header[::2], header[1::2], strict=True):
            n_entries = -(-count // _BITS_PER_DIRECTORY_ENTRY)
            bitmap_offset = position + 8 * -(-width * count // 64)
            directory_offset = (
                bitmap_offset + n_entries * _BITS_PER_DIRECTORY_ENTRY // 8
            )
            self._levels.append(
                _Level(width, count, position, bitmap_offset, directory_offset)
            )
            position = directory_offset + 8 * (n_entries + 1)
        self.end = self._levels[-1].bitmap_at

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, index + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, using one rank lookup per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is outside a sequence of {len(self)}")
        return self._read(0, start, stop - start)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level.chunks_at, level.width, start, count).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._chunks(level.bitmap_at, 1, start, count).view(bool)
            )
            if len(continued):
                values[continued] |= (
                    self._read(depth + 1, self._rank(level, start), len(continued))
                    << level.width
                )
        return values

    def _rank(self, level: _Level, index: int) -> int:
        entry, bit_offset = divmod(index, _BITS_PER_DIRECTORY_ENTRY)
        (base_rank,) = self._words(level.directory_at + 8 * entry, 1)
        return base_rank + int(
            self._chunks(level.bitmap_at, 1, index - bit_offset, bit_offset).sum()
        )

    def _chunks(self, position: int, width: int, start: int, count: int) -> np.ndarray:
        byte_offset, bit_offset = divmod(start * width, 8)
        packed = np.frombuffer(
            self._read_at(
                -(-(bit_offset + count * width) // 8), position + byte_offset
            ),
            np.uint8,
        )
        if width >= 8:
            return packed.view(f"<u{width // 8}")
        chunks = np.empty((len(packed), 8 // width), np.uint8)
        for slot in range(8 // width):
            chunks[:, slot] = packed >> (slot * width) & (2**width - 1)
        return chunks.ravel()[bit_offset // width :][:count]

    def _words(self, position: int, count: int) -> list[int]:
        return np.frombuffer(self._read_at(8 * count, position), _WORD).tolist()


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    if width >= 8:
        return _pad_to_multiple(chunks.astype(f"<u{width // 8}").tobytes(), 8)
    slots = np.frombuffer(
        _pad_to_multiple(chunks.astype(np.uint8).tobytes(), 8), np.uint8
    ).reshape(-1, 8 // width)
    return _pad_to_multiple(
        sum(slots[:, slot] << (slot * width) for slot in range(8 // width)).tobytes(), 8
    )


def _pad_to_multiple(data: bytes, multiple: int) -> bytes:
    return data + bytes(-len(data) % multiple)
