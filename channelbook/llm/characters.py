"""Character classification (letter, number, whitespace) and pre-tokenization of UTF-8 bytes."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from channelbook.llm.ragged import binary_array, concat_ranges, run_starts, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)

# The standard split pattern for byte-level BPE, and the contraction suffixes that it keeps with their apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def regex_members(character_class: str, text: str) -> str:
    """Return the characters of the text that match a character class, such as ``\\p{L}``."""
    return "".join(regex.findall(f"{character_class}+", text))


def code_point_table(
    classes: dict[int, str], members: Callable[[str, str], str] = regex_members
) -> np.ndarray:
    """Build a lookup table from code point to character class id, with 0 for unmatched code points."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    for class_id, character_class in classes.items():
        table[
            np.frombuffer(
                members(character_class, all_chars).encode("utf-32-le"), "<u4"
            )
        ] = class_id
    return table


@cache
def class_table(members: Callable[[str, str], str] = regex_members) -> np.ndarray:
    """Build the split pattern's class table. ``members`` is pluggable because Unicode versions differ by library."""
    return code_point_table(
        {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\p{White_Space}"}, members
    )


def byte_classes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up the class of the character that each byte belongs to. Orphaned continuation bytes get 0."""
    classes = np.frombuffer(
        bytearray(data).translate(table[:128].tobytes() + bytes(128)), np.uint8
    )
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    code_points = data[lead_indices] & (0x7F >> widths)
    for i in range(1, 4):
        code_points = np.where(
            widths > i,
            code_points << 6 | data.take(lead_indices + i, mode="clip") & 0x3F,
            code_points,
        )
    classes.put(
        concat_ranges(lead_indices, widths),
        np.repeat(table.take(code_points, mode="clip"), widths),
        mode="clip",
    )
    return classes


def pretokenize(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of `SPLIT_PATTERN` in all texts, as bytes, and the offsets of each text's matches."""
    data, offsets = text_bytes(texts)
    classes = byte_classes(data, table)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = np.append(run_starts(classes), True) | is_text_start

    # Split off the last whitespace character before other text. A plain space becomes the next pre-token's prefix.
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
