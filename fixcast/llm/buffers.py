"""Flat NumPy text buffers that let tasks process millions of words without creating a Python object per word.

A *ragged* array is a flat array plus offsets: row i holds the elements from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fixcast.llm.columns import WHITE_SPACE

CHUNK_BYTES = 2 * 2**20
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE.encode() for byte in range(256))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = _get_data_and_offsets(texts)[1]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_lowercase_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts with A-Z lowercased, and the offsets of each text."""
    data, offsets = _get_data_and_offsets(texts)
    return bytes(data).lower(), offsets


class Words(NamedTuple):
    """The lowercased words of a batch of texts. ``starts`` and ``ends`` are byte offsets into ``data``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE) -> Words:
        """Tokenize ``texts`` into maximal runs of bytes that ``word_byte_table`` maps to 1."""
        data, byte_offsets = to_lowercase_bytes(texts)
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            np.frombuffer(data, np.uint8),
            in_word,
            starts,
            ends,
            word_offsets,
            byte_offsets,
        )

    def array(self) -> pa.Array:
        return binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map flat positions in a ragged array to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has ``lengths[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying the data."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _get_data_and_offsets(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]
