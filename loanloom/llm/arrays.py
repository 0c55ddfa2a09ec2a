"""Vectorized NumPy and Arrow helpers for Spark tasks. Each batch of texts is processed as one buffer with offsets."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target chunk size within a task. Bounds intermediate array sizes regardless of Spark's batch size.
_SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    indices = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(major, minor)`` index pairs in sorted order, with their counts."""
    keys, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and zero-based offsets of an array of non-null strings."""
    if strings.type != pa.large_binary():
        strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, binary: bool = False
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary() if binary else pa.large_string(), len(offsets) - 1, buffers
    )


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the strings at the given byte ranges, which may overlap."""
    return from_buffers(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


class RaggedArray:
    """Variable-length numeric lists that support batched gathers at memory-copy speed."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self._type = values.dtype
        self._packed = from_buffers(
            values.view(np.uint8), offsets * values.itemsize, binary=True
        )

    def joined(self, indices: np.ndarray | pa.Array) -> np.ndarray:
        """Concatenate the lists at the given indices."""
        return to_buffers(self._packed.take(indices))[0].view(self._type)


def utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the final end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group values into ``count`` lists. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)), values
    )


def lookup_indices(strings: pa.Array, table: pa.Array) -> np.ndarray:
    """Return the index of each string in ``table``, or -1 if not found."""
    return pc.index_in(strings, table.cast(strings.type)).fill_null(-1).to_numpy()


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that divide texts or token id lists into chunks of a few megabytes, never splitting a value."""
    offsets = (
        values.offsets.to_numpy().astype(np.int64) * 4
        if pa.types.is_list(values.type)
        else to_buffers(values)[1]
    )
    start = 0
    while start < len(values):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES)), len(values)
        )
        yield slice(start, end)
        start = end


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``vocabulary[c]`` for ``c`` in ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ``word_bytes``, which must include either all non-ASCII bytes or none."""
    data, offsets = to_buffers(texts)
    in_word = word_bytes[data]
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    words = from_buffers(
        data[in_word], np.flatnonzero(np.append(is_start[in_word], True))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


_LETTERS = byte_class(rb"[a-z\x80-\xFF]")
_LETTERS_AND_DIGITS = byte_class(rb"[a-z0-9\x80-\xFF]")


def split_unicode_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, combining marks and, optionally, digits."""
    separator_pattern = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return split_words(normalized, _LETTERS_AND_DIGITS if digits else _LETTERS)
