"""Compute the word shingle sets of texts as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loanloom.llm.arrays import (
    byte_class,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_HASH_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, deduplicated shingle hashes, and the per-text offsets into it.

    Words are split on ASCII whitespace, and A-Z are lowercased. A shingle is ``width`` consecutive words, or all
    the words of a shorter text. A text with no words has no shingles.
    """
    words = split_words(pc.ascii_lower(texts), _WORD_BYTES)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad short texts to one full shingle.
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    sequence = np.zeros(padded_offsets[-1] + width, np.uint64)
    sequence[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_FACTOR + sequence[
            i : i + len(hashes)
        ]

    n_shingles = np.where(n_words > 0, np.diff(padded_offsets) - width + 1, 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], n_shingles)].view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = np.append(np.diff(hashes, prepend=0) != 0, True)
    is_first_occurrence[offsets] = True
    return (
        hashes[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
