"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

A merge cannot span a byte pair that appears in no vocabulary token. Pre-tokenized pieces are split at all such
pairs, the fragments are encoded independently, and their tokens are concatenated. Fragments are short, so their
merges are vectorized across the whole batch. No shuffle is required.
"""

from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from loanloom.llm.arrays import (
    from_buffers,
    lengths_to_offsets,
    concat_ranges,
    iter_chunk_slices,
    to_buffers,
)
from loanloom.llm.corpus import map_batches, map_texts, select_texts
from loanloom.llm.vocabulary import Vocabulary, to_bytes

# Vectorized merging takes up to one iteration per byte of the longest fragment, so longer ones are merged separately.
_LONG_FRAGMENT = 64


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, matching the ``tokenizers`` library with no special tokens added.

    Special token strings in a text are encoded as those tokens. Null or empty text produces no tokens. Each row is
    encoded independently and without truncation, regardless of its id or length.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], encode_texts(vocabulary, batch["text"])]

    return map_texts(
        select_texts(docs_df), encode_batch, "doc_id long, token_ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    As in ``tokenizers``, tokens are joined with spaces if the tokenizer file has no decoder, and invalid UTF-8
    becomes replacement characters. Null and unknown ids are skipped, and a null list is treated as empty.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["token_ids"]):
                yield [
                    batch["doc_id"][chunk],
                    decode_ids(vocabulary, batch["token_ids"][chunk]),
                ]

    tokens_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("token_ids", array()).alias("token_ids")
    )
    return map_batches(tokens_df, decode_batches, "doc_id long, text string")


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and the ``decoded`` text.

    ``packed_ids`` stores the ids as little-endian uint32 values, ready for a training data loader to memory-map.
    """
    schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
    return map_texts(
        select_texts(docs_df), partial(_round_trip_batch, vocabulary), schema
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    pieces = vocabulary.split(texts)
    data, offsets = to_buffers(pieces.distinct)
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.final_byte_ids[data[offsets[1:] - 1]]

    # Store each token id at the position of its first byte, and -1 at its remaining positions.
    boundaries = find_merge_boundaries(vocabulary, data, offsets)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    is_long = lengths > _LONG_FRAGMENT
    tokens = _merge_vectorized(vocabulary, symbols, starts[~is_long], lengths[~is_long])
    ranks = vocabulary.rank_table() if is_long.any() else {}
    for start, end in zip(starts[is_long], boundaries[1:][is_long]):
        tokens[start:end] = _merge_with_heap(
            ranks, vocabulary.merged, symbols[start:end].tolist()
        )
    for piece_index in np.flatnonzero(pieces.special_ids >= 0):
        tokens[offsets[piece_index] : offsets[piece_index + 1]] = -1
        tokens[offsets[piece_index]] = pieces.special_ids[piece_index]

    token_offsets = lengths_to_offsets(tokens >= 0)[offsets]
    token_counts = np.diff(token_offsets)[pieces.sequence]
    ids = tokens[tokens >= 0].astype(np.int32)[
        concat_ranges(token_offsets[pieces.sequence], token_counts)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts)[pieces.offsets], ids
    )


def decode_ids(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(vocabulary.tokens))
    offsets = lengths_to_offsets(in_vocab)[
        lengths_to_offsets(token_ids.value_lengths().to_numpy())
    ]
    if not vocabulary.decodes_bytes:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocabulary.tokens.take(ids[in_vocab])),
            " ",
        )
    data, byte_offsets = to_buffers(
        to_bytes(vocabulary.tokens.to_pylist()).take(ids[in_vocab])
    )
    texts = from_buffers(data, byte_offsets[offsets], binary=True).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def find_merge_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, piece_offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets no token can span: piece boundaries and positions inside byte pairs found in no token."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.inside_a_token[data[:-1], data[1:]]
    is_boundary[piece_offsets] = True
    return np.flatnonzero(is_boundary)


def _round_trip_batch(vocabulary: Vocabulary, batch: pa.RecordBatch) -> list:
    ids = encode_texts(vocabulary, batch["text"])
    offsets = ids.offsets.to_numpy().astype(np.int64)
    packed_ids = from_buffers(
        ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets, binary=True
    )
    return [batch["doc_id"], np.diff(offsets), packed_ids, decode_ids(vocabulary, ids)]


def _merge_vectorized(
    vocabulary: Vocabulary, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply each fragment's leftmost lowest-rank merge per iteration, emitting fragments with no merges left."""
    tokens = np.full(len(symbols), -1)
    positions = concat_ranges(starts, lengths)
    symbols = symbols[positions]
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = vocabulary.no_merge
        merge_indices = (
            np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1])
            & 0xFFFFFFFF
        )
        has_merge = ranks[merge_indices] < vocabulary.no_merge
        is_active = np.repeat(has_merge, lengths)
        tokens[positions[~is_active]] = symbols[~is_active]
        merge_indices = merge_indices[has_merge]
        symbols[merge_indices] = vocabulary.merged[ranks[merge_indices]]
        is_active[merge_indices + 1] = False
        symbols = symbols[is_active]
        positions = positions[is_active]
        lengths = lengths[has_merge] - 1
    return tokens


def _merge_with_heap(
    ranks: dict[tuple[int, int], int], merged: np.ndarray, symbols: list[int]
) -> list[int]:
    """Apply BPE merges to one fragment using a min-heap over a doubly linked list with a trailing sentinel."""
    symbols = [*symbols, -1]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        if ranks.get((symbols[pos], symbols[next_pos[pos]])) != rank:
            continue
        symbols[pos], symbols[next_pos[pos]] = int(merged[rank]), -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (pair := (symbols[left], symbols[right])) in ranks:
                heappush(heap, (ranks[pair], left))
    return symbols[:-1]
