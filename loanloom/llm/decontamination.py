"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search.

The alphabet is the benchmark vocabulary, and the patterns are its word n-grams. The benchmark is sent to the tasks
in blocks of bounded size, so the corpus is scanned once per block and never shuffled.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from loanloom.llm.arrays import (
    TokenizedTexts,
    byte_class,
    count_pairs,
    offsets_to_parent_indices,
    lookup_indices,
    concat_ranges,
    split_words,
    to_list_array,
)
from loanloom.llm.corpus import make_text_udf, select_texts, sanitize_text
from loanloom.operators.joins import lookup_join
from loanloom.operators.sizes import repartition_small_input
from loanloom.sources.scratch import materialize

# After ASCII lowercasing, a word is a run of digits, letters a-z and non-ASCII characters.
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")

_BLOCK_WORDS = 3
# The search is vectorized over many cursors, each scanning a segment of this many words.
_SCAN_SEGMENT_LENGTH = 512
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of an integer array."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._table_bits = min(max(patterns.size.bit_length() + 3, 12), 24)
        flat_patterns = patterns.ravel()
        pattern_ends = np.arange(1, len(patterns) + 1) * self.length - 1

        # Shift table: for each block hash, the minimum distance from the end of the block to the end of a match.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            2**self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for distance in reversed(range(max_shift)):
            self._shifts[self._hash(flat_patterns, pattern_ends - distance)] = distance

        keys = self._bucket_keys(flat_patterns, pattern_ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        ends = self.possible_ends(text)
        keys = self._bucket_keys(text, ends)
        bucket_positions = np.searchsorted(self._keys, keys, "left")
        bucket_ends = np.searchsorted(self._keys, keys, "right")
        starts = ends - self.length + 1
        matched_patterns = np.full(len(ends), -1)
        while len(
            pending := np.flatnonzero(
                (bucket_positions < bucket_ends) & (matched_patterns < 0)
            )
        ):
            pattern_indices = self._by_key[bucket_positions[pending]]
            is_match = np.ones(len(pending), bool)
            for offset in range(self.length):
                is_match &= (
                    text[starts[pending] + offset]
                    == self.patterns[pattern_indices, offset]
                )
            matched_patterns[pending[is_match]] = pattern_indices[is_match]
            bucket_positions += 1
        return starts[matched_patterns >= 0], matched_patterns[matched_patterns >= 0]

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match end positions: the visited positions whose shift is zero."""
        cursors = np.arange(self.length - 1, len(text), _SCAN_SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SCAN_SEGMENT_LENGTH, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, segment_ends = (
                cursors[cursors < segment_ends],
                segment_ends[cursors < segment_ends],
            )
        return np.concatenate(candidate_ends)

    def _hash(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + text[ends - offset].astype(np.uint64)) * _HASH_FACTOR
        return (hashes >> np.uint64(64 - self._table_bits)).astype(np.int64)

    def _bucket_keys(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine each window's suffix hash, which selects a bucket, with its prefix hash, which filters within it."""
        return self._hash(text, ends) << 32 | self._hash(
            text, ends - self.length + self._block
        )


class _BenchmarkMatcher:
    """Matches benchmark n-grams with one searcher per length, so short items don't reduce the shifts of longer ones."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(items["text"].combine_chunks())
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._vocabulary = words.vocabulary
        self._item_ids = encoded_ids.dictionary
        self._searchers = []
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        item_lengths = np.diff(words.offsets)
        for length in np.unique(np.minimum(item_lengths[item_lengths > 0], window)):
            n_windows = np.where(
                np.minimum(item_lengths, window) == length, item_lengths - length + 1, 0
            )
            starts = concat_ranges(words.offsets[:-1], n_windows)
            windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
                starts
            ]
            patterns, pattern_indices = np.unique(windows, axis=0, return_inverse=True)
            item_indices = np.repeat(item_codes, n_windows)
            pattern_indices, item_indices, _ = count_pairs(
                pattern_indices[item_indices >= 0], item_indices[item_indices >= 0]
            )
            self._searchers.append(
                (
                    WuManber(patterns),
                    np.searchsorted(pattern_indices, np.arange(len(patterns) + 1)),
                    item_indices,
                )
            )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        word_codes = lookup_indices(words.vocabulary, self._vocabulary)[words.codes]
        parent_indices = offsets_to_parent_indices(words.offsets)
        hit_mask = np.zeros(len(word_codes), bool)
        doc_chunks = [parent_indices[:0]]
        item_chunks = [parent_indices[:0]]
        for searcher, item_offsets, pattern_items in self._searchers:
            starts, matched_patterns = searcher.find(word_codes)
            within_doc = (
                parent_indices[starts] == parent_indices[starts + searcher.length - 1]
            )
            starts = starts[within_doc]
            matched_patterns = matched_patterns[within_doc]
            for offset in range(searcher.length):
                hit_mask[starts + offset] = True
            doc_indices, pattern_indices, _ = count_pairs(
                parent_indices[starts], matched_patterns
            )
            n_items = np.diff(item_offsets)[pattern_indices]
            doc_chunks.append(np.repeat(doc_indices, n_items))
            item_chunks.append(
                pattern_items[concat_ranges(item_offsets[pattern_indices], n_items)]
            )

        doc_indices, item_indices, _ = count_pairs(
            np.concatenate(doc_chunks), np.concatenate(item_chunks)
        )
        hits = np.flatnonzero(hit_mask)
        columns = {
            "n_words": np.diff(words.offsets),
            "hit_words": to_list_array(
                hits - words.offsets[parent_indices[hits]],
                parent_indices[hits],
                len(texts),
            ),
            "item_ids": to_list_array(
                self._item_ids.take(item_indices), doc_indices, len(texts)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2**22
) -> DataFrame:
    """Find benchmark matches and return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or the whole item
    if it is shorter. ``hit_words`` holds the sorted, zero-based positions of the words covered by a matching window,
    and ``item_ids`` the sorted, distinct ids of the matching items. Items with a null id contribute only to
    ``hit_words``. Null and empty texts have no words, in both documents and items. Rows are processed independently,
    regardless of their ids. The full benchmark is always searched, in blocks of about ``block_bytes``.
    """
    return _with_hits(select_texts(docs), benchmark, window, block_bytes).select(
        "doc_id", "hits.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2**22
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    texts = repartition_small_input(
        docs.select(sanitize_text().alias("text"), struct("*").alias("row"))
    )
    return (
        _with_hits(texts, benchmark, window, block_bytes)
        .filter("size(hits.hit_words) = 0")
        .select("row.*")
    )


def _with_hits(
    texts: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    n_blocks = ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    return_type = f"n_words long, hit_words array<int>, item_ids array<{dict(items.dtypes)['item_id']}>"

    def make_scan_udf(block: int) -> Callable[[Column], Column]:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        return make_text_udf(
            _BenchmarkMatcher(block_items.toArrow(), window).scan, return_type
        )

    scanned = texts.withColumn("hits", make_scan_udf(0)("text"))
    hit_arrays = {name: col("hits")[name] for name in ("hit_words", "item_ids")}
    if n_blocks > 1:
        # For the remaining blocks, materialize only the few matching rows, keyed by text digest.
        digest = sha2("text", 256).alias("digest")
        scans = (
            texts.select(digest, make_scan_udf(block)("text").alias("hits"))
            for block in range(1, n_blocks)
        )
        extra_hits = reduce(
            DataFrame.union,
            (materialize(scan.filter("size(hits.hit_words) > 0")) for scan in scans),
        )
        extra_hits = extra_hits.groupBy("digest").agg(
            *(
                flatten(collect_set(column)).alias(name)
                for name, column in hit_arrays.items()
            )
        )
        scanned = lookup_join(
            scanned.select("*", digest),
            materialize(extra_hits),
            ["digest"],
            source=texts.select(digest),
        )
        hit_arrays = {
            name: array_union(column, coalesce(name, array()))
            for name, column in hit_arrays.items()
        }
    return scanned.withColumn(
        "hits",
        struct(
            "hits.n_words",
            *(sort_array(column).alias(name) for name, column in hit_arrays.items()),
        ),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)
