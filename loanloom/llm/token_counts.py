"""Compute the exact token count of every prefix of a text using dynamic programming.

Removing the last token from a BPE encoding leaves the encoding of the preceding bytes. The count at a position is
therefore one more than the count at the start of its last token, so a single pass that finds the last token at
each position counts all prefixes. Stored counts can answer truncation and token budget queries with built-in
functions, without re-encoding. No shuffle is required.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from loanloom.llm.arrays import (
    utf8_char_offsets,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    substrings,
    to_buffers,
)
from loanloom.llm.corpus import map_texts, select_texts
from loanloom.llm.vocabulary import PreTokenizedTexts, Vocabulary

# The vectorized path advances all pieces one byte per iteration, so longer pieces are counted individually.
_LONG_PIECE = 64

# Whitespace lookup table, ending one past the last whitespace code point. It excludes the four separator
# characters that only Python treats as whitespace.
_IS_SPACE = np.array(
    [chr(code).isspace() and not 0x1C <= code <= 0x1F for code in range(0x3002)]
)


def count_prefix_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep_text: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``prefix_tokens`` and, if ``keep_text`` is set, ``text``.

    Element ``i`` (one-based) of ``prefix_tokens`` is the number of tokens the ``tokenizers`` library produces for
    the first ``i`` characters alone. Null and empty texts yield an empty array. Every row is counted independently
    and in full, regardless of its ID or length. The vocabulary must preserve the text unchanged.
    """
    counter = PrefixCounter(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        return [
            batch["doc_id"],
            np.diff(to_buffers(texts)[1]),
            counter.count(texts),
            *[texts] * keep_text,
        ]

    schema = (
        "doc_id long, n_bytes long, prefix_tokens array<int>"
        + ", text string" * keep_text
    )
    return map_texts(select_texts(docs), count_batch, schema)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of a row's first ``n_chars`` characters, or of the whole text if it is shorter."""
    last_index = least(lit(n_chars), size("prefix_tokens")) - 1
    return zeroifnull(get("prefix_tokens", last_index.cast("int"))).cast("long")


def total_tokens() -> Column:
    return tokens_in_prefix(size("prefix_tokens"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of a row's longest prefix with at most ``budget`` tokens, based on ``prefix_tokens``.

    Prefix counts are not monotonic, since a partial word often needs more tokens than the whole word. The result
    is therefore the last position within the budget, even if an earlier position exceeds it.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda n_tokens, i: when(n_tokens <= budget, i + 1)
    )
    return when(total_tokens() <= budget, size("prefix_tokens")).otherwise(
        zeroifnull(array_max(valid_lengths))
    )


def truncate(docs: DataFrame, vocabulary: Vocabulary, budget: int) -> DataFrame:
    """Truncate each text to its longest prefix within ``budget`` tokens; return ``doc_id``, ``text``, ``n_tokens``."""
    prefix_counts = count_prefix_tokens(docs, vocabulary, keep_text=True).withColumn(
        "kept", max_prefix_length(budget)
    )
    n_tokens = tokens_in_prefix(col("kept")).alias("n_tokens")
    return prefix_counts.select("doc_id", left("text", "kept").alias("text"), n_tokens)


class PrefixCounter:
    """Counts prefix tokens for one vocabulary using dynamic programming.

    The last token at a position starts as a single byte and grows by merging leftwards. Until its next merge, the
    preceding bytes merge as they would in isolation. Its left neighbours, from latest to earliest, are therefore
    the known last token of those bytes, that token's right half, the right half of that, and so on. It merges with
    the earliest neighbour whose merge with it ranks before the merge that consumes that neighbour.
    """

    def __init__(self, vocabulary: Vocabulary):
        if (
            not vocabulary.keeps_spaces
            or (vocabulary.byte_ids != vocabulary.final_byte_ids).any()
        ):
            raise ValueError(
                "prefixes can be counted only with a vocabulary that keeps the text as it is"
            )
        self._vocabulary = vocabulary
        self._lengths = np.array(list(map(len, vocabulary.tokens.to_pylist())))
        self._right_half, self._made_at = np.full((2, len(self._lengths)), -1)
        self._right_half[vocabulary.merged] = vocabulary.rights
        self._made_at[vocabulary.merged] = ranks = np.arange(vocabulary.no_merge)
        max_child_ranks = np.maximum(
            self._made_at[vocabulary.lefts], self._made_at[vocabulary.rights]
        )
        if (self._made_at[vocabulary.merged] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, which comes after those of its halves"
            )

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the token count of the prefix ending at each character."""
        data, offsets = to_buffers(texts)
        pieces = self._vocabulary.split(texts)
        piece_counts, piece_offsets = self._count_pieces(pieces)
        piece_lengths = np.diff(piece_offsets)[pieces.sequence]
        piece_starts = lengths_to_offsets(piece_lengths)
        tokens_before = lengths_to_offsets(
            piece_counts[piece_offsets[1:] - 1][pieces.sequence]
        )
        tokens_before = (
            tokens_before[:-1]
            - np.repeat(tokens_before[pieces.offsets[:-1]], np.diff(pieces.offsets))
        ).astype(np.int32)
        counts = (
            np.repeat(tokens_before, piece_lengths)
            + piece_counts[concat_ranges(piece_offsets[pieces.sequence], piece_lengths)]
        )

        # Truncating at some positions changes how the last two pieces are pre-tokenized, so recount those two.
        char_offsets = utf8_char_offsets(data)
        prefix_ends = char_offsets[self._unsettling_cuts(data.tobytes().decode())]
        first_piece = pieces.offsets[np.searchsorted(offsets, prefix_ends) - 1]
        recount_from = np.maximum(
            np.searchsorted(piece_starts, prefix_ends) - 2, first_piece
        )
        counts[prefix_ends - 1] = tokens_before[recount_from] + self._totals(
            substrings(data, piece_starts[recount_from], prefix_ends)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(char_offsets, offsets), counts[char_offsets[1:] - 1]
        )

    def _unsettling_cuts(self, text: str) -> np.ndarray:
        """Return the lengths of the prefixes that may pre-tokenize differently from the full text.

        These end with a run of whitespace, inside a contraction, or inside a special token.
        """
        codes = code_points(text)
        is_space = np.append(_IS_SPACE.take(codes, mode="clip"), False)
        after_apostrophe = np.flatnonzero(codes[:-1] == ord("'")) + 1
        prefix_ends = [
            np.flatnonzero(is_space[:-2] & is_space[1:-1] & ~is_space[2:]) + 2,
            after_apostrophe[np.isin(codes[after_apostrophe], code_points("rvl"))] + 1,
        ]
        for special in self._vocabulary.specials:
            starts = np.fromiter(
                (match.start() for match in re.finditer(re.escape(special), text)),
                np.int64,
            )
            prefix_ends.append(np.add.outer(starts, np.arange(1, len(special))).ravel())
        return np.concatenate(prefix_ends)

    def _totals(self, texts: pa.Array) -> np.ndarray:
        pieces = self._vocabulary.split(texts)
        piece_counts, piece_offsets = self._count_pieces(pieces)
        return np.diff(
            lengths_to_offsets(piece_counts[piece_offsets[1:] - 1][pieces.sequence])[
                pieces.offsets
            ]
        )

    def _count_pieces(self, pieces: PreTokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count up to and including each byte of each distinct piece, and the piece offsets."""
        data, offsets = to_buffers(pieces.distinct)
        last_tokens = self._vocabulary.byte_ids[data]
        counts = np.ones(len(data), np.int32)
        is_long = np.diff(offsets) > _LONG_PIECE
        self._count_together(
            last_tokens, counts, offsets[:-1][~is_long], offsets[1:][~is_long]
        )
        ranks = self._vocabulary.rank_table() if is_long.any() else {}
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            counts[start:end] = self._count_alone(
                ranks, last_tokens[start:end].tolist()
            )
        counts[offsets[1:][pieces.special_ids >= 0] - 1] = 1
        return counts, offsets

    def _count_together(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        vocabulary = self._vocabulary
        for offset in range(1, (ends - starts).max(initial=0)):
            starts, ends = starts[starts + offset < ends], ends[starts + offset < ends]
            active = positions = starts + offset
            while len(active):
                rank = self._next_merges(
                    last_tokens[active - self._lengths[last_tokens[active]]],
                    last_tokens[active],
                )
                active = active[rank < vocabulary.no_merge]
                last_tokens[active] = vocabulary.merged[
                    rank[rank < vocabulary.no_merge]
                ]
                active = active[self._lengths[last_tokens[active]] <= offset]
            token_lengths = self._lengths[last_tokens[positions]]
            counts[positions] = 1 + np.where(
                token_lengths <= offset, counts[positions - token_lengths], 0
            )

    def _next_merges(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        best_ranks = np.full(len(tokens), self._vocabulary.no_merge)
        active = np.arange(len(tokens))
        rank_limits = best_ranks.copy()
        while len(active):
            ranks = self._vocabulary.ranks(left_tokens, tokens[active])
            best_ranks[active[ranks < rank_limits]] = ranks[ranks < rank_limits]
            is_merged = self._made_at[left_tokens] >= 0
            active = active[is_merged]
            left_tokens = left_tokens[is_merged]
            left_tokens, rank_limits = (
                self._right_half[left_tokens],
                self._made_at[left_tokens],
            )
        return best_ranks

    def _count_alone(
        self, ranks: dict[tuple[int, int], int], last_tokens: list[int]
    ) -> list[int]:
        no_merge, counts = self._vocabulary.no_merge, [0]
        lengths, right_half, token_ranks = map(
            memoryview, (self._lengths, self._right_half, self._made_at)
        )
        for position, token in enumerate(last_tokens):
            while lengths[token] <= position:
                left_token = last_tokens[position - lengths[token]]
                rank_limit = no_merge
                best_rank = no_merge
                while left_token >= 0:
                    if (rank := ranks.get((left_token, token), no_merge)) < rank_limit:
                        best_rank = rank
                    left_token, rank_limit = (
                        right_half[left_token],
                        token_ranks[left_token],
                    )
                if best_rank == no_merge:
                    break
                last_tokens[position] = token = int(self._vocabulary.merged[best_rank])
            counts.append(1 + counts[position + 1 - lengths[token]])
        return counts[1:]
