"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file and pre-tokenize texts into pieces.

A piece is a pre-token, roughly a word, to which BPE merges are applied. The library is used only for the file's
normaliser and pre-tokenizer, since the result depends on their Unicode tables. Merging is done in this package.
"""

import json
import os
import re
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanloom.llm.arrays import (
    byte_class,
    code_points,
    from_buffers,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    to_buffers,
)

# Byte-level BPE maps each byte to a visible character: itself if visible, else the next code point from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_CHAR_TO_BYTE = np.zeros(256 + len(_NON_PRINTABLE_BYTES), np.uint8)
_CHAR_TO_BYTE[code_points("".join(_BYTE_TO_CHAR))] = np.arange(256)

# The two supported pre-tokenization pipelines: keep each word's leading space, or lowercase and drop spaces.
_SPACE_KEEPING_STEPS = ["ByteLevel with pattern"]
_SPACE_DROPPING_STEPS = [
    "NFC",
    r"Replace \s+",
    "Lowercase",
    r"Split 's|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    "ByteLevel",
]

# In both pipelines, a space followed by lowercase Latin letters is a single piece that needs no normalisation.
_PLAIN_WORD = "^ [a-zß-öø-ÿ]+$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class PreTokenizedTexts(NamedTuple):
    """The dictionary-encoded pieces of a batch of texts.

    Text ``i`` consists of ``distinct[p]`` for ``p`` in ``sequence[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    special_ids: np.ndarray
    sequence: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """Lookup tables for a tokenizer file. Loaded on the driver and sent to executors, which don't need the file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.specials)[::-1])) or '(?!)'})"
        )

        steps = _describe_steps(spec["normalizer"]) + _describe_steps(
            spec["pre_tokenizer"]
        )
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "ignore_merges", "continuing_subword_prefix")
        ]
        unsupported_options += [
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            self._normalizer and token["normalized"] for token in spec["added_tokens"]
        ]
        steps_supported = steps in (_SPACE_KEEPING_STEPS, _SPACE_DROPPING_STEPS)
        decoder = (spec["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or not steps_supported
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if any(
            len(self._pre_tokenizer.pre_tokenize_str(special)) == 1
            for special in self.specials
        ):
            raise ValueError(
                f"{path} has an added token that can't be told from an ordinary piece"
            )
        self.keeps_spaces = steps == _SPACE_KEEPING_STEPS
        self.decodes_bytes = decoder == "ByteLevel"

        ids = model["vocab"] | self.specials
        self.tokens = pa.array(
            [
                tokenizer.id_to_token(token_id)
                for token_id in range(max(ids.values()) + 1)
            ]
        )
        self.byte_ids = np.array([ids[character] for character in _BYTE_TO_CHAR])
        word_suffix = model.get("end_of_word_suffix") or ""
        self.final_byte_ids = np.array(
            [ids[character + word_suffix] for character in _BYTE_TO_CHAR]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.lefts, self.rights, self.merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        ).T
        self.no_merge = len(merges)
        self._pairs = pd.Index(self.lefts << 32 | self.rights)

        # Every pair of adjacent bytes inside a token spans the boundary of one of the merges that produced it.
        self.inside_a_token = np.zeros((256, 256), bool)
        boundary_bytes = _CHAR_TO_BYTE[
            code_points("".join(a[-1] + b[0] for a, b in merges))
        ]
        self.inside_a_token[boundary_bytes[::2], boundary_bytes[1::2]] = True
        self._between_pieces = self._certain_piece_boundaries().ravel()

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``no_merge``, which ranks after every merge."""
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, self.no_merge, ranks)

    def rank_table(self) -> dict[tuple[int, int], int]:
        """Return a mapping from token pair to merge rank, for scalar lookups."""
        return dict(
            zip(zip(self.lefts.tolist(), self.rights.tolist()), range(self.no_merge))
        )

    def split(self, texts: pa.Array) -> PreTokenizedTexts:
        """Split texts into chunks at guaranteed piece boundaries, then pre-tokenize only the distinct chunks."""
        data, offsets = to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        boundary_types = self._between_pieces[byte_pairs]
        is_boundary[:-2] = boundary_types == 1
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= boundary_types == 2
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_buffers(data, chunk_offsets).dictionary_encode()

        is_plain = pc.match_substring_regex(chunks.dictionary, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = chunks.dictionary.filter(is_plain)
        words = (words if self.keeps_spaces else pc.ascii_ltrim(words, " ")).cast(
            pa.large_binary()
        )
        other_pieces = list(
            map(
                self._pre_tokenize,
                chunks.dictionary.filter(~is_plain).to_numpy(zero_copy_only=False),
            )
        )
        pieces = pa.concat_arrays(
            [words, to_bytes(list(chain.from_iterable(other_pieces)))]
        ).dictionary_encode()

        first_piece = np.cumsum(is_plain) - 1
        n_pieces = np.ones(len(is_plain), np.int64)
        n_pieces[~is_plain] = list(map(len, other_pieces))
        first_piece[~is_plain] = (
            len(words) + lengths_to_offsets(n_pieces[~is_plain])[:-1]
        )
        chunk_ids = chunks.indices.to_numpy()
        special_indices = lookup_indices(
            pieces.dictionary, pa.array(list(self.specials), pa.string())
        )
        return PreTokenizedTexts(
            distinct=pieces.dictionary,
            special_ids=np.array([*self.specials.values(), -1])[special_indices],
            sequence=pieces.indices.to_numpy()[
                concat_ranges(first_piece[chunk_ids], n_pieces[chunk_ids])
            ],
            offsets=lengths_to_offsets(n_pieces[chunk_ids])[
                np.searchsorted(chunk_offsets, offsets)
            ],
        )

    def _certain_piece_boundaries(self) -> np.ndarray:
        """Build a byte-pair lookup table: 1 if a piece always starts at the first byte, 2 if at the second, else 0."""
        boundary_types = np.zeros((256, 256), np.uint8)
        # The excluded bytes are whitespace or may be the lead byte of a whitespace character.
        boundary_types[ord(" "), byte_class(rb"[^\s\xC2\xE1-\xE3]")] = 1
        boundary_types[
            np.ix_(byte_class(rb"[A-Za-z]"), byte_class(rb"[^A-Za-z\x80-\xFF]"))
        ] = 2
        for special in self.specials:
            for first, second in pairwise(b" " + special.encode()):
                boundary_types[first, second] = 0
        return boundary_types

    def _pre_tokenize(self, chunk: str) -> list[str]:
        pieces = []
        for part in self._special_pattern.split(chunk):
            if part in self.specials:
                pieces.append("".join(_BYTE_TO_CHAR[byte] for byte in part.encode()))
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pieces += [
                    piece
                    for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces


def to_bytes(strings: list[str]) -> pa.Array:
    """Decode strings from the byte-level BPE alphabet to raw bytes."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return from_buffers(
        _CHAR_TO_BYTE[code_points("".join(strings))],
        lengths_to_offsets(lengths),
        binary=True,
    )


def _describe_steps(stage: dict | None) -> list[str]:
    """Summarise each step of a normaliser or pre-tokenizer, including the options that affect its output."""
    if stage is None:
        return []
    if stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers") or stage.get("pretokenizers", [])
            for step in _describe_steps(child)
        ]
    details = [*stage.get("pattern", {}).values()]
    details += ["with pattern"] * stage.get("use_regex", False) + [
        "with space"
    ] * stage.get("add_prefix_space", False)
    return [" ".join([stage["type"], *details])]
