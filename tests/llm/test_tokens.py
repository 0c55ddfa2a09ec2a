import hashlib
import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanloom.llm import bpe, jobs, token_counts
from loanloom.llm.bpe import (
    decode,
    encode,
    encode_texts,
    find_merge_boundaries,
    encode_and_decode,
)
from loanloom.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    tokens_in_prefix,
    total_tokens,
    truncate,
)
from loanloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r'''.,!<|>-=aaesrvltdmX09",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
]
TEXT_FRAGMENTS += [
    "\u0301",
    "İ",
    "Σ",
    "ΑΣ",
    "の",
    "漢",
    "😀",
    "\U00010940",
    "½",
    "the",
    "ing",
    "\x00",
    "é",
    "ß",
]
TEXT_FRAGMENTS += [
    "'re",
    "'ll",
    "</w>",
    "aaaa",
    "....",
    "<|endoftext|>",
    "<|startoftext|>",
]


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def load(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[jobs.ENCODING_TOKENIZER, jobs.COUNTING_TOKENIZER]
)
def either(request):
    return load(request.param)


@pytest.fixture(scope="module")
def lossless():
    return load(jobs.COUNTING_TOKENIZER)


@pytest.mark.parametrize("long_fragment", [1, 64])
def test_both_merge_strategies_match_reference_tokenizer(
    either, monkeypatch, long_fragment
):
    monkeypatch.setattr(bpe, "_LONG_FRAGMENT", long_fragment)
    vocabulary, tokenizer = either
    texts = generate_edge_case_texts(4000, 30)
    assert encode_texts(vocabulary, pa.array(texts)).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_merge_boundaries_split_words_but_not_tokens(lossless):
    vocabulary, tokenizer = lossless
    word = "".join(random.Random(0).choices("qzjxQZJXae", k=500))
    boundaries = set(
        find_merge_boundaries(
            vocabulary, np.frombuffer(word.encode(), np.uint8), np.array([0, 500])
        )
    )
    assert len(boundaries) > 100 and boundaries <= {
        offset for span in tokenizer.encode(word).offsets for offset in span
    }


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, either):
    vocabulary, tokenizer = either
    texts = [*EDGE_CASE_TEXTS, *generate_edge_case_texts(50, 30)]
    encoded_df = encode(make_documents_df(spark, texts), vocabulary)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert [row.token_ids for row in collect_sorted_by_id(encoded_df)] == expected
    decoded = [row.text for row in collect_sorted_by_id(decode(encoded_df, vocabulary))]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert not vocabulary.decodes_bytes or decoded == [text or "" for text in texts]

    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, 127, 10**6, -1, 70])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.text for row in collect_sorted_by_id(decode(invalid_df, vocabulary))
    ] == ["", tokenizer.decode([127, 70])]


def test_token_counts_handle_null_and_duplicate_ids_and_empty_input(spark, lossless):
    for texts, ids, counts in (
        (["a", "a", "a b"], [1, 1, None], [1, 1, 2]),
        ([None], [1], [0]),
        ([], [], []),
    ):
        docs_df = make_documents_df(spark, texts, ids)
        assert [
            row.n_tokens
            for row in collect_sorted_by_id(encode_and_decode(docs_df, lossless[0]))
        ] == counts
        assert [
            row[1]
            for row in collect_sorted_by_id(
                count_prefix_tokens(docs_df, lossless[0]).select(
                    "doc_id", total_tokens()
                )
            )
        ] == counts


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain"):
        Vocabulary(resolve_tokenizer_path("other.json", str(tmp_path)))
    with pytest.raises(ValueError, match="keeps the text"):
        PrefixCounter(Vocabulary(resolve_tokenizer_path(jobs.ENCODING_TOKENIZER)))


@pytest.mark.parametrize("long_piece", [1, 64])
def test_prefix_counts_match_reference_tokenizer(lossless, monkeypatch, long_piece):
    monkeypatch.setattr(token_counts, "_LONG_PIECE", long_piece)
    vocabulary, tokenizer = lossless
    texts = [
        *generate_edge_case_texts(1500, 20),
        "a" * 150,
        "=" * 150,
        "internationalisation" * 5,
    ]
    expected = [
        [
            len(reference_token_ids(tokenizer, text[: end + 1]))
            for end in range(len(text))
        ]
        for text in texts
    ]
    assert PrefixCounter(vocabulary).count(pa.array(texts)).to_pylist() == expected


def test_prefix_counts_support_lookups_and_truncation(spark, lossless):
    vocabulary, tokenizer = lossless
    counts_df = count_prefix_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS), vocabulary
    )
    rows = collect_sorted_by_id(
        counts_df.select(
            "doc_id", tokens_in_prefix(0), tokens_in_prefix(7), total_tokens()
        )
    )
    assert [row[1:] for row in rows] == [
        (
            0,
            len(reference_token_ids(tokenizer, (text or "")[:7])),
            len(reference_token_ids(tokenizer, text)),
        )
        for text in EDGE_CASE_TEXTS
    ]

    texts = [
        "",
        "漢漢漢",
        "an international organization of nations",
        *generate_edge_case_texts(40, 12),
    ]
    for row, text in zip(
        collect_sorted_by_id(truncate(make_documents_df(spark, texts), vocabulary, 2)),
        texts,
        strict=True,
    ):
        longest_prefix = max(
            (
                text[:end]
                for end in range(len(text) + 1)
                if len(reference_token_ids(tokenizer, text[:end])) <= 2
            ),
            key=len,
        )
        assert (row.text, row.n_tokens) == (
            longest_prefix,
            len(reference_token_ids(tokenizer, longest_prefix)),
        )


def test_token_digests_job_matches_reference_tokenizer(spark, corpus_dir, corpus):
    _, tokenizer = load(jobs.ENCODING_TOKENIZER)
    for row, doc in zip(
        collect_sorted_by_id(jobs.token_digests(spark, corpus_dir)), corpus, strict=True
    ):
        ids = reference_token_ids(tokenizer, doc["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert tuple(row) == (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_token_budgets_job_matches_reference_tokenizer(
    spark, corpus_dir, corpus, lossless
):
    for row, doc in zip(
        collect_sorted_by_id(jobs.token_budgets(spark, corpus_dir)), corpus, strict=True
    ):
        token_count = len(reference_token_ids(lossless[1], doc["text"]))
        assert row[:4] == (
            doc["doc_id"],
            len(doc["text"].encode()),
            token_count,
            token_count > 1024,
        )
        assert len(
            reference_token_ids(lossless[1], doc["text"][: row.chars_within_limit])
        ) in (min(token_count, 1024), 1023)
