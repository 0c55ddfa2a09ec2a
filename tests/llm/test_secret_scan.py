"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import jobs
from loanloom.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from loanloom.llm.trigrams import MATCH_ALL, Query, build_trigram_index, trigram_query
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_physical_plan,
)

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_prefilter(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_prefilter(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        r"ab(cd)+ef",
        r"(abc)*x(yz|[pq]r)?uv",
        r"a[^b]cde|fg.hij",
        r"éab{2,3}[c-e]f",
    ],
)
@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_trigram_prefilter_has_no_false_negatives(pattern, data):
    assert matches_prefilter(
        trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("abcd|x") == MATCH_ALL
    assert not matches_prefilter(
        trigram_query(RULES[0].pattern), "a pass, a word and a key"
    )


def test_spans_match_regex_reference(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "İ",
        "\n",
        "abc",
        "AKIA",
    ]
    parts += ["A1" * 8, "0123456789ab"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefg",
        "AKIA" + "A" * 15,
        "é token=abcdef " * 20_000,
    ]
    findings_df = find_secrets(make_documents_df(spark, texts), BASE_RULES)
    assert [
        list(map(tuple, row.spans)) for row in collect_sorted_by_id(findings_df)
    ] == list(map(base_spans, texts))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))


def test_detects_additional_secret_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "repository_token": "ghp_" + "x" * 36,
        "chat_token": "xoxb-made-up-for-a-test",
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_password": "://someone:madeup@",
    }
    rows = collect_sorted_by_id(
        find_secrets(
            make_documents_df(
                spark, [f"see {text}, and more" for text in texts.values()]
            )
        )
    )
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [(kind, 4, 4 + len(t))] for kind, t in texts.items()
    ]


def test_prebuilt_index_selects_candidates_for_new_rules(spark):
    docs = make_documents_df(spark, ["PIN 1234", "nothing", "pin 9876"])
    rules = [SecretRule("pin", r"(?i)pin \d{4}")]
    index = build_trigram_index(docs.where("doc_id < 2"))
    assert [
        len(row.spans) for row in collect_sorted_by_id(find_secrets(docs, rules, index))
    ] == [1, 0, 0]


def test_handles_null_negative_and_duplicate_ids_and_empty_input(spark, as_if_large):
    docs = make_documents_df(
        spark,
        ["token=abcdef", "clean", "token=abcdef", "token=abcdef"],
        [7, 7, -3, None],
    )
    span_counts = [(row.doc_id, len(row.spans)) for row in find_secrets(docs).collect()]
    assert sorted(span_counts, key=str) == [(-3, 1), (7, 0), (7, 1), (None, 1)]
    assert find_secrets(make_documents_df(spark, [])).count() == 0


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    texts = [
        f"😀 token={'ab' * 15}Z and AKIA{'B' * 16}",
        "f" * 24 + " ends",
        None,
        "",
        "clean",
    ]
    docs = make_documents_df(spark, texts).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_secrets(docs, mask="#", length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    rows = collect_sorted_by_id(redacted_df)
    assert [(row.text, row.n_chars) for row in rows] == [
        ("😀 # and #", 9),
        ("# ends", 6),
        *((t, -1) for t in texts[2:]),
    ]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def test_job_reports_counts_and_digest_of_base_rule_spans(spark, corpus_dir, corpus):
    rows = collect_sorted_by_id(jobs.secret_findings(spark, corpus_dir))
    assert len(rows) == len(corpus) and any(row.spans for row in rows)
    for row, doc in zip(rows, corpus):
        spans = base_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row)[1:] == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
