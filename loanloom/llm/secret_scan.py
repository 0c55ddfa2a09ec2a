"""Detect and redact credentials using only Spark built-in functions.

Each rule's regex runs only on the candidate documents selected by a trigram index. A rule with no required
trigrams, such as a run of hexadecimal digits, runs on every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loanloom.llm.corpus import (
    bitmap_bit,
    bitmap_block,
    materialize_aggregate,
    select_texts,
    sanitize_text,
)
from loanloom.llm.trigrams import (
    MATCH_ALL,
    build_trigram_index,
    candidate_bitmaps,
    trigram_query,
)
from loanloom.operators.sizes import repartition_small_input


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    ``pattern`` must behave the same in Java and Python and must never match the empty string. Matches are
    leftmost and non-overlapping. Those whose capture ``group`` is shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of some common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("repository_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the ``kind``, ``start`` and ``end`` of every full match.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by rule
    order; spans of different kinds may overlap. Null and empty texts have no spans. Each row is matched against
    its own text, even if its ID is null or duplicated. ``index`` is a precomputed ``build_trigram_index`` of
    these documents; if omitted, an index is built for just the rules' trigrams.
    """
    return _with_spans(select_texts(docs), rules, index).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans. All rows and columns are preserved.

    Rows without secrets, including null texts, are unchanged. If ``length_column`` is given, it is updated to the
    new text length in redacted rows.
    """
    rows = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        struct("*").alias("row"),
    )
    redacted_text = _mask_spans(col("text"), col("spans"), mask)
    redacted_row = col("row").withField("text", redacted_text)
    if length_column:
        redacted_row = redacted_row.withField(
            length_column,
            F.length(redacted_text).cast(docs.schema[length_column].dataType),
        )
    row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    return _with_spans(repartition_small_input(rows), rules, None).select(
        inline(array(row))
    )


def _with_spans(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    is_candidate = dict.fromkeys(rules, lit(True))
    if queries:
        if index is None:
            index = build_trigram_index(
                texts, set().union(*(query.trigrams() for query in queries.values()))
            )
        # Materialize the bitmaps so Spark knows their size and can broadcast them, if small, to avoid shuffling text.
        candidates = materialize_aggregate(
            candidate_bitmaps(index, list(queries.values()))
        )
        texts = texts.join(candidates, bitmap_block() == col("block"), "left")
        is_candidate |= {
            rule: col("candidates")[i].bitwiseAND(bitmap_bit()) != 0
            for i, rule in enumerate(queries)
        }

    rule_spans = [
        when(
            is_candidate[rule] & col("text").rlike(rule.pattern),
            _find_rule_spans(rule, order),
        ).otherwise(array())
        for order, rule in enumerate(rules)
    ]
    sorted_spans = sort_array(concat(*rule_spans))
    fields = ("kind", "start", "end")
    return texts.withColumn(
        "spans",
        transform(
            sorted_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
        ),
    )


def _find_rule_spans(rule: SecretRule, order: int) -> Column:
    """Return the spans matched by ``rule``.

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def match_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all("text", lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    gaps = split("text", rule.pattern)
    ends = _prefix_scan(
        zip_with(gaps, match_lengths(0), lambda gap, length: F.length(gap) + length),
        lambda a, b: a + b,
    )
    matches = arrays_zip(
        ends.alias("end"),
        match_lengths(0).alias("length"),
        match_lengths(rule.group).alias("tested"),
    )
    return transform(
        F.filter(matches, lambda match: match["tested"] >= rule.min_length),
        lambda match: struct(
            (match["end"] - match["length"]).alias("start"),
            lit(order).alias("order"),
            match["end"].alias("end"),
            lit(rule.kind).alias("kind"),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling (Hillis-Steele), which scales to texts with many matches."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )
        return when(stride < size(acc), combined).otherwise(acc)

    return aggregate(lit([2**power for power in range(31)]), values, scan_step)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the gaps between spans with ``mask``. Each gap runs from the running maximum end to the next start."""
    gap_starts = concat(
        array(lit(0)), _prefix_scan(spans["end"], lambda a, b: greatest(a, b))
    )
    gap_ends = concat(spans["start"], array(F.length(text)))
    gaps = arrays_zip(gap_starts.alias("start"), gap_ends.alias("end"))
    valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def slice_gaps(chars: Column) -> Column:
        return transform(
            valid_gaps,
            lambda gap: concat_ws(
                "", F.slice(chars, gap.start + 1, gap.end - gap.start)
            ),
        )

    # Slice a character array for random access; each substring call would rescan the text from the start.
    return array_join(transform(array(split(text, "")), slice_gaps)[0], mask)
