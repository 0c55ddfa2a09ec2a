"""Sentence-based licence detection, using only Spark built-in functions and no shuffle.

Each text is split into sentences, which are normalised and mapped to the names of the patterns they match.
Ordered rules then match consecutive sequences of those names. This distinguishes similar licences by the clauses
that differ, and avoids reporting licences that are only mentioned.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from loanloom.llm.corpus import select_texts
from loanloom.llm.licence_rules import (
    CATEGORIES,
    RULES,
    SENTENCES,
    LicenceRule,
    SentencePattern,
)

# Split on terminal punctuation before whitespace (except "v." for "version"), and on blank or separator-only lines.
_SENTENCE_END = r"(?<!\bv)[.!?](?=\s)|\n[ \t\r*#/;-]*\n"

# Unmatched sentences containing one of these keywords are flagged for manual review. The rest are treated as prose.
_LEGAL_CUES = ("licen", "copyright", "redistribut")


def find_licences(
    docs: DataFrame,
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenceRule] = RULES,
) -> DataFrame:
    """Detect licences and return each row's ``doc_id``, ``licences``, ``category`` and ``sentence_ids``.

    ``licences`` lists the distinct licences in order of appearance. ``sentence_ids`` lists the matched pattern
    names, with ``unknown`` for each unmatched sentence that has a legal keyword. ``category`` is the most restrictive
    category detected. If no licence is found, it is ``reserved`` if the text reserves all rights, ``unknown`` if
    ``sentence_ids`` is non-empty, and otherwise ``none``, including for null or empty text. Each row is processed
    independently, regardless of its id.
    """
    keywords = sorted(
        {
            *_LEGAL_CUES,
            *(keyword for sentence in sentences for keyword in sentence.cues),
        }
    )
    lowercased = select_texts(docs).select("doc_id", lower("text").alias("text"))
    text_sentences = F.filter(
        split("text", _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    names_per_sentence = transform(
        text_sentences,
        lambda sentence: _match_sentence_names(sentence, sentences, keywords),
    )
    names = when(
        _contains_any(col("text"), keywords), flatten(names_per_sentence)
    ).otherwise(array())

    matches = lowercased.select("doc_id", names.alias("names")).select(
        "doc_id",
        when(size("names") > 0, _match_licences(col("names"), rules))
        .otherwise(array())
        .alias("licences"),
        array_remove("names", "prose").alias("sentence_ids"),
    )
    return matches.select(
        "doc_id",
        "licences",
        _strictest_category(rules).alias("category"),
        "sentence_ids",
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, keywords))


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    return replace(
        regexp_replace(cleaned, r"[^\p{L}\p{N}.]+", " "), lit("licence"), lit("license")
    )


def _match_sentence_names(
    sentence: Column, patterns: Sequence[SentencePattern], keywords: Sequence[str]
) -> Column:
    """Return a sentence's pattern names. Several can match, as headings and list items often lack a full stop."""

    def lookup_name(matched_text: Column) -> Column:
        return coalesce(
            *(when(matched_text.rlike(f"^(?:{p.pattern})$"), p.name) for p in patterns),
            lit("unknown"),
        )

    combined_pattern = r"\b(?:" + "|".join(p.pattern for p in patterns) + r")\b"
    names = transform(
        regexp_extract_all(_normalise_sentence(sentence), lit(combined_pattern), 0),
        lookup_name,
    )
    names_or_null = get(F.filter(array(names), lambda matches: size(matches) > 0), 0)
    fallback = when(_contains_any(sentence, _LEGAL_CUES), "unknown").otherwise("prose")
    return coalesce(
        when(_contains_any(sentence, keywords), names_or_null), array(fallback)
    )


def _match_licences(names: Column, rules: Sequence[LicenceRule]) -> Column:
    """Extract licences by encoding names as ``<a><b>`` and replacing each rule's match with ``[licence]`` in order."""
    replacements = lit(
        [["<" + "><".join(rule.sentences) + ">", f"[{rule.licence}]"] for rule in rules]
    )
    sequence = concat(lit("<"), array_join(names, "><"), lit(">"))
    rewritten = aggregate(
        replacements, sequence, lambda acc, pair: replace(acc, pair[0], pair[1])
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]")))


def _strictest_category(rules: Sequence[LicenceRule]) -> Column:
    def match_category(category: str) -> Column:
        category_licences = lit(
            [rule.licence for rule in rules if rule.category == category]
        ).cast("array<string>")
        return when(arrays_overlap("licences", category_licences), category)

    reserved = when(array_contains("sentence_ids", "rights_reserved"), "reserved")
    strictest = coalesce(
        *map(match_category, reversed(CATEGORIES)), reserved, lit("unknown")
    )
    return when(size("sentence_ids") > 0, strictest).otherwise("none")
