"""Build a trigram index of texts and compile regular expressions into Boolean trigram queries.

Both are case-insensitive. A query may return false positives but never misses a text that the regex matches.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
)

from loanloom.llm.corpus import bitmap_bit, bitmap_block, select_texts

# A subexpression is expanded into literal strings only if it matches at most this many.
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR of ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Return the query that any text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(syntax.parse(pattern))


def build_trigram_index(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of the lowercased texts: ``trigram``, ``block`` and the ``documents`` bitmap.

    The full index is worth persisting, since it can serve any later regex. For a single scan it is much cheaper
    to index only an ``allowlist`` of the trigrams to be queried. Rows with the same ID are indexed as one document.
    """
    texts = select_texts(docs).select("doc_id", lower("text").alias("text"))
    if allowlist is None:
        trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))")))
    else:
        trigrams = F.filter(
            lit(sorted(allowlist)).cast("array<string>"),
            lambda trigram: col("text").contains(trigram),
        )
    postings = texts.select("doc_id", explode(trigrams).alias("trigram"))
    return postings.groupBy("trigram", bitmap_block().alias("block")).agg(
        bit_or(bitmap_bit()).alias("documents")
    )


def candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Evaluate the queries on the index. Return each matching ``block`` with ``candidates``, one bitmap per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "documents")))
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )

    def evaluate(query: Query | str) -> Column:
        if isinstance(query, str):
            return coalesce(col("postings")[query], lit(0))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b),
            map(evaluate, query.parts),
        )

    candidates = blocks.select(
        "block", array(*map(evaluate, queries)).alias("candidates")
    )
    return candidates.filter(exists("candidates", lambda bitmap: bitmap != 0))


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _contains_one_of(strings: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Expand runs of nodes into at most ``_MAX_EXPANSIONS`` strings each, and require one string from every run."""
    clauses, run_expansions = [], {""}
    for node in nodes:
        node_expansions = _expand_node(*node)
        if extended := _concat_expansions(run_expansions, node_expansions):
            run_expansions = extended
            continue
        clauses += [
            _contains_one_of(run_expansions),
            MATCH_ALL if node_expansions else _inner_query(*node),
        ]
        run_expansions = node_expansions or {""}
    return _all_of([*clauses, _contains_one_of(run_expansions)])


def _inner_query(opcode: int, value: tuple) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _sequence_query(value[3])
        case syntax.BRANCH:
            return _any_of(map(_sequence_query, value[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[0] > 0:
            return _sequence_query(value[2])
    return MATCH_ALL


def _expand_node(opcode: int, value) -> set[str] | None:
    """Return all strings that a node matches, lowercased, or None if there are too many or any is non-ASCII."""
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 128:
            return _union_expansions(
                _expand_node(syntax.LITERAL, code)
                for code in range(value[0], value[1] + 1)
            )
        case syntax.IN:
            return _union_expansions(_expand_node(*member) for member in value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _expand_sequence(value[3])
        case syntax.BRANCH:
            return _union_expansions(map(_expand_sequence, value[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_EXPANSIONS:
            return _union_expansions(
                _expand_sequence(list(value[2]) * repeats)
                for repeats in range(value[0], value[1] + 1)
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _union_expansions({head + tail for tail in tails} for head in heads)
        if heads and tails
        else None
    )


def _union_expansions(expansions: Iterable[set[str] | None]) -> set[str] | None:
    expansions = list(expansions)
    if None in expansions:
        return None
    strings = set().union(*expansions)
    return strings if len(strings) <= _MAX_EXPANSIONS else None
