"""Exact BM25 top-k search over a sharded inverted index, pruned by block-max WAND.

Each scan task builds shards from its own partition, so indexing does not shuffle text. Shards store counts rather
than scores. Document frequencies and the mean document length are computed over the whole corpus, so scores are
comparable across shards and merging the per-shard top ``k`` gives the exact global top ``k``.

Queries can be as numerous and as long as documents, so they are never broadcast. They are split into blocks, and
the shards are grouped into partitions (the ``lane`` column). Each task runs one query block against one partition.
Blocks run sequentially, so each shuffle contains one copy of the index regardless of the number of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from loanloom.llm.arrays import (
    RaggedArray,
    count_pairs,
    split_unicode_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    concat_ranges,
)
from loanloom.llm.corpus import map_batches, map_texts, split_text_batches, select_texts
from loanloom.operators.counters import union_by_name
from loanloom.operators.joins import lookup_join
from loanloom.operators.keys import assign_ids_from_positions, materialize_positions
from loanloom.sources.scratch import materialize

# A shard's postings are stored in term order in two packed arrays: shard-local document indices and term frequencies.
_SHARD_SCHEMA = """n_documents long, n_words long, doc_ids array<long>, lengths array<long>,
    terms array<string>, list_sizes array<int>, posted_documents binary, posted_counts binary"""

# Term scores are quantised to multiples of this, so sums are exact in any order and identical documents always tie.
_SCORE_UNIT = 2.0**-24

_BLOCK_DOCUMENTS = 8
# Below this average number of postings per block, a posting list is barely larger than its block maxima would be.
_MIN_BLOCK_POSTINGS = 2
_SHARDS_PER_LANE = 16


@dataclass(frozen=True)
class SearchIndex:
    """Index shards, numbered from 0, and corpus statistics. ``frequencies`` has ``term`` and ``frequency`` columns."""

    shards: DataFrame
    frequencies: DataFrame
    n_shards: int
    n_documents: int
    n_words: int


def build_index(docs: DataFrame, shard_bytes: int = 16 * 2**20) -> SearchIndex:
    """Index every row with a non-null id, in shards of about ``shard_bytes`` of text.

    Terms are lowercased runs of letters and digits. A text without terms counts as a document but never matches
    a query. Rows are not deduplicated: each copy is indexed and returned separately.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    shards = materialize_positions(
        map_batches(texts, partial(_build_shards, shard_bytes), _SHARD_SCHEMA),
        large_rows=True,
    )
    shard_frequencies = shards.select(inline(arrays_zip("terms", "list_sizes")))
    frequencies = shard_frequencies.groupBy(col("terms").alias("term")).agg(
        F.sum("list_sizes").alias("frequency")
    )
    totals = shards.agg(F.count("*"), F.sum("n_documents"), F.sum("n_words")).first()
    return SearchIndex(
        assign_ids_from_positions(shards, "shard", 0),
        materialize(frequencies),
        *(total or 0 for total in totals),
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` matches per ``query_id`` and ``text`` as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Each distinct query term counts once, with IDF weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken
    by ascending ``doc_id``. Only documents that share a term with the query are returned, so an empty query yields
    no rows. Rows with the same ``query_id`` form one query, and rows with a null ``query_id`` are ignored.
    ``block_terms`` is the approximate total number of query terms and results that a task holds in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weighted_queries = materialize(_weighted_terms(index, queries))
    n_blocks = ceil(
        (weighted_queries.agg(F.sum(size("weights") + k)).first()[0] or 1) / block_terms
    )
    scoring = _Scoring(
        k1, b, mean_length=max(index.n_words, 1) / max(index.n_documents, 1)
    )
    block_id = pmod(xxhash64("query_id"), lit(n_blocks))
    return union_by_name(
        materialize(
            _search_block(index, weighted_queries.filter(block_id == i), scoring, k)
        )
        for i in range(n_blocks)
    )


def _search_block(
    index: SearchIndex, queries: DataFrame, scoring: "_Scoring", k: int
) -> DataFrame:
    """Run one block of weighted queries against all shard partitions, using an equal number of partitions per core."""
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(
            n_cores * ceil(index.n_shards / (n_cores * _SHARDS_PER_LANE)),
            index.n_shards,
        ),
        1,
    )
    replicated_queries = queries.withColumn(
        "lane", explode(sequence(lit(0), lit(n_partitions - 1)))
    )
    shards = index.shards.withColumn("lane", (col("shard") % n_partitions).cast("int"))
    partitioned_df = replicated_queries.unionByName(
        shards, allowMissingColumns=True
    ).repartitionById(n_partitions, "lane")
    candidates = map_batches(
        partitioned_df.sortWithinPartitions(asc_nulls_first("shard")),
        partial(_search_tile, scoring, k),
        "query_id long, doc_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _build_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    buffer = []
    for batch in split_text_batches(batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= shard_bytes:
            yield _build_inverted_shard(buffer)
            buffer = []
    if buffer:
        yield _build_inverted_shard(buffer)


def _build_inverted_shard(batches: list[pa.RecordBatch]) -> list:
    """Build one shard as a single row. Documents are ordered by length to keep the block-max bounds tight."""
    vocabularies = []
    lengths = []
    term_codes = []
    doc_indices = []
    counts = []
    for batch in batches:
        words = split_unicode_words(batch["text"])
        batch_docs, batch_terms, batch_counts = count_pairs(
            offsets_to_parent_indices(words.offsets), words.codes
        )
        term_codes.append((batch_terms + sum(map(len, vocabularies))).astype(np.int32))
        doc_indices.append((batch_docs + sum(map(len, lengths))).astype(np.int32))
        counts.append(_downcast(batch_counts))
        vocabularies.append(words.vocabulary)
        lengths.append(np.diff(words.offsets))

    lengths = np.concatenate(lengths)
    length_order = np.argsort(lengths, kind="stable")
    vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
    term_codes = vocabulary.indices.to_numpy()[np.concatenate(term_codes)]
    doc_indices = _downcast(np.argsort(length_order))[np.concatenate(doc_indices)]
    posting_order = np.argsort(term_codes.astype(np.int64) << 32 | doc_indices)
    row = (
        len(lengths),
        lengths.sum(),
        np.concatenate([batch["doc_id"] for batch in batches])[length_order],
        lengths[length_order],
        vocabulary.dictionary.to_numpy(zero_copy_only=False),
        np.bincount(term_codes).astype(np.int32),
        doc_indices[posting_order].tobytes(),
        np.concatenate(counts)[posting_order].tobytes(),
    )
    return [[value] for value in row]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _unpack(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), f"<u{packed.as_buffer().size // count}")


def _weighted_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each query's distinct ``terms`` that occur in the corpus, with their IDF ``weights``."""

    def extract_distinct_terms(batch: pa.RecordBatch) -> list:
        words = split_unicode_words(batch["text"])
        query_indices, term_codes, _ = count_pairs(
            offsets_to_parent_indices(words.offsets), words.codes
        )
        return [batch["doc_id"].take(query_indices), words.vocabulary.take(term_codes)]

    texts = select_texts(
        queries.select(col("query_id").alias("doc_id"), "text").filter(
            "doc_id IS NOT NULL"
        )
    )
    terms = map_texts(texts, extract_distinct_terms, "query_id long, term string")
    terms = lookup_join(
        terms, index.frequencies, ["term"], "inner", spread_by="query_id"
    )
    idf = log1p((index.n_documents - col("frequency") + 0.5) / (col("frequency") + 0.5))
    query_terms = terms.groupBy("query_id").agg(
        collect_set(struct("term", idf.alias("weight"))).alias("known")
    )
    return query_terms.select(
        "query_id",
        col("known.term").alias("terms"),
        col("known.weight").alias("weights"),
    )


@dataclass(frozen=True)
class _Scoring:
    k1: float
    b: float
    mean_length: float

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return self.k1 * (1 - self.b + self.b * lengths / self.mean_length)

    def term_scores(
        self, weights: np.ndarray, counts: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        scaled_scores = (
            weights * ((self.k1 + 1) / _SCORE_UNIT) * counts / (counts + length_norms)
        )
        return (np.ceil(scaled_scores) * _SCORE_UNIT).astype(np.float32)


class _QueryBlock:
    """Queries with a shared vocabulary and their running top-k results. A score of 0 marks an empty slot."""

    def __init__(self, table: pa.Table, k: int):
        terms = pc.list_flatten(table["terms"]).combine_chunks().dictionary_encode()
        self.ids = table["query_id"].to_numpy()
        self.vocabulary = terms.dictionary
        self.codes = terms.indices.to_numpy()
        self.offsets = lengths_to_offsets(
            pc.list_value_length(table["terms"]).to_numpy()
        )
        self.weights = np.zeros(len(self.vocabulary))
        self.weights[self.codes] = pc.list_flatten(table["weights"]).to_numpy()
        self.best_ids = np.zeros((len(table), k), np.int64)
        self.best_scores = np.zeros((len(table), k))

    def threshold(self, query_index: int) -> float:
        """Return the minimum score a document needs to enter the query's top k."""
        return max(self.best_scores[query_index, -1], _SCORE_UNIT)

    def offer(self, query_index: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.best_ids[query_index], ids])
        scores = np.concatenate([self.best_scores[query_index], scores])
        top_k = np.lexsort((ids, -scores))[: self.best_ids.shape[1]]
        self.best_ids[query_index], self.best_scores[query_index] = (
            ids[top_k],
            scores[top_k],
        )

    def results(self) -> list:
        is_filled = self.best_scores > 0
        return [
            np.repeat(self.ids, is_filled.sum(axis=1)),
            self.best_ids[is_filled],
            self.best_scores[is_filled],
        ]


class _ShardSearcher:
    """Searches one shard's posting lists for the terms of a query block, scoring with corpus-wide statistics.

    Long posting lists are stored densely for random access by document, with a maximum score per list and per
    document block. In short lists, each posting acts as its own block.
    """

    def __init__(self, shard: pa.StructScalar, queries: _QueryBlock, scoring: _Scoring):
        self.queries = queries
        self.doc_ids = shard["doc_ids"].values.to_numpy()
        list_offsets = lengths_to_offsets(shard["list_sizes"].values.to_numpy())
        list_indices = lookup_indices(queries.vocabulary, shard["terms"].values)
        sizes = np.where(list_indices >= 0, np.diff(list_offsets)[list_indices], 0)
        length_norms = scoring.damping(shard["lengths"].values.to_numpy())

        def score_postings(list_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            posting_indices = concat_ranges(list_offsets[list_indices], list_sizes)
            doc_indices = _unpack(shard["posted_documents"], list_offsets[-1])[
                posting_indices
            ]
            counts = _unpack(shard["posted_counts"], list_offsets[-1])[posting_indices]
            return doc_indices, scoring.term_scores(
                np.repeat(queries.weights, list_sizes),
                counts,
                length_norms[doc_indices],
            )

        n_blocks = ceil(len(self.doc_ids) / _BLOCK_DOCUMENTS)
        is_long = sizes >= _MIN_BLOCK_POSTINGS * n_blocks
        short_sizes = np.where(is_long, 0, sizes)
        self.short_documents, self.short_scores = (
            RaggedArray(values, lengths_to_offsets(short_sizes))
            for values in score_postings(short_sizes)
        )

        self.long_rows = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self.long_scores = np.zeros(
            (is_long.sum(), n_blocks * _BLOCK_DOCUMENTS), np.float32
        )
        doc_indices, scores = score_postings(sizes - short_sizes)
        self.long_scores[
            np.repeat(self.long_rows[is_long], sizes[is_long]), doc_indices
        ] = scores
        self.block_maxima = (
            self.long_scores.reshape(-1, n_blocks, _BLOCK_DOCUMENTS)
            .max(axis=2)
            .astype(np.float64)
        )
        self.list_maxima = self.block_maxima.max(axis=1)

    def run(self, query_index: int) -> int:
        """Update a query's top-k results and return the number of fully scored documents.

        The two block-max WAND checks are vectorised over all documents instead of using cursors. A pivot is a
        document whose list-level upper bound reaches the threshold. It is fully scored only if its block-level
        upper bound does too. Pivots with the highest bounds are scored first to raise the threshold early.
        """
        queries = self.queries
        term_codes = queries.codes[
            queries.offsets[query_index] : queries.offsets[query_index + 1]
        ]
        partial_scores = np.bincount(
            self.short_documents.joined(term_codes),
            self.short_scores.joined(term_codes),
            len(self.doc_ids),
        )
        long_rows = self.long_rows[term_codes]
        long_rows = long_rows[long_rows >= 0]

        pivots = np.flatnonzero(
            partial_scores
            >= queries.threshold(query_index) - self.list_maxima[long_rows].sum()
        )
        upper_bounds = (
            partial_scores[pivots]
            + self.block_maxima[long_rows].sum(axis=0)[pivots // _BLOCK_DOCUMENTS]
        )
        n_scored = 0
        batch_size = 4 * queries.best_ids.shape[1]
        while (is_candidate := upper_bounds >= queries.threshold(query_index)).any():
            pivots = pivots[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            top_indices = (
                np.argpartition(upper_bounds, -batch_size)[-batch_size:]
                if len(upper_bounds) > batch_size
                else slice(None)
            )
            doc_indices = pivots[top_indices]
            long_list_scores = self.long_scores[long_rows[:, None], doc_indices].sum(
                axis=0, dtype=np.float64
            )
            queries.offer(
                query_index,
                self.doc_ids[doc_indices],
                partial_scores[doc_indices] + long_list_scores,
            )
            upper_bounds[top_indices] = 0
            n_scored = n_scored + len(doc_indices)
            batch_size = 4 * batch_size
        return n_scored


def _search_tile(
    scoring: _Scoring, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Load a partition's query block, then search its shards one at a time. Thresholds carry over between shards."""
    query_batches, queries = [], None
    for batch in batches:
        n_queries = batch["shard"].null_count
        if n_queries:
            query_batches.append(
                batch.select(["query_id", "terms", "weights"])[:n_queries]
            )
        for shard in batch[n_queries:].to_struct_array():
            if query_batches:
                query_batches, queries = [], _QueryBlock(
                    pa.Table.from_batches(query_batches), k
                )
            if queries and shard["n_words"].as_py():
                searcher = _ShardSearcher(shard, queries, scoring)
                for query_index in range(len(queries.ids)):
                    searcher.run(query_index)
                del searcher
    if queries:
        yield queries.results()
