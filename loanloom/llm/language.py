"""Language identification using word frequencies with character n-gram backoff.

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word
is scored by its in-vocabulary character n-grams, using the longest n-gram length that has a match.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod

from loanloom.llm.arrays import (
    utf8_char_offsets,
    count_pairs,
    split_unicode_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    concat_ranges,
    substrings,
    to_buffers,
)
from loanloom.llm.corpus import (
    sample_labelled_documents,
    map_texts,
    make_text_udf,
    select_texts,
)
from loanloom.sources.scratch import cached

UNDETERMINED = "und"

# Tables are keyed by n-gram length. This sentinel length identifies the whole-word table.
_WORD_TABLE_INDEX = 0
# Log probability assigned to a word or n-gram that is missing from a language.
_UNSEEN_LOG_PROB = float(np.log(1e-7))
# Limit on total entries across all tables, because the model is collected to the driver and sent to every task.
_MAX_MODEL_ENTRIES = 4_000_000


class FrequencyTable:
    """Sparse table of per-language log frequencies for words, or for n-grams of a single length."""

    def __init__(
        self, ngrams: pa.Array, languages: np.ndarray, frequencies: np.ndarray
    ):
        encoded = ngrams.dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy())
        self.units = encoded.dictionary
        self._offsets = lengths_to_offsets(np.bincount(encoded.indices))
        self._languages = languages[order].astype(np.int16)
        self._gains = np.maximum(
            np.log(frequencies[order]) - _UNSEEN_LOG_PROB, 0
        ).astype(np.float32)

    def gains(
        self, entry_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input position, language and gain over ``_UNSEEN_LOG_PROB`` for each (entry, language) pair."""
        counts = self._offsets[entry_indices + 1] - self._offsets[entry_indices]
        flat_indices = concat_ranges(self._offsets[entry_indices], counts)
        return (
            np.repeat(np.arange(len(entry_indices)), counts),
            self._languages[flat_indices],
            self._gains[flat_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one frequency table for words and one per n-gram length."""

    languages: list[str]
    tables: dict[int, FrequencyTable]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        words = split_unicode_words(texts, digits=False)
        doc_indices = offsets_to_parent_indices(words.offsets)
        word_scores = self._score_words(words.vocabulary)
        doc_scores = np.array(
            [
                np.bincount(doc_indices, scores[words.codes], len(texts))
                for scores in word_scores
            ]
        )

        # Words aren't independent, so scale the log odds down by the square root of the word count.
        odds = np.exp(
            (doc_scores - doc_scores.max(axis=0))
            / np.sqrt(np.maximum(np.diff(words.offsets), 1))
        )
        is_classifiable = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(self.languages)
        )
        predictions = pa.array(self.languages or [UNDETERMINED]).take(
            doc_scores.argmax(axis=0)
        )
        columns = [
            pc.if_else(is_classifiable, predictions, UNDETERMINED),
            pc.if_else(is_classifiable, 1 / odds.sum(axis=0), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Score each word per language as the mean gain of its matches in the first backoff table that has any."""
        scores = np.zeros((max(len(self.languages), 1), len(words)))
        unscored_indices = np.arange(len(words))
        for length in sorted(
            self.tables, key=lambda length: (length != _WORD_TABLE_INDEX, -length)
        ):
            ngrams, word_indices = _extract_ngrams(words.take(unscored_indices), length)
            entry_indices = lookup_indices(ngrams, self.tables[length].units)
            match_counts = np.bincount(
                word_indices[entry_indices >= 0], minlength=len(unscored_indices)
            )
            match_indices, language_indices, gains = self.tables[length].gains(
                entry_indices[entry_indices >= 0]
            )
            matched_words = word_indices[entry_indices >= 0][match_indices]
            np.add.at(
                scores.ravel(),
                language_indices * np.int64(len(words))
                + unscored_indices[matched_words],
                gains / match_counts[matched_words],
            )
            unscored_indices = unscored_indices[match_counts == 0]
        return scores


def train_language_model(
    docs: DataFrame,
    max_documents: int = 20_000,
    max_entries: int = 20_000,
    max_ngram: int = 5,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``max_documents`` rows chosen by ``sample_labelled_documents``.

    Each language keeps its ``max_entries`` most frequent words, and as many n-grams of each length up to
    ``max_ngram``. With dozens of languages this limit is lowered to bound the model size. Rows with no language,
    no id or no letters are ignored.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(docs, labels, max_documents)
    counts = map_texts(
        sample,
        partial(_count_ngrams, max_ngram),
        "label string, length int, unit string, count long",
    )
    counts = counts.groupBy("label", "length", "unit").agg(
        F.sum("count").alias("count")
    )
    with cached(counts):
        totals = (
            counts.groupBy("label", "length")
            .agg(F.sum("count").alias("total"))
            .toArrow()
        )
        top_ngrams = _select_top_ngrams(
            counts, min(max_entries, _MAX_MODEL_ENTRIES // max(len(totals), 1))
        )
        entries = top_ngrams.toArrow().join(totals, ["label", "length"])

    languages = sorted(set(totals["label"].to_pylist()))
    tables = {}
    for length in entries["length"].unique().to_pylist():
        table_entries = entries.filter(pc.field("length") == length)
        frequencies = (
            table_entries["count"].to_numpy() / table_entries["total"].to_numpy()
        )
        language_indices = lookup_indices(table_entries["label"], pa.array(languages))
        tables[length] = FrequencyTable(
            table_entries["unit"].combine_chunks(), language_indices, frequencies
        )
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and confidence ``score`` from 0 to 1.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties are
    broken by language sort order. Each row is classified independently, regardless of its id.
    """
    classify_udf = make_text_udf(model.classify, "lang_pred string, score double")
    return (
        select_texts(docs)
        .select("doc_id", classify_udf("text").alias("guess"))
        .select("doc_id", "guess.*")
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return space-padded character n-grams (whole words for the word table) and their source word indices."""
    if length == _WORD_TABLE_INDEX:
        return words, np.arange(len(words))
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = to_buffers(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    char_offsets = utf8_char_offsets(data)
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - length + 1, 0)
    starts = concat_ranges(word_starts[:-1], counts)
    return substrings(
        data, char_offsets[starts], char_offsets[starts + length]
    ), np.repeat(np.arange(len(words)), counts)


def _count_ngrams(max_ngram: int, batch: pa.RecordBatch) -> list:
    words = split_unicode_words(batch["text"], digits=False)
    labels = batch["label"].dictionary_encode()
    label_codes, word_codes, counts = count_pairs(
        labels.indices.to_numpy()[offsets_to_parent_indices(words.offsets)], words.codes
    )
    count_tables = []
    for length in range(max_ngram + 1):
        ngrams, word_indices = _extract_ngrams(
            words.vocabulary.take(word_codes), length
        )
        occurrences = pa.table(
            {
                "label": label_codes[word_indices],
                "unit": ngrams,
                "count": counts[word_indices],
            }
        )
        ngram_counts = occurrences.group_by(
            ["label", "unit"], use_threads=False
        ).aggregate([("count", "sum")])
        count_tables.append(
            ngram_counts.append_column("length", pa.repeat(length, len(ngram_counts)))
        )
    combined = pa.concat_tables(count_tables)
    columns = [
        labels.dictionary.take(combined["label"]),
        combined["length"],
        combined["unit"],
        combined["count_sum"],
    ]
    return [column.combine_chunks() for column in columns]


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep the most frequent n-grams per language and length, using a histogram cutoff to avoid a full sort."""
    # Break count ties by hash bucket. The bucket that would exceed the limit is dropped entirely.
    bucketed = counts.withColumn(
        "band", col("count") * 64 + pmod(F.hash("unit"), lit(64))
    )
    window = Window.partitionBy("label", "length").orderBy(desc("band"))
    histogram = (
        bucketed.groupBy("label", "length", "band")
        .count()
        .withColumn("place", F.sum("count").over(window))
    )
    cutoffs = (
        histogram.filter(col("place") <= limit)
        .groupBy("label", "length")
        .agg(F.min("band").alias("cut"))
    )
    return (
        bucketed.join(broadcast(cutoffs), ["label", "length"])
        .filter("band >= cut")
        .select(*counts.columns)
    )
