"""A toxicity classifier regularised with counterfactual logit pairing.

The model is a sparse logistic regression on word and stem features. Term frequencies are log-scaled and not
normalised by text length, so an insult isn't diluted by a long surrounding text.

Identity terms are frequent in abusive text, and a naive model learns to flag them. To counter this, each labelled
sentence with an identity term is paired with copies that use other terms, and the difference in their log odds is
penalised.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log, when, zeroifnull
from pyspark.sql.types import DoubleType, StructType

from loanloom.llm.arrays import (
    TokenizedTexts,
    count_pairs,
    split_unicode_words,
    offsets_to_parent_indices,
    lookup_indices,
    to_list_array,
)
from loanloom.llm.corpus import (
    sample_labelled_documents,
    map_texts,
    materialize_aggregate,
    make_text_udf,
    select_texts,
    sanitize_text,
)
from loanloom.llm.identity_terms import IDENTITY_CLASSES
from loanloom.operators.sizes import repartition_small_input
from loanloom.sources.scratch import materialize, temporary_tables

_STEM_LENGTHS = (5, 7)
# Minimum log-likelihood ratio (G-test of independence from the label) to select a feature: about p = 0.001.
_MIN_ASSOCIATION = 10.83
# The intercept is feature 0, so that it cancels in a pair. A large value makes its own penalty negligible.
_INTERCEPT_VALUE = 10.0
_SWAPS_PER_SENTENCE = 4

_EXAMPLE_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", DoubleType())
    .add("weight", DoubleType())
)


class _SparseEntries(NamedTuple):
    """The non-zero entries of a document-feature matrix, in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on the log term frequencies of ``features``. Stem features end in ``*``."""

    features: pa.Array
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        entries = _log_term_frequencies(texts, self.features)
        log_odds = self.intercept + np.bincount(
            entries.rows, self.weights[entries.features] * entries.values, len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 5.0,
    identity_classes: Sequence[Sequence[str]] = IDENTITY_CLASSES,
    max_documents: int = 30_000,
    max_features: int = 5_000,
    shrinkage: float = 0.1,
) -> ToxicityModel:
    """Train on up to ``max_documents`` from ``sample_labelled_documents``, where ``label`` is 1 if toxic, else 0.

    A sentence's counterfactuals together weigh ``counterfactual_weight`` times as much as a labelled document; 0
    disables them. ``shrinkage`` is the elastic-net penalty, in units of documents. Null labels and IDs are ignored.
    If no feature is predictive, every text scores the smoothed toxic base rate, which is 0.25 without labels.
    """
    with temporary_tables(docs.sparkSession):
        labels = labels.select("doc_id", col("label").cast("int"))
        sample = materialize_aggregate(
            sample_labelled_documents(docs, labels, max_documents)
        )
        n_docs, n_toxic, total_weight, toxic_weight = sample.agg(
            count("*"),
            *(
                zeroifnull(F.sum(F.expr(expr)))
                for expr in ("label", "weight", "label * weight")
            ),
        ).first()
        features = _select_toxic_features(sample, n_docs, n_toxic, max_features)
        if not len(features):
            return ToxicityModel(
                features,
                np.zeros(0),
                float(
                    np.log((toxic_weight + 0.5) / (total_weight - toxic_weight + 1.5))
                ),
            )

        build_examples = partial(
            _build_training_examples,
            features,
            IdentitySwapper(identity_classes),
            counterfactual_weight,
        )
        examples = materialize(map_texts(sample, build_examples, _EXAMPLE_SCHEMA))
        # Spark minimises the mean loss over all rows, pairs included, so the penalty is scaled to match.
        penalty = (
            shrinkage * total_weight / n_docs / examples.agg(F.sum("weight")).first()[0]
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=penalty,
            elasticNetParam=0.5,
            fitIntercept=False,
            standardization=False,
        )
        lr_model = (
            estimator.setMaxIter(80)
            .setTol(1e-7)
            .fit(examples.coalesce(1 + n_docs // 10_000))
        )

    intercept, *weights = lr_model.coefficients.toArray()
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features.take(nonzero),
        np.array(weights)[nonzero],
        float(intercept * _INTERCEPT_VALUE),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1. Null and empty texts use only the intercept."""
    return select_texts(docs).select(
        "doc_id", make_text_udf(model.score, "double")("text").alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return repartition_small_input(docs).filter(
        make_text_udf(model.score, "double")(sanitize_text()) < threshold
    )


class IdentitySwapper:
    """Generates counterfactual sentences by replacing identity terms with others from the same class."""

    def __init__(self, classes: Sequence[Sequence[str]]):
        self._others = {
            term: (*terms[i + 1 :], *terms[:i])
            for terms in classes
            for i, term in enumerate(terms)
        }
        self.pattern = r"\b(?:" + "|".join(map(re.escape, self._others)) + r")\b"

    def pairs(self, text: str) -> list[tuple[str, str]]:
        """Return lowercased (sentence, counterfactual) pairs. Replacements vary by sentence but are deterministic."""
        term_regex = re.compile(self.pattern)
        sentences = filter(
            term_regex.search, dict.fromkeys(re.split(r"[.!?\n]+", text.lower()))
        )
        return [
            (
                sentence,
                term_regex.sub(
                    partial(self._replacement, sum(sentence.encode()) + swap_index),
                    sentence,
                ),
            )
            for sentence in sentences
            for swap_index in range(_SWAPS_PER_SENTENCE)
        ]

    def _replacement(self, seed: int, match: re.Match) -> str:
        alternatives = self._others.get(match[0]) or [match[0]]
        return alternatives[seed % len(alternatives)]


def _word_features(words: TokenizedTexts) -> list[pa.Array]:
    """Return the features of each distinct word: the word itself and one prefix stem per stem length."""
    suffix = pa.scalar("*", words.vocabulary.type)
    separator = pa.scalar("", words.vocabulary.type)
    stems = (
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in _STEM_LENGTHS
    )
    return [
        words.vocabulary,
        *(pc.binary_join_element_wise(stem, suffix, separator) for stem in stems),
    ]


def _log_term_frequencies(texts: pa.Array, features: pa.Array) -> _SparseEntries:
    """Compute the log term frequency, ``1 + ln(count)``, of each of the ``features`` present in each text."""
    words = split_unicode_words(texts)
    return _log_term_frequencies_from_ids(
        words, lookup_indices(pa.concat_arrays(_word_features(words)), features)
    )


def _log_term_frequencies_from_ids(
    words: TokenizedTexts, feature_ids: np.ndarray
) -> _SparseEntries:
    """Compute log term frequencies given the feature ID of each ``_word_features`` entry, or -1 to skip it."""
    feature_ids = feature_ids.reshape(1 + len(_STEM_LENGTHS), -1)
    has_feature = (feature_ids >= 0).any(axis=0)[words.codes]
    rows = np.tile(
        offsets_to_parent_indices(words.offsets)[has_feature], len(feature_ids)
    )
    features = feature_ids[:, words.codes[has_feature]].ravel()
    rows, features, counts = count_pairs(rows[features >= 0], features[features >= 0])
    return _SparseEntries(rows, features, 1 + np.log(counts))


def _select_toxic_features(
    sample: DataFrame, n_docs: int, n_toxic: int, max_features: int
) -> pa.Array:
    """Select the features most significantly over-represented in toxic documents.

    Other features are excluded because they could only be exploited to hide abuse.
    """

    def count_features(batch: pa.RecordBatch) -> list:
        words = split_unicode_words(batch["text"])
        encoded_features = pa.concat_arrays(_word_features(words)).dictionary_encode()
        rows, codes, _ = _log_term_frequencies_from_ids(
            words, encoded_features.indices.to_numpy()
        )
        names = encoded_features.dictionary
        is_toxic = batch["label"].to_numpy()[rows] == 1
        return [
            names,
            np.bincount(codes, minlength=len(names)),
            np.bincount(codes[is_toxic], minlength=len(names)),
        ]

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    counts = map_texts(
        sample, count_features, "feature string, documents long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    toxic_freq = col("toxic")
    doc_freq = col("documents")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_docs - doc_freq
    )
    g_statistic = 2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_docs)))
    significant = counts.filter(
        (toxic_freq * n_docs > doc_freq * n_toxic) & (g_statistic >= _MIN_ASSOCIATION)
    )
    return (
        significant.orderBy(desc(g_statistic), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .combine_chunks()
    )


def _build_training_examples(
    features: pa.Array,
    swapper: IdentitySwapper,
    counterfactual_weight: float,
    batch: pa.RecordBatch,
) -> list:
    """Build one training row per document and two per counterfactual pair.

    Both rows of a pair hold its feature difference, one with each label. For a log-odds difference ``d``, their
    losses sum to ``2 ln(2 cosh(d / 2))``, a smooth approximation of ``|d|``, so the penalty needs no custom solver.
    """
    texts, weights = batch["text"], batch["weight"].to_numpy()
    identity_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, swapper.pattern, ignore_case=True)
    ).to_pylist()
    pairs = [
        (*pair, weights[i])
        for i in identity_rows
        for pair in swapper.pairs(texts[i].as_py())
        if counterfactual_weight
    ]
    pair_entries = [
        _log_term_frequencies(
            pa.array([pair[side] for pair in pairs], pa.string()), features
        )
        for side in (0, 1)
    ]
    pair_weights = (
        np.array([pair[2] for pair in pairs])
        * counterfactual_weight
        / _SWAPS_PER_SENTENCE
    )

    intercepts = _SparseEntries(
        np.arange(len(texts)),
        np.full(len(texts), -1),
        np.full(len(texts), _INTERCEPT_VALUE),
    )
    entries = [intercepts, _log_term_frequencies(texts, features)]
    for row_offset in (len(texts), len(texts) + len(pairs)):
        entries += [
            _SparseEntries(row_offset + side.rows, side.features, sign * side.values)
            for side, sign in zip(pair_entries, (1, -1))
        ]
    # Append an all-zero row so Spark doesn't discard the intercept as a constant column. Its loss is constant.
    labels = np.concatenate(
        [batch["label"], np.zeros(len(pairs)), np.ones(len(pairs)), [0]]
    )
    weights = np.concatenate([weights, pair_weights, pair_weights, [weights.sum()]])
    return [
        _to_sparse_vectors(entries, len(labels), len(features) + 1),
        labels,
        weights,
    ]


def _to_sparse_vectors(
    entries: list[_SparseEntries], n_rows: int, n_columns: int
) -> pa.StructArray:
    """Sum the entries into sparse vectors in Spark's ``VectorUDT`` layout. Feature -1 is the intercept."""
    rows, features, values = map(np.concatenate, zip(*entries))
    flat_indices, inverse = np.unique(
        rows * n_columns + features + 1, return_inverse=True
    )
    values = np.bincount(inverse, values)
    rows, columns = np.divmod(flat_indices[values != 0], n_columns)
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, n_columns, np.int32),
        "indices": to_list_array(columns.astype(np.int32), rows, n_rows),
        "values": to_list_array(values[values != 0], rows, n_rows),
    }
    return pa.record_batch(fields).to_struct_array()
