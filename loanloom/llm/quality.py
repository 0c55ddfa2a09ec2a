"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features approximate the Gaussian kernel. This makes the fit linear, so each task accumulates the
normal equations for its partition and only one small system is solved. All labelled rows are used, without sampling.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from loanloom.llm.arrays import (
    byte_class,
    code_points,
    count_pairs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)
from loanloom.llm.corpus import map_batches, make_text_udf, select_texts
from loanloom.operators.joins import prefilter_by_keys
from loanloom.sources.scratch import materialize, temporary_tables

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "word_concentration",
    "doubled_words",
    "log_line_words",
    "distinct_lines",
    "finished_lines",
    "capitals",
    "other_letters",
    "digits",
    "spaces",
    "prose_punctuation",
    "symbols",
)

_WORD_BYTES = byte_class(rb"\S")
_LINE_BYTES = byte_class(rb"[^\r\n]")
_CAPITAL, _LETTER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)

# Labelled rows are hashed into this many folds. One fold is held out of the ridge fit for calibration.
_CALIBRATION_FOLDS = 5
# Bin width for ridge scores. Binning before the isotonic fit bounds its memory use.
_CALIBRATION_STEP = 0.001


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:?'\"()-’“”«»、。，":
        return _PUNCTUATION
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


# Class lookup table for the Basic Multilingual Plane. Higher code points are clipped to the last entry, a symbol.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(2**16)], np.uint8
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTICS`` per text. All non-log values are ratios; an empty text gives all zeros."""

    def sum_by_doc(
        doc_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts))

    words = split_words(texts, _WORD_BYTES)
    word_doc_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    term_doc_indices, _, term_counts = count_pairs(word_doc_indices, words.codes)
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        word_doc_indices[1:] == word_doc_indices[:-1]
    )

    lines = split_words(texts, _LINE_BYTES)
    line_doc_indices = offsets_to_parent_indices(lines.offsets)
    n_lines = np.maximum(np.diff(lines.offsets), 1)
    has_end_punctuation = pc.match_substring_regex(
        lines.vocabulary, r"[.?!。][\"')”]?\s*$"
    ).to_numpy(zero_copy_only=False)

    n_characters = pc.utf8_length(texts).to_numpy()
    char_classes = _CHARACTER_CLASSES.take(
        code_points("".join(texts.to_pylist())), mode="clip"
    )
    class_counts = np.bincount(
        offsets_to_parent_indices(lengths_to_offsets(n_characters)) * len(_KINDS)
        + char_classes,
        None,
        len(texts) * len(_KINDS),
    )
    return np.column_stack(
        [
            np.log1p(sum_by_doc(word_doc_indices)),
            np.log1p(sum_by_doc(word_doc_indices, word_lengths) / n_words),
            sum_by_doc(word_doc_indices, word_lengths <= 3) / n_words,
            sum_by_doc(term_doc_indices) / n_words,
            sum_by_doc(term_doc_indices, term_counts * (term_counts - 1)) / n_words**2,
            sum_by_doc(word_doc_indices[1:], repeats_previous) / n_words,
            np.log1p(sum_by_doc(word_doc_indices) / n_lines),
            sum_by_doc(count_pairs(line_doc_indices, lines.codes)[0]) / n_lines,
            sum_by_doc(line_doc_indices, has_end_punctuation[lines.codes]) / n_lines,
            class_counts.reshape(-1, len(_KINDS))
            / np.maximum(n_characters, 1)[:, None],
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate ``exp(-d**2 / 2)``, for distance ``d`` in units of ``scale``."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), n_features // 2))
            / scale[:, None],
        )

    @property
    def count(self) -> int:
        return 2 * self.frequencies.shape[1]

    def of(self, statistics: np.ndarray) -> np.ndarray:
        phases = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to mean-centred labels, with a piecewise linear calibration curve."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    knots: tuple[float, ...] = (0.0, 1.0)
    probabilities: tuple[float, ...] = (0.0, 1.0)

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.mean_label + self.features.of(statistics) @ self.weights

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                self.ridge_scores(document_statistics(texts)),
                self.knots,
                self.probabilities,
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 6.0,
    ridge: float = 0.03,
    seed: int = 1,
) -> QualityModel:
    """Train on ``label`` (0 or 1) from ``labels``, joined on ``doc_id``. ``bandwidth`` is in standard deviations.

    Null labels and ids are ignored, and an id with both labels counts as 1. With no labelled documents, every text
    scores 0.5. Unless the calibration set contains both labels, scores are clipped but not calibrated.
    """
    labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("double")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    statistics_udf = make_text_udf(
        lambda texts: _to_lists(document_statistics(texts)), "array<double>"
    )
    with temporary_tables(docs.sparkSession):
        # A small label set prefilters the scan. With a large one, the join shuffles statistics instead of full text.
        texts = prefilter_by_keys(select_texts(docs), labels, ["doc_id"])
        labelled_df = materialize(
            texts.select("doc_id", statistics_udf("text").alias("statistics")).join(
                labels, "doc_id"
            )
        )
        is_holdout = pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
        model = _fit_ridge(
            labelled_df.filter(~is_holdout), n_features, bandwidth, ridge, seed
        )
        return _calibrate(model, labelled_df.filter(is_holdout))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1. Null and empty texts score the same."""
    return select_texts(docs).select(
        "doc_id", make_text_udf(model.score, "double")("text").alias("score")
    )


def isotonic_fit(bins: list[tuple[float, float, float]]) -> list[tuple[float, float]]:
    """Run pool adjacent violators on score-ordered (score sum, label sum, count) bins and return each pool's means."""
    merged: list[np.ndarray] = []
    for pool in map(np.array, bins):
        while merged and merged[-1][1] * pool[2] >= pool[1] * merged[-1][2]:
            pool = pool + merged.pop()
        merged.append(pool)
    return [
        (float(score_sum / count), float(label_sum / count))
        for score_sum, label_sum, count in merged
    ]


def _fit_ridge(
    train_df: DataFrame, n_features: int, bandwidth: float, ridge: float, seed: int
) -> QualityModel:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    means, stddevs, mean_label = train_df.agg(
        array(*(zeroifnull(avg(column)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(0.01)) for column in columns)),
        coalesce(avg("label"), lit(0.5)),
    ).first()
    features = FourierFeatures.draw(
        np.array(means), bandwidth * np.array(stddevs), n_features, seed
    )

    partial_sums = map_batches(
        train_df,
        partial(_normal_equations, features, mean_label),
        "cell long, value double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((features.count + 1, features.count + 1))
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    gram = upper + np.triu(upper, 1).T
    weights = np.linalg.solve(
        gram[:-1, :-1] + ridge * np.eye(features.count), gram[:-1, -1]
    )
    return QualityModel(features, mean_label, weights)


def _normal_equations(
    features: FourierFeatures, mean_label: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the upper triangle of one partition's Gram matrix over the features and the centred label."""
    gram = np.zeros((features.count + 1, features.count + 1))
    for batch in batches:
        design = np.column_stack(
            [
                features.of(_to_matrix(batch["statistics"])),
                batch["label"].to_numpy() - mean_label,
            ]
        )
        gram += design.T @ design
    flat_indices = np.flatnonzero(np.triu(gram))
    yield [flat_indices, gram.flat[flat_indices]]


def _calibrate(model: QualityModel, holdout_df: DataFrame) -> QualityModel:
    def compute_ridge_scores(statistics: pa.Array) -> pa.Array:
        return pa.array(model.ridge_scores(_to_matrix(statistics)).clip(-1, 2))

    scored_df = holdout_df.select(
        arrow_udf(compute_ridge_scores, "double")("statistics").alias("score"), "label"
    )
    score_bin = floor(col("score") / _CALIBRATION_STEP)
    bin_totals = scored_df.groupBy(score_bin).agg(
        F.sum("score"), F.sum("label"), F.count("*")
    )
    points = isotonic_fit([row[1:] for row in sorted(bin_totals.collect())])
    if len(points) < 2:
        return model
    knots, probabilities = zip(*points)
    return replace(model, knots=knots, probabilities=probabilities)


def _to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
