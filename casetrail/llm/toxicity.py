"""Toxicity classifier: a linear model over character n-grams, scaled by naive Bayes ratios.

Each feature is an n-gram count scaled by its log-count ratio between toxic and non-toxic texts
(Wang and Manning 2012). Logistic regression then learns the feature weights. Character n-grams
capture inflections and misspellings that a word list would miss.

Each text is split into overlapping passages and gets the maximum passage score, so benign content
cannot dilute a toxic passage and spurious matches do not accumulate over a long non-toxic text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from casetrail.llm.batches import (
    strings_to_bytes,
    decode_code_points,
    parent_indices,
    map_texts,
    aggregate_counts,
)
from casetrail.llm.training import (
    MAX_TRAINING_ROWS,
    collect_examples,
    optimize_adam,
    labelled_texts,
    prior_logit,
    sigmoid,
)
from casetrail.sources.scratch import scratch_scope

_BUCKET_BITS = 21
_MULTIPLIER = np.uint32(0x9E3779B1)
_STEPS, _RATE = 1500, 0.02

# Sliding window stride in characters. Each passage is two strides long.
_STRIDE = 512

# Cap n-gram counts at three, which fits in two bits. A higher cap lets a repeated line dominate.
_MAX_COUNT = 3

# Precision of the Gaussian prior (L2 penalty) on the weights. Its effect shrinks with more examples.
_PRIOR_PRECISION = 3.0

# A selected n-gram must be over four times likelier in toxic texts and statistically significant.
_MIN_RATIO, _MIN_G_STATISTIC = 1.5, 16.0

# Map non-alphanumeric ASCII characters to spaces.
_ASCII_NORMALIZATION_TABLE = np.array(
    [code if chr(code).isalnum() else 32 for code in range(128)], np.uint32
)


@dataclass(frozen=True)
class Ngrams:
    """Hashed character n-grams of lower-cased texts, padded with a space at each end."""

    lengths: Sequence[int]

    def find(self, texts: pa.Array, mask: np.ndarray | None = None) -> Iterator[tuple]:
        """Yield text indices, positions and buckets per n-gram length; `mask` filters buckets."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        codes = decode_code_points(strings_to_bytes(padded)[0])
        codes = np.where(
            codes < 128, _ASCII_NORMALIZATION_TABLE.take(codes, mode="clip"), codes
        )
        offsets = np.append(0, np.cumsum(pc.utf8_length(padded).to_numpy()))
        char_to_text = parent_indices(offsets)
        hashes = np.ones(len(codes) + 1, np.uint32)
        for length in range(1, max(self.lengths) + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[length - 1 :]
            ) * _MULTIPLIER
            if length in self.lengths:
                buckets = hashes >> (32 - _BUCKET_BITS)
                same_text = char_to_text[: len(buckets)] == char_to_text[length - 1 :]
                starts = np.flatnonzero(
                    same_text if mask is None else same_text & mask.take(buckets)
                )
                text_ids = char_to_text[starts]
                yield text_ids, starts - offsets[text_ids], buckets[starts]

    def count_by_label(self, sums: np.ndarray, batch: pa.RecordBatch) -> None:
        """Accumulate each text's capped n-gram counts into `sums`, by bucket and label."""
        matches = self.find(batch["text"])
        text_ids, buckets, counts = _count_pairs(
            (ids, buckets) for ids, _, buckets in matches
        )
        np.add.at(sums, 2 * buckets + batch["label"].to_numpy()[text_ids], counts)


def _count_pairs(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row, bucket) pairs and their counts, capped at `_MAX_COUNT`."""
    pairs = np.concatenate([rows << _BUCKET_BITS | buckets for rows, buckets in chunks])
    pairs.sort()
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(run_starts, append=len(pairs)).clip(max=_MAX_COUNT)
    pairs = pairs[run_starts]
    return pairs >> _BUCKET_BITS, pairs & ((1 << _BUCKET_BITS) - 1), counts


class Passages(NamedTuple):
    """Sparse passage-by-feature count matrix. Text `t` spans rows `offsets[t] : offsets[t + 1]`."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.features] * self.counts, self.offsets[-1]
        )


@dataclass(frozen=True)
class Features:
    """Discriminative hash buckets in ascending order, with their log-count ratios."""

    ngrams: Ngrams
    buckets: np.ndarray
    ratios: np.ndarray

    def passages(self, texts: pa.Array) -> Passages:
        mask = np.zeros(1 << _BUCKET_BITS, bool)
        mask[self.buckets] = True
        offsets = np.append(
            0, np.cumsum((pc.utf8_length(texts).to_numpy() + 1) // _STRIDE + 2)
        )
        rows, buckets, counts = _count_pairs(
            (offsets[text_ids] + positions // _STRIDE + shift, buckets)
            for text_ids, positions, buckets in self.ngrams.find(texts, mask)
            for shift in (0, 1)
        )
        return Passages(rows, np.searchsorted(self.buckets, buckets), counts, offsets)

    def examples(self, texts: pa.Array) -> pa.Array:
        """Encode each text's top passage by naive Bayes score, using two bits per feature count."""
        passages = self.passages(texts)
        row_to_text = parent_indices(passages.offsets)
        top_rows = np.lexsort((-passages.sums(self.ratios), row_to_text))[
            passages.offsets[:-1]
        ]
        is_top = np.isin(passages.rows, top_rows)
        rows = row_to_text[passages.rows[is_top]]
        cols = passages.features[is_top]
        counts = passages.counts[is_top]
        bits = np.zeros((len(texts), 2 * len(self.buckets)), bool)
        bits[rows, 2 * cols], bits[rows, 2 * cols + 1] = counts & 1, counts & 2
        return pa.array(
            [row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary()
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Texts with no selected n-grams, including empty and null ones, are scored by the bias alone.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            passages = self.features.passages(texts)
            scores = passages.sums(self.weights * self.features.ratios)
            return pa.array(
                sigmoid(np.maximum.reduceat(scores, passages.offsets[:-1]) + self.bias)
            )

        return map_texts(score_batch, text, "double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = 4096,
    lengths: Sequence[int] = (4, 5, 6),
) -> ToxicityModel:
    """Train on at most `max_training_rows` documents listed in `labels` (`doc_id, label`).

    Spark counts the n-grams. The weights are fitted on the driver, which collects two bits per
    document for each of the `max_features` most discriminative n-grams. If no n-gram is selected,
    every text scores the smoothed positive rate, which is 0.5 for an empty training set.
    See `labelled_texts` for how invalid and duplicate labels are handled.
    """
    ngrams = Ngrams(lengths)
    with scratch_scope():
        texts = labelled_texts(docs, labels, max_training_rows)
        counts = aggregate_counts(
            texts.select("label", "text"), ngrams.count_by_label, 2 << _BUCKET_BITS
        )
        features = Features(
            ngrams, *_select_features(counts.reshape(-1, 2), max_features)
        )
        bits, targets = collect_examples(
            texts, map_texts(features.examples, "text", "binary")
        )
    return ToxicityModel(features, *_fit(bits, features.ratios, targets))


def _select_features(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxicity by G-test, and their log-count ratios."""
    totals = counts.sum(axis=0)
    # Require more occurrences than a single toxic text can contribute.
    buckets = np.flatnonzero((counts[:, 1] > _MAX_COUNT) & totals.all())
    counts = counts[buckets]
    # Split the smoothing pseudocount in proportion to the label totals, so it favours neither.
    rates = (counts + totals / max(totals.sum(), 1)) / np.maximum(totals, 1)
    ratios = np.log(rates[:, 1] / rates[:, 0])
    ratio_mask = ratios >= _MIN_RATIO
    buckets = buckets[ratio_mask]
    counts = counts[ratio_mask]
    ratios = ratios[ratio_mask]

    g_statistic = 2 * (
        _log_likelihood(counts)
        + _log_likelihood(totals - counts)
        - _log_likelihood(totals)
    )
    selected = np.argsort(-g_statistic, kind="stable")[:max_features]
    selected = np.sort(selected[g_statistic[selected] >= _MIN_G_STATISTIC])
    return buckets[selected], ratios[selected]


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    proportions = np.maximum(counts, 1) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return (counts * np.log(proportions)).sum(axis=-1)


def _fit(
    bits: np.ndarray, ratios: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights; return the weights and bias."""
    weights = np.zeros(len(ratios))
    bias = np.array([prior_logit(labels)])

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        weights.clip(0, out=weights)
        is_set = np.unpackbits(bits[batch], axis=1, count=2 * len(ratios)).view(bool)
        rows, cols, bit = np.unravel_index(
            np.flatnonzero(is_set), (len(batch), len(ratios), 2)
        )
        values = ratios[cols] * (1 << bit)
        logits = np.bincount(rows, weights[cols] * values, len(batch)) + bias
        errors = (sigmoid(logits) - labels[batch]) / len(batch)
        gradient = np.bincount(cols, errors[rows] * values, len(ratios))
        return [
            gradient + _PRIOR_PRECISION / len(labels) * weights,
            errors.sum(keepdims=True),
        ]

    if len(ratios):
        optimize_adam([weights, bias], compute_gradients, len(labels), _STEPS, _RATE)
    return weights.clip(0), float(bias[0])
