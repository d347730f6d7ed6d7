"""Quality classifier using pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from casetrail.llm.batches import map_texts
from casetrail.llm.training import (
    MAX_TRAINING_ROWS,
    collect_examples,
    optimize_adam,
    labelled_texts,
    prior_logit,
    sigmoid,
)
from casetrail.llm.word_vectors import WordVectors
from casetrail.sources.scratch import scratch_scope

_STEPS, _RATE, _WEIGHT_DECAY = 2000, 0.01, 1e-4
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)

# Short texts carry little signal, so shrink features towards the median using this pseudocount.
_PRIOR_WORDS = 20


class Network:
    """Binary classifier with one hidden ReLU layer, trained on pooled vectors and their labels.

    Every fifth example is held out to calibrate the temperature. Unless the remaining examples
    include both classes, every text gets the smoothed positive rate (0.5 with no examples).
    """

    def __init__(
        self, pooled: np.ndarray, n_words: np.ndarray, labels: np.ndarray, hidden: int
    ):
        input_dim = pooled.shape[1]
        self._usual = np.zeros(input_dim)
        self._scale = 1.0
        self.temperature = 1.0
        self._inner = np.random.default_rng(0).normal(
            0, input_dim**-0.5, (input_dim, hidden)
        )
        self._inner_bias = np.zeros(hidden)
        self._outer = np.zeros(hidden)
        self._outer_bias = np.array([prior_logit(labels)])

        is_calibration = np.arange(1, len(labels) + 1) % _CALIBRATION_EVERY == 0
        if len(set(labels[~is_calibration])) == 2:
            self._usual = np.median(pooled, axis=0)
            self._scale = float(self._inputs(pooled, n_words).std()) or 1.0
            inputs = self._inputs(pooled, n_words)
            self._fit(inputs[~is_calibration], labels[~is_calibration])
            self._calibrate(inputs[is_calibration], labels[is_calibration])

    def probabilities(self, pooled: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits(self._inputs(pooled, n_words)) / self.temperature)

    def _inputs(self, pooled: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return (pooled - self._usual) * (
            n_words / (n_words + _PRIOR_WORDS) / self._scale
        )[:, None]

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds each row the same way regardless of the rest of the batch.
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs, self._inner) + self._inner_bias, 0
        )
        return (hidden * self._outer).sum(axis=1) + self._outer_bias

    def _fit(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
            hidden = np.maximum(inputs[batch] @ self._inner + self._inner_bias, 0)
            errors = (
                sigmoid(hidden @ self._outer + self._outer_bias) - labels[batch]
            ) / len(batch)
            hidden_errors = np.outer(errors, self._outer) * (hidden > 0)
            return [
                inputs[batch].T @ hidden_errors + _WEIGHT_DECAY * self._inner,
                hidden_errors.sum(axis=0),
                errors @ hidden + _WEIGHT_DECAY * self._outer,
                errors.sum(keepdims=True),
            ]

        parameters = [self._inner, self._inner_bias, self._outer, self._outer_bias]
        optimize_adam(parameters, compute_gradients, len(labels), _STEPS, _RATE)

    def _calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Choose the temperature by log loss, weakly regularized towards 1 for small samples."""
        margins = self._logits(inputs) * (2 * labels - 1)
        losses = np.logaddexp(0, -margins / _TEMPERATURES[:, None]).sum(axis=1)
        self.temperature = float(
            _TEMPERATURES[np.argmin(losses + np.log(_TEMPERATURES) ** 2)]
        )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Null texts and texts with no words get the score of the median feature vector.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(*self.vectors.pool(texts)))

        return map_texts(score_batch, text, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    hidden: int = 32,
) -> QualityModel:
    """Train word vectors on all `docs`, and the network on `labels` (`doc_id, label`).

    The network is trained on the driver, using at most `max_training_rows` labelled documents of
    about half a kilobyte each. See `labelled_texts` for how irregular labels are handled.
    """
    vectors = WordVectors(docs)

    def serialize_features(texts: pa.Array) -> pa.Array:
        rows = np.column_stack(vectors.pool(texts)).astype(np.float32)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    with scratch_scope():
        texts = labelled_texts(docs, labels, max_training_rows)
        data, targets = collect_examples(
            texts, map_texts(serialize_features, "text", "binary")
        )
    features = (
        data.reshape(-1).view(np.float32).reshape(len(targets), vectors.pooled_size + 1)
    )
    return QualityModel(
        vectors, Network(features[:, :-1], features[:, -1], targets, hidden)
    )
