"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from casetrail.llm.batches import sanitize_text
from casetrail.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000

_DRAWS = 1 << 62
_BATCH_ROWS = 256


def is_held_out(
    doc_id: Column | str = "doc_id", n_folds: int = 4, fold: int = 2
) -> Column:
    """Flag documents in the evaluation fold, by the CRC-32 of the id. Null ids are not held out."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the lowest `doc_id` hashes, independent of partitioning."""
    id_hash = pmod(xxhash64("doc_id"), lit(_DRAWS))
    # Pre-filter so the final top-k step does not receive `size` rows from every partition.
    fraction = min((2 * size + 100) / max(df.count(), 1), 1.0)
    return (
        df.where(id_hash <= int(fraction * _DRAWS))
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id, label, text` for up to `max_rows` documents in `labels` (`doc_id, label`).

    Null ids and labels other than 0 and 1 are ignored. Ids are deduplicated by taking the maximum
    label and text. The bounded id sample is broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(sample_by_id(matched_labels, max_rows))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    return materialize(texts.agg(F.max(sanitize_text("text")).alias("text")))


def collect_examples(
    texts: DataFrame, features: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a byte matrix of `features` (one row per text) and the labels, sorted by `doc_id`."""
    table = (
        texts.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    data = np.frombuffer(b"".join(table["features"].to_pylist()), np.uint8)
    return (
        data.reshape(len(table), len(data) // max(len(table), 1)),
        table["label"].to_numpy(),
    )


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1 with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_examples: int,
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam. `gradient_fn` receives each mini-batch's indices."""
    rng = np.random.default_rng(0)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, n_steps + 1):
        batch = rng.integers(n_examples, size=_BATCH_ROWS)
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (mean, mean_sq) in zip(
            parameters, gradient_fn(batch), moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            parameter -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
