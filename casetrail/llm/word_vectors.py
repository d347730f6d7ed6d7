"""Word embeddings built by random indexing (Kanerva et al. 2000), with per-text pooling.

Every word has a sparse random index vector. Its context vector is the sum of its neighbours' index
vectors across the corpus, so words with similar contexts get similar vectors in a single pass.
Words are hashed into a fixed number of buckets, which bounds the model size for any vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetrail.llm.batches import parent_indices, aggregate_counts
from casetrail.llm.words import to_numpy_mask, hash_words, make_word_splitter

_SHAPES = 4
_INDEX_SIGNS = (1, -1, 1, -1)
_CONTEXT_OFFSETS = (1, 2, 3)
_WORD_BATCH_SIZE = 8192


class RandomIndex:
    """Maps words to hash buckets and stores the non-zero positions of each bucket's index vector."""

    def __init__(self, buckets: int, dimensions: int):
        self.buckets = buckets
        self.dimensions = dimensions
        self._split = make_word_splitter(keep_signs=True)
        permutations = (
            np.random.default_rng(0).random((buckets, dimensions)).argsort(axis=1)
        )
        self._places = permutations[:, : len(_INDEX_SIGNS)].T.astype(
            np.int16, order="C"
        )

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket of each word and the offsets of the texts.

        Each word shape (non-alphabetic, title case, upper case, other) has its own bucket range.
        """
        distinct, indices, offsets = self._split(texts)
        conditions = [pc.invert(pc.utf8_is_alpha(distinct)), pc.utf8_is_title(distinct)]
        shapes = np.select(
            [to_numpy_mask(c) for c in [*conditions, pc.utf8_is_upper(distinct)]],
            [1, 2, 3],
        )
        bucket_offsets = (
            hash_words(distinct) % np.uint64(self.buckets // _SHAPES)
        ).astype(np.int64)
        return (shapes * (self.buckets // _SHAPES) + bucket_offsets)[indices], offsets

    def index_vectors(self) -> np.ndarray:
        vectors = np.zeros((self.buckets, self.dimensions))
        for positions, sign in zip(self._places, _INDEX_SIGNS):
            vectors[np.arange(self.buckets), positions] = sign
        return vectors

    def add_contexts(self, sums: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add neighbours' index vectors to `sums`, reversing the next word's to encode order."""
        words, offsets = self.look_up(batch["text"])
        same_text = np.diff(parent_indices(offsets)) == 0
        prev_words = words[:-1][same_text]
        next_words = words[1:][same_text]
        row_starts = next_words * self.dimensions
        row_ends = (prev_words + 1) * self.dimensions - 1
        for positions, sign in zip(self._places, _INDEX_SIGNS):
            np.add.at(sums, row_starts + positions[prev_words], sign)
            np.add.at(sums, row_ends - positions[next_words], sign)


class WordVectors:
    """Unit-norm embeddings trained on all `docs`, weighting context and index vectors equally."""

    def __init__(self, docs: DataFrame, buckets: int = 1 << 15, dimensions: int = 64):
        self._index = index = RandomIndex(buckets, dimensions)
        sums = aggregate_counts(
            docs.select("text"), index.add_contexts, buckets * dimensions
        )
        contexts = _l2_normalize(sums.reshape(buckets, dimensions).astype(float))
        # Subtract the mean: this shared component comes from frequent words and carries no signal.
        is_seen = contexts.any(axis=1)
        contexts[is_seen] -= contexts.sum(axis=0) / max(is_seen.sum(), 1)
        self.vectors = _l2_normalize(
            _l2_normalize(contexts) + _l2_normalize(index.index_vectors())
        ).astype(np.float32)
        self.pooled_size = 2 * dimensions + len(_CONTEXT_OFFSETS)

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled vector and word count of each text.

        The vector concatenates the mean and standard deviation of the word vectors with the mean
        cosine similarity at offsets of one, two and three words. Texts with no words yield zeros.
        """
        words, offsets = self._index.look_up(texts)
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for text_id in np.flatnonzero(np.diff(offsets)):
            pooled[text_id] = self._pool_one(
                words[offsets[text_id] : offsets[text_id + 1]]
            )
        return pooled, np.diff(offsets)

    def _pool_one(self, words: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.pooled_size)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            window = self.vectors.take(
                words[start : start + _WORD_BATCH_SIZE + _CONTEXT_OFFSETS[-1]], axis=0
            )
            batch = window[:_WORD_BATCH_SIZE]
            shifted = [
                window[offset : offset + len(batch)] for offset in _CONTEXT_OFFSETS
            ]
            cosines = [
                np.einsum("ij,ij", batch[: len(other)], other) for other in shifted
            ]
            sums += np.concatenate(
                [batch.sum(axis=0), np.einsum("ij,ij->j", batch, batch), cosines]
            )
        dim = self._index.dimensions
        sums /= len(words)
        sums[dim : 2 * dim] = np.sqrt(
            np.maximum(sums[dim : 2 * dim] - sums[:dim] ** 2, 0)
        )
        return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
