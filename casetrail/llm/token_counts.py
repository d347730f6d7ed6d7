"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is a trie with failure links (LinMaxMatch, Song et al. 2021). On a mismatch, the
failure link points to the node for the suffix that remains after popping the longest matching
pieces, and the number of popped pieces is stored with the link. Each character is read only once.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetrail.llm.batches import map_texts
from casetrail.llm.piece_model import PieceModel
from casetrail.llm.words import make_word_splitter

_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, -1
_COUNTS = ("n_words", "n_tokens", "n_unknown")


class WordPieceCounter:
    """LinMaxMatch automaton built from word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._add(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._add(_INSIDE_WORD, piece) for piece in continuation_pieces if piece
        }
        self._links, self._popped = [_DEAD_END] * len(self._children), [0] * len(
            self._children
        )

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._links[node], self._popped[node] = self._fail(
                        parent, character
                    )
                queue.append(node)

    @classmethod
    def from_vocabulary(
        cls, path: str | Path, prefix: str = "##"
    ) -> "WordPieceCounter":
        """Load a vocabulary with one piece per line; continuation pieces start with `prefix`."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return cls(
            pieces, (p.removeprefix(prefix) for p in pieces if p.startswith(prefix))
        )

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> "WordPieceCounter":
        """Build from a SentencePiece vocabulary. Single-character pieces may also start a word."""
        initial_pieces = (
            p.removeprefix(" ") for p in model.ids if p.startswith(" ") or len(p) == 1
        )
        return cls(
            initial_pieces, (piece for piece in model.ids if not piece.startswith(" "))
        )

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches; return the next node and pop count."""
        n_popped = 0
        while True:
            node, n_popped = self._links[node], n_popped + self._popped[node]
            if node == _DEAD_END:
                return _DEAD_END, 0
            if character in self._children[node]:
                return self._children[node][character], n_popped

    def count(self, word: str) -> int:
        """Count the longest-match-first pieces in `word`; return 0 if it cannot be tokenized."""
        children = self._children
        links = self._links
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                node, n_pieces = links[node], n_pieces + pop_counts[node]
                if node == _DEAD_END:
                    return 0
            node = child
        while node > _INSIDE_WORD:
            node, n_pieces = links[node], n_pieces + pop_counts[node]
        return n_pieces if node == _INSIDE_WORD else 0


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return `doc_id, n_words, n_tokens, n_unknown` for each row of `docs`, including duplicates.

    A word is a run of letters, a run of digits, or any other non-whitespace character. Case is
    preserved and word length is unlimited. A word that cannot be tokenized is one unknown token.
    Null and empty texts have zero counts. No shuffle is required.
    """
    split_words = make_word_splitter(keep_signs=True)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        unique_words = words.distinct.to_numpy(zero_copy_only=False)
        n_pieces = np.fromiter(
            map(counter.count, unique_words), np.int64, len(unique_words)
        )

        def sum_by_text(per_word: np.ndarray) -> np.ndarray:
            return np.diff(
                np.append(0, np.cumsum(per_word[words.indices]))[words.offsets]
            )

        counts = [
            np.diff(words.offsets),
            sum_by_text(np.maximum(n_pieces, 1)),
            sum_by_text(n_pieces == 0),
        ]
        return pa.StructArray.from_arrays(counts, _COUNTS)

    counts = map_texts(
        count_batch, "text", ", ".join(f"{name} bigint" for name in _COUNTS)
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
