"""Load a SentencePiece model file into lookup tables for Viterbi search."""

import os
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

WORD_MARK = "▁"
NO_PIECE = -1

_PIECE_TYPES = ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2_097_143


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory` (default: environment variable TOKENIZER_DIR)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a unigram or BPE model, with word boundary markers replaced by spaces.

    `symbols` are the user-defined pieces, which are never split or merged. `normalizer` holds the
    serialized model, and is set only if the model normalizes text.
    """

    ids: dict[str, int]
    symbols: dict[str, int]
    scores: np.ndarray
    spellings: list[bytes]
    unknown: int
    byte_ids: np.ndarray | None
    is_bpe: bool
    adds_space: bool
    normalizer: bytes | None


def read_piece_model(path: str | Path) -> PieceModel:
    """Parse a model file. Only the driver reads the file; tasks receive the parsed model."""
    content = Path(path).read_bytes()
    proto = ModelProto.FromString(content)
    model_type = proto.trainer_spec.model_type
    normalizer_spec = proto.normalizer_spec
    ids_by_type = defaultdict(dict)
    for piece_id, piece in enumerate(proto.pieces):
        ids_by_type[piece.type][piece.piece.replace(WORD_MARK, " ")] = piece_id
    whitespace_as_suffix = proto.trainer_spec.treat_whitespace_as_suffix
    if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE) or whitespace_as_suffix:
        raise ValueError(
            "Only unigram and BPE models that mark the starts of words are read."
        )

    ids = ids_by_type[_PIECE_TYPES.NORMAL]
    symbols = ids_by_type[_PIECE_TYPES.USER_DEFINED]
    byte_ids = [
        piece_id for _, piece_id in sorted(ids_by_type[_PIECE_TYPES.BYTE].items())
    ]
    (unknown_id,) = ids_by_type[_PIECE_TYPES.UNKNOWN].values()
    id_to_bytes = {
        piece_id: piece.encode() for piece, piece_id in (ids | symbols).items()
    }
    id_to_bytes |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    id_to_bytes[unknown_id] = proto.trainer_spec.unk_surface.encode()
    scores = np.array([piece.score for piece in proto.pieces])
    scores[unknown_id] = scores.min() - _UNKNOWN_PENALTY
    normalizes = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        ids=ids,
        symbols=symbols,
        scores=scores,
        spellings=[id_to_bytes.get(piece_id, b"") for piece_id in range(len(scores))],
        unknown=unknown_id,
        byte_ids=np.array(byte_ids, np.int32) if byte_ids else None,
        is_bpe=model_type == TrainerSpec.BPE,
        adds_space=normalizer_spec.add_dummy_prefix,
        normalizer=content if normalizes else None,
    )


class Lattice:
    """Finds the pieces ending at each character: the longest match, then its `shorter` suffixes."""

    def __init__(self, model: PieceModel):
        self._unknown = model.unknown
        self.lengths = np.ones(len(model.scores), np.int32)
        self.shorter = np.full(len(model.scores), NO_PIECE, np.int32)
        nodes, edges = {"": -1}, []
        for piece, piece_id in model.ids.items():
            self.lengths[piece_id] = len(piece)
            for start in reversed(range(len(piece))):
                if piece[start:] not in nodes:
                    nodes[piece[start:]] = len(edges)
                    edges.append(
                        _edge_key(nodes[piece[start + 1 :]], ord(piece[start]))
                    )
                if start and (piece[start:] in model.ids or start == len(piece) - 1):
                    self.shorter[piece_id] = model.ids.get(piece[start:], model.unknown)
        self._edges = pd.Index(edges, np.int64)
        self._pieces = np.array(
            [model.ids.get(suffix, NO_PIECE) for suffix in nodes if suffix]
        )

    def longest_pieces(
        self, code_points: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Find the longest piece ending at each character within its run, using a reversed trie."""
        longest = np.full(len(code_points), self._unknown, np.int32)
        ends = np.arange(len(code_points))
        nodes, depth = np.full(len(code_points), -1), 0
        while ends.size:
            nodes = self._edges.get_indexer(_edge_key(nodes, code_points[ends - depth]))
            pieces = np.where(nodes >= 0, self._pieces[nodes], NO_PIECE)
            matched = np.flatnonzero(pieces != NO_PIECE)
            longest[ends[matched]] = pieces[matched]
            active = np.flatnonzero((nodes >= 0) & ~is_run_start[ends - depth])
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1
        return longest


def _edge_key(node, code_point):
    return node * 0x110000 + code_point


class UnigramScorer:
    """Scores each piece by its log-probability, independent of the previous piece."""

    has_one_path = False

    def __init__(self, model: PieceModel):
        self._scores = model.scores

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class BpeMergeScorer:
    """Scores a pair of pieces 0 if BPE encodes their concatenation as that pair, otherwise -inf.

    BPE scores are merge ranks, so summing them is meaningless. However, a sequence is a valid BPE
    encoding if and only if every adjacent pair is. The only path with a finite score is therefore
    the model's own encoding.
    """

    has_one_path = True

    def __init__(self, model: PieceModel):
        self._size = len(model.scores)
        shape = (self._size, max(map(len, model.ids)))
        # Per piece and merge step: the first and last symbols, and the score of the next merge.
        self._first, self._last = np.full((2, *shape), model.unknown, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._can_be_made = np.ones(self._size, bool)
        merges = {}
        for piece, piece_id in model.ids.items():
            self._trace(model, piece_id, list(piece))
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in model.ids and right in model.ids:
                    merges[model.ids[left] * self._size + model.ids[right]] = (
                        model.scores[piece_id]
                    )
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)
        self._remembered = None

    def _trace(self, model: PieceModel, piece_id: int, symbols: list[str]) -> None:
        for step in range(len(symbols)):
            self._first[piece_id, step] = model.ids.get(symbols[0], model.unknown)
            self._last[piece_id, step] = model.ids.get(symbols[-1], model.unknown)
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            scores = {
                i: model.scores[model.ids[pair]]
                for i, pair in pairs
                if pair in model.ids
            }
            if not scores:
                break
            best_pos = max(scores, key=scores.get)
            self._next_score[piece_id, step] = scores[best_pos]
            symbols[best_pos : best_pos + 2] = [
                symbols[best_pos] + symbols[best_pos + 1]
            ]
        self._can_be_made[piece_id] = len(symbols) == 1

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = (before.astype(np.int64) + 1) * self._size + pieces
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if misses.size:
            entries[misses] = pairs[misses] * 2 + self._stay_apart(
                before[misses], pieces[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return np.where(entries & 1, 0.0, -np.inf)

    def _stay_apart(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        is_valid = self._can_be_made[pieces]
        rows = np.flatnonzero(is_valid & (before != NO_PIECE))
        left_step, right_step = np.zeros((2, len(rows)), np.int64)
        while rows.size:
            left = (before[rows], left_step)
            right = (pieces[rows], right_step)
            boundary_pair = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            boundary_score = self._merge_scores[self._merges.get_indexer(boundary_pair)]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[rows[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            rows = rows[active]
        return is_valid
