"""Streaming Viterbi search for the best subword segmentation, vectorized across character runs."""

import functools
from collections import deque
from collections.abc import Callable

import numpy as np

from casetrail.llm.piece_model import NO_PIECE, Lattice, BpeMergeScorer, UnigramScorer

# Longer runs are decoded individually: they are rare, and vectorizing over a few lanes is slower.
_MAX_LANE_LENGTH = 256


class StreamingViterbi:
    """Viterbi decoder that advances all runs one character at a time, with one array lane per run.

    Lookback is bounded by the maximum piece length, so scores are kept only for a window of that
    many boundaries, and every surviving path ends in that window. Once the survivors' backpointers
    converge on one boundary, the preceding pieces are committed and their state is released.
    """

    def __init__(
        self,
        lattice: Lattice,
        scorer: UnigramScorer | BpeMergeScorer,
        codes: np.ndarray,
        offsets: np.ndarray,
    ):
        self._lattice, self._gains = lattice, scorer
        is_run_start = np.zeros(len(codes), bool)
        is_run_start[offsets[:-1]] = True
        self._longest = lattice.longest_pieces(codes, is_run_start)
        self._chosen = np.full(len(codes), NO_PIECE, np.int32)

        # Sort runs by descending length so the active lanes always form a prefix of the arrays.
        order = np.argsort(-np.diff(offsets), kind="stable")
        long_runs, order = np.split(
            order, [np.count_nonzero(np.diff(offsets) > _MAX_LANE_LENGTH)]
        )
        self._long_runs = [slice(offsets[run], offsets[run + 1]) for run in long_runs]
        self._starts = offsets[order]
        self._sizes = np.diff(offsets)[order]
        self._width = int(lattice.lengths.max())
        self._scores = np.zeros((self._width, len(order)))
        self._last_pieces = np.full((self._width, len(order)), NO_PIECE, np.int32)
        self._backpointers: dict[int, np.ndarray] = {}
        self._committed = np.zeros(len(order), np.int64)
        self.most_retained = 0

    def run(self) -> np.ndarray:
        """Return the best-path piece ending at each character, or `NO_PIECE` if there is none."""
        active_lane_counts = np.cumsum(np.bincount(self._sizes)[::-1])[::-1]
        last_boundary = len(active_lane_counts) - 1
        next_commit = 2 * self._width
        for boundary in range(1, last_boundary + 1):
            self._advance(boundary, active_lane_counts[boundary])
            if boundary in (next_commit, last_boundary):
                self._commit(boundary)
                # Back off by the backlog size to keep the search linear when paths do not converge.
                next_commit = boundary + max(2 * self._width, len(self._backpointers))

        score_fn = functools.cache(
            lambda *pair: float(self._gains(*np.array(pair)[:, None])[0])
        )
        for run in self._long_runs:
            self._run_alone(self._longest[run], self._chosen[run], score_fn)
        return self._chosen

    def _advance(self, boundary: int, n_lanes: int) -> None:
        best_scores = np.full(n_lanes, -np.inf)
        pieces = self._longest[self._starts[:n_lanes] + (boundary - 1)]
        lanes = np.arange(n_lanes)
        best_pieces = pieces.copy()
        while lanes.size:
            prev_index = (boundary - self._lattice.lengths[pieces]) % self._width, lanes
            scores = self._scores[prev_index] + self._gains(
                self._last_pieces[prev_index], pieces
            )
            is_better = scores > best_scores[lanes]
            improved = lanes[is_better]
            best_scores[improved], best_pieces[improved] = (
                scores[is_better],
                pieces[is_better],
            )
            pieces = self._lattice.shorter[pieces]
            has_candidate = (pieces != NO_PIECE) & ~(
                is_better & self._gains.has_one_path
            )
            lanes = lanes[has_candidate]
            pieces = pieces[has_candidate]
        self._scores[boundary % self._width, :n_lanes] = best_scores
        self._last_pieces[boundary % self._width, :n_lanes] = best_pieces
        self._backpointers[boundary] = best_pieces

    def _commit(self, boundary: int) -> None:
        """Backtrack all surviving paths and commit the pieces before their convergence point."""
        self.most_retained = max(self.most_retained, len(self._backpointers))
        base = min(self._backpointers) - 1
        sizes = self._sizes[: len(self._backpointers[base + 1])]
        committed = self._committed[: len(sizes)].copy()
        boundaries = np.arange(base, boundary + 1)[:, None]
        is_active = sizes > boundary
        is_on_path = (boundaries == sizes) | (
            is_active & (boundaries > boundary - self._width)
        )
        path_counts = np.where(is_active, self._width, 1)

        for end in range(boundary, base, -1):
            lanes = np.flatnonzero(is_on_path[end - base] & (committed < end))
            pieces = self._backpointers[end][lanes]
            is_converged = path_counts[lanes] == 1
            converged_lanes = lanes[is_converged]
            self._chosen[self._starts[converged_lanes] + (end - 1)] = pieces[
                is_converged
            ]
            self._committed[converged_lanes] = np.maximum(
                self._committed[converged_lanes], end
            )
            prev_index = end - base - self._lattice.lengths[pieces], lanes
            path_counts[lanes] -= is_on_path[prev_index]
            is_on_path[prev_index] = True

        min_committed = self._committed[: len(sizes)][is_active].min(initial=boundary)
        for end in range(base + 1, min_committed + 1):
            del self._backpointers[end]

    def _run_alone(
        self, longest_pieces: np.ndarray, out: np.ndarray, score_fn: Callable
    ) -> None:
        """Decode a single run into `out`. `backpointers` starts at the last committed boundary."""
        get_length = self._lattice.lengths.item
        get_shorter = self._lattice.shorter.item
        scores = deque([0.0], self._width)
        backpointers = [NO_PIECE]
        committed, commit_threshold = 0, 2 * self._width
        for boundary, piece in enumerate(map(int, longest_pieces), start=1):
            best_score, best_piece = -np.inf, piece
            while piece != NO_PIECE:
                score = scores[-get_length(piece)] + score_fn(
                    backpointers[-get_length(piece)], piece
                )
                if score > best_score:
                    best_score, best_piece = score, piece
                piece = get_shorter(piece)
            scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) < commit_threshold and boundary < len(longest_pieces):
                continue

            self.most_retained = max(self.most_retained, len(backpointers))
            n_survivors = 1 if boundary == len(longest_pieces) else self._width
            ends = set(range(len(backpointers) - n_survivors, len(backpointers)))
            while len(ends) > 1:
                ends.remove(end := max(ends))
                ends.add(end - get_length(backpointers[end]))
            converged_at = end = ends.pop()
            while end:
                out[committed + end - 1] = backpointers[end]
                end -= get_length(backpointers[end])
            del backpointers[:converged_at]
            committed = committed + converged_at
            commit_threshold = 2 * len(backpointers)
