"""Streaming Viterbi search for the best segmentation of a text into vocabulary pieces.

Paths can only be extended from a sliding window of recent boundaries, whose size is the maximum piece length. Once the
backpointers of all those boundaries converge, the ids up to the convergence point are final, so they are emitted and
discarded. Memory use depends on that window and the span over which paths still diverge, not on the text length.

A unigram model scores a path by summing its piece scores. BPE has no such additive score, but a sequence is valid BPE
output if and only if every adjacent pair, when encoded on its own, yields the same two pieces. Allowing only these
transitions leaves a single path to each boundary, which is the one BPE merging would produce.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick

from gistmill.llm.memo import BoundedCache

_PAIR_CACHE_SIZE = 500_000

# Sentinel id for the predecessor of the first piece.
_START = -1


class Piece(NamedTuple):
    """A vocabulary entry. When comparing merges or paths, the higher score is preferred."""

    id: int
    score: float


class StreamingViterbi:
    """Viterbi search over a single vocabulary. Every character of the input text must itself be a piece."""

    def __init__(self, pieces: Mapping[str, Piece], by_merges: bool) -> None:
        self._longest = max(map(len, pieces))
        self._ids = max(piece.id for piece in pieces.values()) + 1
        self._by_merges = by_merges
        checker = _BpeMergeChecker(pieces)
        self._may_follow = BoundedCache(
            lambda pair: checker.may_follow(*divmod(pair, self._ids)), _PAIR_CACHE_SIZE
        )
        self._matches = ahocorasick.Automaton()
        for text, piece in pieces.items():
            self._matches.add_word(text, (piece.score, piece.id, len(text)))
        self._matches.make_automaton()

    def search(self, text: str) -> Iterator[list[int]]:
        """Yield the piece ids of the best path in chunks, as soon as each chunk is known to be final."""
        # For each boundary since the last commit: the best path's score, and the id and length of its last piece.
        paths = [(0.0, _START, 0)]
        prev_end = -1
        check_threshold = 2 * self._longest
        by_merges = self._by_merges
        may_follow = self._may_follow
        num_ids = self._ids
        for match_end, match in self._matches.iter(text):
            if by_merges:
                if (
                    match_end == prev_end
                    or not may_follow[paths[-match[2]][1] * num_ids + match[1]]
                ):
                    continue
            else:
                score, piece_id, length = match
                current_best = paths.pop() if match_end == prev_end else ()
                match = max(current_best, (paths[-length][0] + score, piece_id, length))
            if len(paths) > check_threshold:
                convergence_point = self._meeting_point(paths)
                yield _backtrack_ids(paths, convergence_point)
                del paths[:convergence_point]
                # Waiting until the buffer doubles keeps the checks linear overall, even if paths diverge for long.
                check_threshold = 2 * len(paths)
            paths.append(match)
            prev_end = match_end
        yield _backtrack_ids(paths, len(paths) - 1)

    def _meeting_point(self, paths: list[tuple]) -> int:
        """Return the convergence point: the last boundary shared by the paths to all boundaries in the window."""
        frontier = set(range(len(paths) - self._longest, len(paths)))
        while len(frontier) > 1:
            latest = max(frontier)
            frontier.remove(latest)
            frontier.add(latest - paths[latest][2])
        return frontier.pop()


def _backtrack_ids(paths: list[tuple], boundary: int) -> list[int]:
    ids = []
    while boundary:
        _, piece_id, length = paths[boundary]
        ids.append(piece_id)
        boundary -= length
    return ids[::-1]


class _BpeMergeChecker:
    """Check which pieces can be adjacent in BPE output. BPE applies the highest-scoring merge, leftmost on ties."""

    def __init__(self, pieces: Mapping[str, Piece]) -> None:
        self._scores = {text: piece.score for text, piece in pieces.items()}
        self._texts = {piece.id: text for text, piece in pieces.items()}
        self._history = BoundedCache(self._replay, len(pieces) + 1)

    def may_follow(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in order, and return False if a merge across their boundary takes priority."""
        right = self._history[right_id]
        if left_id == _START or not right:
            return bool(right)
        left = self._history[left_id]
        left_step = 0
        right_step = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left[left_step],
                right[right_step],
            )
            cross_score = self._scores.get(tail + head, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _replay(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per step, or an empty list for an unreachable piece."""
        symbols, steps = list(self._texts[piece_id]), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return [] if scores else steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
