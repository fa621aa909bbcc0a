"""Streaming Viterbi over the pieces of a SentencePiece vocabulary.

The search keeps a window of the positions from which a piece can still be extended, bounded by the
longest piece, and the best path to each. Whenever all those paths share a boundary, the pieces
before it are final and are committed. The remaining state depends only on the few uncommitted
characters, so each transition is computed once, cached, and looked up for many streams at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import chain, pairwise, takewhile
from sys import intern
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of transitions to cache, at about 120 bytes each, before the cache is cleared.
MAX_STEPS = 2**19
# A unigram model scores an unknown character this far below its rarest piece.
_UNKNOWN_PENALTY = 10.0
_CHAR_BITS, _SLOT_BITS = 21, 20
# A transition is keyed by state and character. Its result is output * _STATES + next state.
_STATES = 2**32
_MULTIPLIER = 0x9E3779B97F4A7C15


class _Path(NamedTuple):
    """The best path to a position: its last ``piece``, a backpointer, and its ``first`` piece."""

    piece: str
    score: float
    back: _Path | None
    first: str


_EMPTY = _Path("", 0.0, None, "")
# Flattened pairs, one per window position: the suffix starting there, and the best path to it.
_Window = tuple[str | _Path, ...]


class PieceLattice:
    """Segments text into the pieces in ``scores``. An unknown character becomes its own piece.

    In a unigram model the best path has the highest sum of scores. In a BPE model scores only rank
    merges, and a sequence of pieces is valid if and only if running BPE on the text of each
    adjacent pair reproduces that pair. With all other transitions disallowed, one path reaches each
    position, so the same search gives the same pieces as BPE.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        is_bpe: bool,
        encode_piece: Callable[[str], bytes],
    ) -> None:
        self._scores = scores
        self._ids_of = encode_piece
        self._growing = {piece[:end] for piece in scores for end in range(len(piece))}
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._merges = is_bpe
        self._stay_apart = lru_cache(2**14)(
            partial(_merge_preserves_right_piece, scores)
        )
        bigram_keys = (
            ord(a) << _CHAR_BITS | ord(b)
            for piece in scores
            for a, b in pairwise(piece)
        )
        self._may_join = np.zeros(2**_SLOT_BITS, bool)
        self._may_join[_slots(np.fromiter(bigram_keys, np.int64))] = True
        self._forget()

    def commits(self, codepoints: np.ndarray) -> pa.BinaryArray:
        """Return the packed ids committed at each code point of a text.

        All paths converge between two characters that are not adjacent in any piece. A new stream
        can start at each such boundary, and all streams advance in lockstep to their next one.
        """
        if self._steps > MAX_STEPS:
            self._forget()
        codepoints = codepoints.astype(np.int64)
        is_boundary = ~self._may_join[
            _slots(codepoints[:-1] << _CHAR_BITS | codepoints[1:])
        ]
        pos = np.flatnonzero(np.append(True, is_boundary))
        is_last = np.append(is_boundary, True)
        stop = np.minimum(np.flatnonzero(is_last) + 1, len(codepoints) - 1)
        state = np.zeros_like(pos)
        output_idx = np.zeros_like(codepoints)
        while len(pos):
            output_idx[pos], state = self._look_up(
                state << _CHAR_BITS | codepoints[pos]
            )
            active = np.flatnonzero(pos < stop)
            pos = pos[active] + 1
            stop = stop[active]
            state = state[active]
        return pa.array(self._outputs).take(output_idx)

    def _forget(self) -> None:
        """Reset the cached transitions, states and outputs.

        States index the windows seen so far, and outputs index the distinct runs of committed ids.
        """
        self._windows: list[_Window] = [("", _EMPTY)]
        self._outputs, self._output_numbers = [b""], {b"": 0}
        # Transitions are cached in a hash table of keys and results. Collisions overflow to a dict.
        self._table = np.full((2**_SLOT_BITS, 2), -1)
        self._cells = memoryview(self._table.ravel())
        self._displaced: dict[int, int] = {}
        self._steps = 0

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output index and next state for a batch of transitions."""
        cached_keys, results = self._table.take(_slots(keys), axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.array(list(map(self._step, missing_keys.tolist())))[
                inverse
            ]
        return results // _STATES, results & _STATES - 1

    def _step(self, key: int) -> int:
        if key in self._displaced:
            return self._displaced[key]
        cells = self._cells
        offset = 2 * (key * _MULTIPLIER % 2**64 >> 64 - _SLOT_BITS)
        if cells[offset] == key:
            return cells[offset + 1]
        result = self._read(*divmod(key, 2**_CHAR_BITS))
        if cells[offset] < 0:
            cells[offset], cells[offset + 1] = key, result
        else:
            self._displaced[key] = result
        self._steps += 1
        return result

    def _read(self, state: int, codepoint: int) -> int:
        """Extend the paths by a character, and commit if all active paths share a first piece."""
        window = self._windows[state]
        char = chr(codepoint)
        candidates = [
            (intern(suffix + char), path)
            for suffix, path in zip(window[::2], window[1::2])
        ]
        best_path = (
            self._merged_path(candidates)
            if self._merges
            else self._likeliest_path(candidates)
        )
        active = [
            (suffix, path) for suffix, path in candidates if suffix in self._growing
        ]
        if all(path.first == best_path.first for _, path in active):
            return self._commit(best_path, [path for _, path in active])
        self._windows.append((*chain.from_iterable(active), "", best_path))
        return len(self._windows) - 1

    def _commit(self, best_path: _Path, other_paths: list[_Path]) -> int:
        """Emit the common prefix of all paths, then replay the rest from the initial state."""
        pieces = _backtrack_pieces(best_path)
        columns = zip(pieces, *map(_backtrack_pieces, other_paths))
        prefix_len = sum(
            1 for _ in takewhile(lambda column: len(set(column)) == 1, columns)
        )
        ids = list(map(self._ids_of, pieces[:prefix_len]))
        state = 0
        for char in "".join(pieces[prefix_len:]):
            output_idx, state = divmod(
                self._step(state << _CHAR_BITS | ord(char)), _STATES
            )
            ids.append(self._outputs[output_idx])
        if (output := b"".join(ids)) not in self._output_numbers:
            self._output_numbers[output] = len(self._outputs)
            self._outputs.append(output)
        return self._output_numbers[output] * _STATES + state

    def _likeliest_path(self, candidates: list[tuple[str, _Path]]) -> _Path:
        get_score = self._scores.get
        paths = (
            _Path(
                suffix,
                prev.score + get_score(suffix, self._unknown),
                prev,
                prev.first or suffix,
            )
            for suffix, prev in candidates
            if suffix in self._scores or len(suffix) == 1
        )
        return max(paths, key=lambda path: path.score)

    def _merged_path(self, candidates: list[tuple[str, _Path]]) -> _Path:
        for suffix, prev in candidates:
            if (
                len(suffix) == 1
                or suffix in self._scores
                and self._stay_apart(prev.piece, suffix)
            ):
                break
        return _Path(suffix, 0.0, prev, prev.first or suffix)


def _merge_preserves_right_piece(
    scores: Mapping[str, float], left: str, right: str
) -> bool:
    """Check whether BPE on ``left + right``, best score first, ends with the piece ``right``."""
    symbols = list(left + right)
    while len(symbols) > 1:
        pair_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
        if (best_score := max(pair_scores)) == -math.inf:
            break
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols[-1] == right


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * _MULTIPLIER >> 64 - _SLOT_BITS).view(np.int64)


def _backtrack_pieces(path: _Path) -> list[str]:
    pieces = []
    while path.back is not None:
        pieces.append(path.piece)
        path = path.back
    return pieces[::-1]
