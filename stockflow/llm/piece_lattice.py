"""Exact sampling from the lattice of all SentencePiece segmentations of a text.

Forward filtering sums the weight of all segmentations up to each position. Backward sampling then
draws the last piece in proportion to its share of that sum, and so on towards the start (Kudo, 2018).
The lattice splits into independent segments at boundaries that no piece crosses, such as between words,
so processing is vectorised across all segments in a chunk of texts. The few longest segments, such as
runs of dashes, are finished in a scalar loop.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from stockflow.llm.arrays import GOLDEN_RATIO_64, mix64

NO_PIECE = -1
# With fewer segments than this, a vectorised operation is slower than a scalar loop.
_MIN_TOGETHER = 8


class PieceLattice:
    """Samples segmentations of UTF-8 bytes, using byte fallback for bytes that no piece covers."""

    def __init__(
        self, pieces: dict[bytes, int], fallbacks: list[int], log_weights: np.ndarray
    ) -> None:
        self.fallbacks = np.array(fallbacks)
        self.log_weights = log_weights
        self.lengths = np.ones(len(log_weights), np.int64)
        # Suffix links: following them from the longest piece visits every piece that ends at the same position.
        self.next_shorter = np.full(len(log_weights), NO_PIECE)
        for piece, piece_id in pieces.items():
            self.lengths[piece_id] = len(piece)
            suffixes = (piece[start:] for start in range(1, len(piece)))
            self.next_shorter[piece_id] = next(
                (pieces[suffix] for suffix in suffixes if suffix in pieces), NO_PIECE
            )
        self._build_trie(pieces)

    def sample(self, data: np.ndarray, position_seeds: np.ndarray) -> np.ndarray:
        """Return the id of the sampled piece ending at each position from 0 to ``len(data)``, or ``NO_PIECE``.

        ``position_seeds`` holds one 64-bit seed per position, which fully determines that position's random draw.
        """
        longest_ids, boundaries = self._match(data)
        log_totals, prefix_weights = self._filter_forward(longest_ids, boundaries)
        sampled_ids = np.full(len(longest_ids), NO_PIECE, np.int32)
        starts, ends = boundaries[:-1], boundaries[1:]
        while len(ends) >= _MIN_TOGETHER:
            piece_ids = self._draw(
                ends,
                longest_ids[ends],
                _draw_uniform(position_seeds[ends]),
                log_totals,
                prefix_weights,
            )
            sampled_ids[ends] = piece_ids
            ends = ends - self.lengths[piece_ids]
            active = np.flatnonzero(ends > starts)
            starts, ends = starts[active], ends[active]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            draws = _draw_uniform(position_seeds[start : end + 1])
            while end > start:
                residual = draws.item(end - start)
                for piece_id, weight in self._paths_to(
                    end, longest_ids, prefix_weights
                ):
                    sampled_ids[end] = piece_id
                    if (
                        residual := residual - math.exp(weight - log_totals.item(end))
                    ) < 0:
                        break
                end -= self.lengths.item(sampled_ids.item(end))
        return sampled_ids

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Build a double-array trie, where ``child = base[node] + byte`` is valid if ``parent[child] == node``."""
        children = defaultdict(set)
        for piece in pieces:
            for end in range(len(piece)):
                children[piece[:end]].add(piece[end])
        nodes, bases, next_free = {b"": 0}, {}, 256
        for prefix in sorted(children, key=len):
            base = bases[nodes[prefix]] = next_free - min(children[prefix])
            nodes |= {prefix + bytes([byte]): base + byte for byte in children[prefix]}
            next_free = base + max(children[prefix]) + 1
        self.base, self.parent, self.piece = (
            np.full(next_free + 256, fill) for fill in (0, -1, NO_PIECE)
        )
        self.base[list(bases)] = list(bases.values())
        self.parent[[node for prefix, node in nodes.items() if prefix]] = [
            nodes[key[:-1]] for key in nodes if key
        ]
        self.piece[[nodes[piece] for piece in pieces]] = list(pieces.values())

    def _match(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of the longest piece ending at each position, and the boundaries that no piece crosses."""
        # Byte 255 is a sentinel: it never occurs in UTF-8 or in a piece, so every trie traversal stops at the end.
        symbols = np.append(data, 255).astype(np.int64)
        longest_ids = np.full(len(symbols), NO_PIECE)
        max_ends = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        ends = positions
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(ends):
            children = self.base[nodes] + symbols[ends]
            active = np.flatnonzero(self.parent[children] == nodes)
            ends = ends[active] + 1
            nodes = children[active]
            depth = depth + 1
            piece_ids = self.piece[nodes]
            terminals = np.flatnonzero(piece_ids != NO_PIECE)
            match_ends = ends[terminals]
            longest_ids[match_ends], max_ends[match_ends - depth] = (
                piece_ids[terminals],
                match_ends,
            )
        covered_ahead = np.maximum.accumulate(max_ends) - positions
        uncovered = np.flatnonzero(covered_ahead <= 0)
        longest_ids[uncovered + 1] = self.fallbacks[symbols[uncovered]]
        return longest_ids, np.append(0, np.flatnonzero(covered_ahead <= 1) + 1)

    def _filter_forward(
        self, longest_ids: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log weight of all paths from segment start to each position, and a copy zeroed at boundaries."""
        log_totals = np.zeros(len(longest_ids))
        prefix_weights = np.zeros(len(longest_ids))
        cursors = boundaries[:-1] + 1
        ends = boundaries[1:]
        while len(cursors) >= _MIN_TOGETHER:
            positions = cursors[longest_ids[cursors] != NO_PIECE]
            piece_ids = longest_ids[positions]
            # Compute log-sum-exp relative to the path through the longest piece to avoid overflow and underflow.
            log_scales = self._path_weights(positions, piece_ids, prefix_weights)
            sums = np.ones(len(positions))
            indices = np.arange(len(positions))
            while len(
                with_suffix := np.flatnonzero(
                    (piece_ids := self.next_shorter[piece_ids]) != NO_PIECE
                )
            ):
                indices = indices[with_suffix]
                piece_ids = piece_ids[with_suffix]
                sums[indices] += np.exp(
                    self._path_weights(positions[indices], piece_ids, prefix_weights)
                    - log_scales[indices]
                )
            log_totals[positions] = log_scales + np.log(sums)
            active = np.flatnonzero(cursors < ends)
            cursors, ends = cursors[active], ends[active]
            prefix_weights[cursors] = log_totals[cursors]
            cursors += 1
        for cursor, end in zip(cursors.tolist(), ends.tolist(), strict=True):
            for position in range(cursor, end + 1):
                if weights := [
                    weight
                    for _, weight in self._paths_to(
                        position, longest_ids, prefix_weights
                    )
                ]:
                    log_total = weights[0] + math.log(
                        sum([math.exp(weight - weights[0]) for weight in weights])
                    )
                    log_totals[position] = prefix_weights[position] = log_total
            prefix_weights[end] = 0.0
        return log_totals, prefix_weights

    def _draw(
        self,
        ends: np.ndarray,
        piece_ids: np.ndarray,
        draws: np.ndarray,
        log_totals: np.ndarray,
        prefix_weights: np.ndarray,
    ) -> np.ndarray:
        """Select one piece per end position by inverse transform sampling, from longest to shortest."""
        sampled_ids = piece_ids.copy()
        indices = np.arange(len(ends))
        while len(indices):
            draws = draws - np.exp(
                self._path_weights(ends, piece_ids, prefix_weights) - log_totals[ends]
            )
            piece_ids = self.next_shorter[piece_ids]
            active = np.flatnonzero((draws >= 0) & (piece_ids != NO_PIECE))
            indices = indices[active]
            ends = ends[active]
            piece_ids = piece_ids[active]
            draws = draws[active]
            sampled_ids[indices] = piece_ids
        return sampled_ids

    def _path_weights(
        self, ends: np.ndarray, piece_ids: np.ndarray, prefix_weights: np.ndarray
    ) -> np.ndarray:
        return (
            prefix_weights[ends - self.lengths[piece_ids]] + self.log_weights[piece_ids]
        )

    def _paths_to(
        self, end: int, longest_ids: np.ndarray, prefix_weights: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the id of each piece ending at ``end``, longest first, with the log weight of the paths through it."""
        piece_id = longest_ids.item(end)
        while piece_id != NO_PIECE:
            yield piece_id, prefix_weights.item(
                end - self.lengths.item(piece_id)
            ) + self.log_weights.item(piece_id)
            piece_id = self.next_shorter.item(piece_id)


def _draw_uniform(seeds: np.ndarray) -> np.ndarray:
    return (mix64(seeds * np.uint64(GOLDEN_RATIO_64)) >> 11).view(np.int64) / 2.0**53
