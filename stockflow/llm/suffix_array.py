"""Suffix array construction and detection of long substrings repeated across token streams."""

from dataclasses import dataclass

import numpy as np

from stockflow.llm.arrays import lengths_to_offsets


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and longest common prefix (LCP) arrays by prefix doubling (Manber and Myers, 1993).

    Only the first ``depth`` tokens are compared, which is enough to find repeats of that length;
    ties stay in text order. Each LCP value is relative to the previous suffix in sorted order.
    """
    suffix_array, width = np.argsort(tokens, kind="stable"), 1
    levels = [(width, _dense_ranks(tokens, suffix_array))]
    while width < depth:
        step, ranks = min(width, depth - width), levels[-1][1]
        keys = ranks[:-1].astype(np.int64) * len(ranks)
        keys[:-step] += ranks[step:-1]
        suffix_array, width = np.argsort(keys, kind="stable"), width + step
        levels.append((width, _dense_ranks(keys, suffix_array)))

    lcp = np.zeros(len(tokens), np.int64)
    for width, ranks in reversed(levels):
        prev_ranks, current_ranks = (
            ranks.take(suffixes + lcp[1:], mode="clip")
            for suffixes in (suffix_array[:-1], suffix_array[1:])
        )
        lcp[1:] += width * ((prev_ranks == current_ranks) & (lcp[1:] + width <= depth))
    return suffix_array, lcp


@dataclass(frozen=True)
class Repeats:
    """The intervals of a suffix array in which all suffixes begin with the same ``length`` tokens."""

    length: int
    interval_at: np.ndarray
    first_position: np.ndarray
    streams: np.ndarray

    @classmethod
    def find(
        cls, tokens: np.ndarray, stream_lengths: np.ndarray, length: int
    ) -> "Repeats":
        """Count the distinct streams containing each interval's substring. Matches never cross stream boundaries."""
        stream_ends = lengths_to_offsets(stream_lengths)[1:]
        # Each stream ends with a unique sentinel, and sentinels are the only negative tokens.
        terminated_tokens = np.insert(
            (tokens >> 1).view(np.int64), stream_ends, -1 - np.arange(len(stream_ends))
        )
        suffix_array, lcp = (
            array[len(stream_ends) :]
            for array in build_suffix_array(terminated_tokens, length)
        )
        stream_ids = np.repeat(np.arange(len(stream_ends)), stream_lengths + 1)[
            suffix_array
        ]
        positions = suffix_array - stream_ids
        is_interval_start = lcp < length
        interval_ids = np.cumsum(is_interval_start) - 1
        interval_at = np.empty(len(tokens), np.int64)
        interval_at[positions] = interval_ids
        is_new_stream = is_interval_start | (stream_ids != np.roll(stream_ids, 1))
        return cls(
            length,
            interval_at,
            positions[is_interval_start],
            np.bincount(interval_ids[is_new_stream]),
        )

    def cover(self, interval_counts: np.ndarray) -> np.ndarray:
        """Return the maximum count among the substrings covering each token, given counts by interval."""
        return max_covering_counts(interval_counts[self.interval_at], self.length)


def max_covering_counts(counts_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return the maximum count among the ``length``-token substrings covering each token, given counts by start position."""
    max_counts = counts_by_start.copy()
    for shift in range(1, length):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts


def _dense_ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return one-based dense ranks, followed by a 0 sentinel for the end of the text."""
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys) + 1, np.int32)
    ranks[order[:1]] = 1
    ranks[order[1:]] = 1 + np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks
