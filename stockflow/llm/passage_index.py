"""Approximate passage search using a q-gram filter over diagonal bands, followed by banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of length n that occurs with at most k edits
shares at least n + 1 - q (k + 1) q-grams with that occurrence, and they lie on k + 1 neighbouring
diagonals. Counting hits in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006) therefore
discards most of a text with no false negatives. Hits are counted over each whole band first, and
then over a sliding window, since a passage may begin anywhere in its item.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stockflow.llm.arrays import (
    SPACE,
    FoldedTexts,
    build_case_folding_table,
    hash_slots,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_run_starts,
)

_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 6
# Score penalty per edit, in characters, used when choosing the boundaries of a match.
_EDIT_COST = 3
# A CJK character represents a syllable or word and carries about as much information as this many letters.
_WIDE_LETTERS = 2.5


@dataclass(frozen=True)
class MatchingConfig:
    """Settings that define which matches count as a leak.

    Texts are lowercased for comparison, with runs of non-alphanumeric characters collapsed to one space.
    A passage is any substring of an item with at least ``passage_length`` characters, or the whole item
    if it is shorter. A match may have up to ``edit_rate`` edits per character, reduced for short passages
    so that at least one q-gram stays intact. Items shorter than ``min_length`` would occur in longer
    texts by chance, so they must match the entire text. A Chinese, Japanese or Korean (CJK) character
    counts as 2.5 characters towards that length. An item that reaches ``min_length`` only through this
    weighting, and contains at least one q-gram, matches wherever it occurs without edits.
    """

    q: int = 7
    edit_rate: float = 0.1
    passage_length: int = 75
    min_length: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate * self.q < 1
            and 1 <= self.q <= min(self.min_length, self.passage_length // 2)
        ):
            raise ValueError(
                "q must be below 1 / edit_rate, and at most min_length and half of passage_length"
            )

    @property
    def reach(self) -> int:
        """The maximum passage length to search for. Any longer match has a half with an equal or lower edit rate."""
        return 2 * self.passage_length - 1

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        max_edits = np.minimum(
            np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )
        return np.where(lengths < self.min_length, 0, max_edits)

    def is_distinctive(self, item: np.ndarray) -> bool:
        """Return whether a case-folded item is long enough to search for inside longer texts."""
        num_wide_chars = sum(
            unicodedata.east_asian_width(chr(symbol)) == "W"
            for symbol in item[: self.min_length].tolist()
        )
        return (
            len(item) >= self.q
            and len(item) + (_WIDE_LETTERS - 1) * num_wide_chars >= self.min_length
        )

    def sections(self, item: np.ndarray) -> list[np.ndarray]:
        """Split a case-folded item into bounded sections that overlap so any passage up to ``reach`` characters fits in one."""
        if not self.is_distinctive(item):
            return []
        starts = range(0, max(1, len(item) - self.reach), 2 * self.reach)
        return [item[start : start + 3 * self.reach] for start in starts]


class PassageIndex:
    """An inverted q-gram index over a block of items."""

    def __init__(self, items: pa.Array, config: MatchingConfig) -> None:
        self.q = config.q
        self.folding = build_case_folding_table("LMN")
        folded = FoldedTexts.of(items, self.folding, gap=1)
        folded_items = [
            folded.symbols[start + 1 : end - 2]
            for start, end in pairwise(folded.offsets)
        ]
        self.min_length = config.min_length
        self.short_items = {}
        for item_index, item in enumerate(folded_items):
            if len(item) and not config.is_distinctive(item):
                self.short_items.setdefault(item.tobytes(), []).append(item_index)

        sections_by_item = [config.sections(item) for item in folded_items]
        sections = [
            section for item_sections in sections_by_item for section in item_sections
        ]
        self.items = np.repeat(
            np.arange(len(sections_by_item)),
            np.array(
                [len(item_sections) for item_sections in sections_by_item], np.int64
            ),
        )
        self.lengths = np.array([len(section) for section in sections], np.int64)
        self.least, max_lengths = np.minimum(
            self.lengths, config.passage_length
        ), np.minimum(self.lengths, config.reach)
        self.budgets = config.budgets(max_lengths)
        self.edit_rate = config.edit_rate
        self.longest, self.slack = int(self.lengths.max(initial=self.q)), int(
            self.budgets.max(initial=0)
        )
        self.bin_bits = self.slack.bit_length()
        passage_lengths = np.arange(config.reach + 1)
        min_shared_qgrams = (
            passage_lengths + 1 - self.q * (config.budgets(passage_lengths) + 1)
        )
        self.needed = np.array(
            [
                min_shared_qgrams[low : high + 1].min()
                for low, high in zip(self.least, max_lengths, strict=True)
            ]
        )
        self.length_for_edits = np.searchsorted(
            config.budgets(passage_lengths), np.arange(self.slack + 1)
        )

        self.symbols, self.offsets = np.concatenate(
            [np.empty(0, np.uint32), *sections]
        ), lengths_to_offsets(self.lengths)
        qgram_counts = self.lengths + 1 - self.q
        section_ids = np.repeat(np.arange(len(qgram_counts)), qgram_counts)
        starts = concat_ranges(np.zeros_like(qgram_counts), qgram_counts)
        self.slot_bits = (8 * len(starts) + 1).bit_length()
        hashes = rolling_hashes(self.symbols, self.q)[
            self.offsets[section_ids] + starts
        ]
        slots = hash_slots(hashes, self.slot_bits)
        # Adding a text position to an entry gives the section ID in the high bits and the diagonal in the low bits.
        self.entries = ((section_ids << 32) + self.longest - starts)[np.argsort(slots)]
        self.slot_starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.slot_starts) > 0

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the row, item, start, end and edit distance of each match. Overlapping matches are not deduplicated."""
        # Separate texts with a gap too wide for any alignment to cross within its edit budget.
        folded = FoldedTexts.of(texts, self.folding, gap=self.slack + 1)
        yield from self._short_copies(folded)
        candidate_bands = self._promising_bands(folded.symbols)
        for batch_start in range(0, len(candidate_bands), _BANDS_PER_BATCH):
            for section_id, text_offset, match_mask in self._dense_bands(
                folded.symbols,
                candidate_bands[batch_start : batch_start + _BANDS_PER_BATCH],
            ):
                for start, end, edits in self._align(
                    section_id, text_offset, match_mask
                ):
                    char_positions = max(start, 0) + np.flatnonzero(
                        folded.symbols[max(start, 0) : end] > SPACE
                    )
                    row = (
                        int(np.searchsorted(folded.offsets, char_positions[0], "right"))
                        - 1
                    )
                    span = (
                        folded.source_position(row, char_positions[0]),
                        folded.source_position(row, char_positions[-1]) + 1,
                    )
                    yield row, int(self.items[section_id]), *span, int(edits)

    def _short_copies(
        self, folded: FoldedTexts
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield exact whole-text matches for items too short for passage search."""
        starts = folded.offsets[:-1] + 1
        ends = folded.offsets[1:] - self.slack - 2
        for row in np.flatnonzero(ends - starts < self.min_length).tolist():
            start, end = starts[row], ends[row]
            for item_index in self.short_items.get(
                folded.symbols[start:end].tobytes(), ()
            ):
                yield row, item_index, folded.source_position(
                    row, start
                ), folded.source_position(row, end - 1) + 1, 0

    def _promising_bands(self, symbols: np.ndarray) -> np.ndarray:
        """Return the packed section ID and first diagonal of each two-bin band with enough hits for the q-gram lemma."""
        slots = hash_slots(rolling_hashes(symbols, self.q), self.slot_bits)
        positions = np.flatnonzero(self.occupied[slots])
        slots = slots[positions]
        entry_starts = self.slot_starts[slots]
        entry_counts = self.slot_starts[slots + 1] - entry_starts
        bands = [np.empty(0, np.int64)]
        for start, end in pairwise(
            [
                *find_run_starts(np.cumsum(entry_counts) // _HITS_AT_ONCE),
                len(entry_counts),
            ]
        ):
            # Extend each batch by the maximum match length so that all hits of a match fall within one batch.
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[end - 1] + self.longest + self.slack
                ),
            )
            hits = self.entries[concat_ranges(entry_starts[batch], entry_counts[batch])]
            hits += np.repeat(positions[batch], entry_counts[batch])
            bins, hit_counts = np.unique(hits >> self.bin_bits, return_counts=True)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            bands.append(
                bins[hit_counts >= self.needed[bins >> (32 - self.bin_bits)]]
                << self.bin_bits
            )
        return np.unique(np.concatenate(bands))

    def _dense_bands(
        self, symbols: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the section ID, text offset and per-diagonal match mask of each band with a window that satisfies the lemma."""
        section_ids = bands >> 32
        text_offsets = (bands & 0xFFFFFFFF) - self.longest - self.slack
        lengths = self.lengths[section_ids]
        width = (2 << self.bin_bits) + 2 * self.slack
        positions = np.arange(lengths.max())
        text_symbols = symbols.take(
            text_offsets[:, None] + np.arange(len(positions) + width - 1), mode="clip"
        )
        section_symbols = self.symbols.take(
            self.offsets[section_ids, None] + positions, mode="clip"
        )
        match_mask = qgram_matches = (
            sliding_window_view(text_symbols, len(positions), axis=1)
            == section_symbols[:, None]
        )
        remaining_bands = np.arange(len(bands))
        # The lemma also holds for smaller q, where a single chance match has too few hits to pass.
        for q in range(2, self.q + 1):
            qgram_matches = qgram_matches[:, :, :-1] & qgram_matches[:, :, 1:]
            if 2 * q >= self.q:
                is_dense = self._has_dense_window(
                    section_ids[remaining_bands], qgram_matches.any(axis=1), q
                )
                remaining_bands, qgram_matches = (
                    remaining_bands[is_dense],
                    qgram_matches[is_dense],
                )
        return (
            (
                section_ids[band],
                text_offsets[band],
                match_mask[band, :, : lengths[band]],
            )
            for band in remaining_bands
        )

    def _has_dense_window(
        self, section_ids: np.ndarray, hits: np.ndarray, q: int
    ) -> np.ndarray:
        """Return whether each section has a passage with at most q missing q-grams per allowed edit."""
        cumulative_misses = np.zeros((len(hits), hits.shape[1] + 1))
        np.cumsum(~hits, axis=1, out=cumulative_misses[:, 1:])
        ends = np.arange(cumulative_misses.shape[1])
        excess_misses = cumulative_misses - q * self.edit_rate * ends
        latest_starts = ends - (self.least[section_ids, None] + 1 - q)
        max_start_excess = np.take_along_axis(
            np.maximum.accumulate(excess_misses, axis=1),
            np.maximum(latest_starts, 0),
            axis=1,
        )
        in_bounds = (latest_starts >= 0) & (
            ends + q - 1 <= self.lengths[section_ids, None]
        )
        return (
            in_bounds
            & (excess_misses - max_start_excess <= q * self.edit_rate * (q - 1) + 1e-6)
        ).any(axis=1)

    def _align(
        self, section_id: int, text_offset: int, match_mask: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and lowest passage edit distance of each local alignment in the band that contains a passage.

        The dynamic programming table is indexed by edit count, diagonal and end position in the section. Each cell
        packs the earliest start reachable with that many edits in its high bits and that start's diagonal in its low bits.
        """
        width, length = match_mask.shape
        diagonal_bits = width.bit_length()
        ends = np.arange(length + 1, dtype=np.int32)
        # Matching symbols cost nothing, so each cell takes the value at the start of its run of matches.
        run_starts = np.arange(width * len(ends)).reshape(width, -1)
        run_starts[:, 1:][match_mask] = 0
        run_starts = np.maximum.accumulate(run_starts, axis=1)
        dp_table = np.empty((self.budgets[section_id] + 1, width, len(ends)), np.int32)
        dp_table[0] = (
            (ends << diagonal_bits) + np.arange(width, dtype=np.int32)[:, None]
        ).take(run_starts)
        for prev_layer, next_layer in pairwise(dp_table):
            after_edit = prev_layer.copy()
            after_edit[:, 1:] = prev_layer[:, :-1]
            np.minimum(
                after_edit[:-1, 1:], prev_layer[1:, :-1], out=after_edit[:-1, 1:]
            )
            np.minimum(after_edit[1:], prev_layer[:-1], out=after_edit[1:])
            after_edit.take(run_starts, out=next_layer, mode="clip")

        min_lengths = np.maximum(
            self.least[section_id], self.length_for_edits[: len(dp_table)]
        ).astype(np.int32)
        is_passage = dp_table < (ends + 1 - min_lengths[:, None, None]) << diagonal_bits
        diagonals, ends = np.nonzero(is_passage.any(axis=0))
        starts = dp_table[:, diagonals, ends]
        edits = is_passage[:, diagonals, ends].argmax(axis=0)
        scores = (
            ends
            - (starts >> diagonal_bits)
            - _EDIT_COST * np.arange(len(dp_table))[:, None]
        )
        starts = starts[scores.argmax(axis=0), np.arange(len(ends))]
        scores = scores.max(axis=0)
        for start in np.unique(starts).tolist():
            candidates = np.flatnonzero(starts == start)
            best = candidates[scores[candidates].argmax()]
            yield text_offset + sum(
                divmod(start, 1 << diagonal_bits)
            ), text_offset + ends[best] + diagonals[best], edits[candidates].min()
