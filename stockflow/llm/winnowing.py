"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of code points is hashed, and the minimum of each sliding window of hashes is selected,
taking the rightmost on ties. Two texts that share a passage of ``window + k - 1`` code points are
therefore guaranteed to share a fingerprint within it, and the selected positions locate the match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import evaluate_once
from stockflow.llm.arrays import (
    to_list_array,
    to_code_points,
    mix64,
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    to_python_strings,
)
from stockflow.llm.frames import as_text, chunk_udf, with_struct_fields


@dataclass(frozen=True)
class WinnowingConfig:
    """Matches shorter than ``k`` are ignored as noise; the defaults find every match of 32 code points."""

    k: int = 12
    window: int = 21

    def __post_init__(self) -> None:
        if self.k < 1 or not 1 <= self.window < 1 << 15:
            raise ValueError("k must be positive and the window between 1 and 32767")

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes in text order and the code point offsets of their k-grams."""
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        hashes = mix64(
            rolling_hashes(to_code_points(text) + 1, min(self.k, len(text)))
        ).view(np.int64)
        positions = _rightmost_minima(hashes, min(self.window, len(hashes)))
        positions = positions[find_run_starts(positions)]
        return hashes[positions], positions


def fingerprint(text: Column, config: WinnowingConfig = WinnowingConfig()) -> Column:
    """Return a struct of the text's selected ``hashes`` and their ``positions``.

    Null or empty text yields empty arrays. Text shorter than ``k`` is treated as one k-gram, and text
    with less than a full window of k-grams as one window. Long text is never truncated.
    """

    def fingerprint_batch(texts: pa.Array) -> list[pa.ListArray]:
        hashes, positions = zip(
            *map(config.select, to_python_strings(texts)), strict=True
        )
        offsets = lengths_to_offsets([len(doc_hashes) for doc_hashes in hashes])
        return [
            to_list_array(np.concatenate(hashes), offsets),
            to_list_array(np.concatenate(positions, dtype=np.int32), offsets),
        ]

    return chunk_udf(fingerprint_batch, "hashes array<long>, positions array<int>")(
        as_text(text)
    )


def fingerprint_documents(
    docs_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add the ``hashes`` and ``positions`` from ``fingerprint`` to every row, overwriting columns with those names."""
    return with_struct_fields(docs_df, fingerprint(F.col(text_column), config))


def fingerprint_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = F.size(F.array_intersect(hashes, other_hashes))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(F.array_union(hashes, other_hashes))),
        F.lit(1.0),
    )


def shared_positions(left: Column, right: Column) -> Column:
    """Return each matching hash's ``position`` in ``left`` and its first occurrence in ``right`` as ``other_position``."""

    def pair_positions(fingerprints: Column) -> Column:
        def find_match(hash_value: Column, position: Column) -> Column:
            index = (
                F.array_position(fingerprints[1]["hashes"], hash_value).cast("int") - 1
            )
            return F.struct(
                position.alias("position"),
                F.get(fingerprints[1]["positions"], index).alias("other_position"),
            )

        return F.zip_with(
            fingerprints[0]["hashes"], fingerprints[0]["positions"], find_match
        )

    return F.filter(
        evaluate_once(F.array(left, right), pair_positions),
        lambda pair: pair["other_position"].isNotNull(),
    )


def _rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each window's rightmost minimum, merging pairs of windows to double their width."""
    minima = hashes
    offsets = np.zeros(len(hashes), np.int16)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        use_right = minima[step:] <= minima[:-step]
        offsets = offsets[:-step] + use_right * (
            offsets[step:] + step - offsets[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return np.arange(len(offsets)) + offsets
