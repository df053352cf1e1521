"""NumPy utilities for vectorized processing of a chunk of texts."""

import unicodedata
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 32
SEPARATOR = 0

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Unicode assigns no letters or digits at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x34000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a slot in a table of size ``2**bits``."""
    return ((hashes * np.uint64(_MIX_MULTIPLIERS[0])) >> (64 - bits)).view(np.int64)


def rolling_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``k`` symbols by combining hashes of shorter windows."""
    hashes = symbols = symbols.astype(np.uint64, copy=False)
    width = 1
    for bit in f"{k:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(GOLDEN_RATIO_64, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + symbols[width:]
            width += 1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers to near their entropy by splitting them into byte planes before DEFLATE."""
    byte_width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zlib.compressobj(
        1, wbits=-zlib.MAX_WBITS, memLevel=6, strategy=zlib.Z_RLE
    )
    return (
        bytes([byte_width])
        + compressor.compress(byte_planes.tobytes())
        + compressor.flush()
    )


def decompress_integers(data: bytes) -> np.ndarray:
    """Decode the output of ``compress_integers`` into unsigned 64-bit integers."""
    byte_planes = np.frombuffer(
        zlib.decompress(data[1:], -zlib.MAX_WBITS), np.uint8
    ).reshape(data[0], -1)
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    values[:, : len(byte_planes)] = byte_planes.T
    return values.view("<u8").ravel()


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word, plus each text's offset into the hashes."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()[non_empty]], np.searchsorted(
        non_empty, word_lists.offsets.to_numpy()
    )


def build_case_folding_table(categories: str) -> np.ndarray:
    """Build a table mapping code points in the given major Unicode categories to lowercase and others to a space."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else SPACE
        for c in characters
    )
    return np.fromiter(folded, np.uint32, _LETTER_CODE_POINT_LIMIT)


@dataclass(frozen=True)
class FoldedTexts:
    """Case-folded texts in one symbol array, with single spaces around words and separators between texts."""

    symbols: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray, gap: int) -> "FoldedTexts":
        """Apply a ``build_case_folding_table`` table, adding ``gap`` separators before, between and after texts."""
        padded = [f" {text} {' ' * gap}" for text in to_python_strings(texts)]
        starts = gap + lengths_to_offsets([len(text) for text in padded])
        symbols = table.take(to_code_points(" " * gap + "".join(padded)), mode="clip")
        symbols[starts[:, None] - 1 - np.arange(gap)] = SEPARATOR
        keep_mask = symbols != SPACE
        keep_mask[1:] |= symbols[:-1] != SPACE
        source_indices = np.flatnonzero(keep_mask)
        return cls(
            symbols[source_indices],
            np.searchsorted(source_indices, starts),
            source_indices,
        )

    def source_position(self, row: int, index: int) -> int:
        """Map a symbol index back to its code point offset in the row's original text."""
        return int(self.sources[index] - self.sources[self.offsets[row]]) - 1
