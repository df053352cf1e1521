"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's symbols are stored in a linked list, with adjacent pairs in a heap ordered by merge rank. The token
count is the initial symbol count minus the number of merges, so no vocabulary or token id lookup is needed.
"""

import json
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockflow.errors import ConfigurationError
from stockflow.llm.frames import as_text, chunk_udf, with_struct_fields
from stockflow.llm.vocabularies import read_vocabulary

_MAX_CACHE_SIZE = 600_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip")
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# UTF-8 bytes at or above this value start a character beyond the Latin blocks.
_BEYOND_LATIN = 0xC9
# Heap entries pack the merge rank into the high bits and the left symbol's position into these low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class MergeTable:
    """Ranked byte-level BPE merges. With an end-of-word ``suffix``, a word's last byte maps to a distinct symbol."""

    def __init__(self, merges: Iterable[Sequence[str]], suffix: str = "") -> None:
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_chars = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        symbol_ids = {
            symbol: i
            for i, symbol in enumerate(
                byte_chars + [c + suffix for c in byte_chars if suffix]
            )
        }
        self.last_byte_shift = len(symbol_ids) - 256
        self.blank = symbol_ids.setdefault("", len(symbol_ids))
        encoded_merges = [
            [symbol_ids.setdefault(symbol, len(symbol_ids)) for symbol in (a, b, a + b)]
            for a, b in merges
        ]
        self.merged = [merged for _, _, merged in encoded_merges]
        self.ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, (left, right, _) in enumerate(encoded_merges):
            self.ranks[left][right] = rank << _POSITION_BITS

    def count(self, word: bytes) -> int:
        """Count the symbols remaining after all merges, applied lowest rank first and leftmost on ties."""
        ranks, sentinel = self.ranks, self.blank
        # Sentinels mark both ends of the list and nodes removed by a merge; they never match a pair.
        nodes = [sentinel, *word, sentinel]
        nodes[-2] += self.last_byte_shift
        heap = [
            rank + i
            for i in range(1, len(word))
            if (rank := ranks[nodes[i]].get(nodes[i + 1])) is not None
        ]
        heapify(heap)
        prev_indices = list(range(-1, len(nodes) + 1))
        next_indices, merge_count = prev_indices[2:], 0
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_indices[left]
            if ranks[nodes[left]].get(nodes[right]) != entry - left:
                continue
            merged = nodes[left] = self.merged[entry >> _POSITION_BITS]
            successor = next_indices[left] = next_indices[right]
            nodes[right], prev_indices[successor] = sentinel, left
            merge_count += 1
            if (rank := ranks[nodes[prev_indices[left]]].get(merged)) is not None:
                heappush(heap, rank + prev_indices[left])
            if (rank := ranks[merged].get(nodes[successor])) is not None:
                heappush(heap, rank + left)
        return len(word) - merge_count


class _BoundedCache(dict):
    """A memoization cache that is cleared entirely when it reaches its size limit."""

    def __init__(self, function: Callable[[Hashable], int]) -> None:
        self.function = function

    def __missing__(self, key: Hashable) -> int:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        result = self[key] = self.function(key)
        return result


class TokenCounter:
    """Counts tokens using a byte-level BPE tokenizer definition in the ``tokenizers`` JSON format.

    That library is used only for normalization and pre-tokenization, and only where its Unicode tables could matter.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if (
            model["type"] != "BPE"
            or byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[flag]
                for token in added_tokens
                for flag in _UNSUPPORTED_TOKEN_FLAGS
            )
        ):
            raise ConfigurationError(
                "tokens can be counted only for plain byte-level BPE tokenizers"
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.by_word = _BoundedCache(
            MergeTable(pairs, model.get("end_of_word_suffix") or "").count
        )
        self.by_fragment = _BoundedCache(self._count_fragment)

        special_tokens = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self.special = re.compile(b"|".join(map(re.escape, special_tokens)) or rb"(?!)")
        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.splitter = Tokenizer.from_str(json.dumps(config | empty_model_config))
        # Split text into fragments that no token crosses: on whitespace, or just before it if tokens include it.
        keeps_spaces = bool(self.splitter.pre_tokenizer.pre_tokenize_str(" "))
        self.fragments = (
            re.compile(rb"(?<=[!-~])(?= [!-~])").split if keeps_spaces else bytes.split
        )
        splits_by_pattern = [
            (step.get("behavior"), step.get("invert")) for step in split_steps
        ] == [("Removed", True)]
        is_lowercased = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS
        use_fast_path = (
            splits_by_pattern
            and is_lowercased
            and not (keeps_spaces or byte_level["use_regex"])
        )
        self.latin_words = (
            regex.compile(split_steps[0]["pattern"]["Regex"]) if use_fast_path else None
        )

    def count(self, text: bytes) -> int:
        """Count the tokens in UTF-8 text. Each special token counts as one."""
        segments = self.special.split(text)
        count_fragment = self.by_fragment.__getitem__
        return (
            len(segments)
            - 1
            + sum(
                sum(map(count_fragment, self.fragments(segment)))
                for segment in segments
            )
        )

    def _count_fragment(self, fragment: bytes) -> int:
        text = fragment.decode()
        if self.latin_words and (fragment.isascii() or max(fragment) < _BEYOND_LATIN):
            words = self.latin_words.findall(text.lower())
        else:
            text = (
                self.splitter.normalizer.normalize_str(text)
                if self.splitter.normalizer
                else text
            )
            words = [
                text[start:end]
                for _, (start, end) in self.splitter.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        return sum([self.by_word[word.encode()] for word in words])


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without BOS, EOS or padding tokens.

    Null and empty texts count as 0. All rows are kept, including duplicates, and an existing ``n_tokens`` is overwritten.
    """
    counter = TokenCounter(read_vocabulary(docs_df.sparkSession, tokenizer_path))

    def count_batch(texts: pa.Array) -> list[list[int]]:
        return [[counter.count(text or b"") for text in texts.to_pylist()]]

    return with_struct_fields(
        docs_df,
        chunk_udf(count_batch, "n_tokens long")(as_text(text_column).cast("binary")),
    )
