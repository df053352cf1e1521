"""Detect credentials in text using known patterns and sliding-window Shannon entropy.

A candidate is a long run of characters used in keys. Within it, each character class has its own window
size and entropy threshold, since random hexadecimal has lower entropy than random base64. The entire
run is reported if any window reaches the threshold, so padding cannot hide a key. The allow-list masks
only its own matches, so adjacent allow-listed text, as in a URL, cannot hide one either.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frames import as_text, chunk_udf, with_struct_fields

Span = tuple[str, int, int]

# Known secret formats as (kind, regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)

# Components of identifiers and paths: words, and short tokens that are adjacent to a word or end at a separator.
_IDENTIFIER_PARTS = (
    r"[A-Z]?[a-z]{3,}",
    r"[A-Z][a-z](?=[A-Z][a-z]{2})",
    r"(?:[A-Z][a-z]{2}|[A-Z]{2,4})(?=[A-Z][a-z]{3})",
    r"(?<=[a-z]{3})V?\d{1,3}(?=[A-Z][a-z]{3})",
    r"(?:[A-Z]?[a-z]+|[A-Z]+|v?\d+)(?![^\W_])",
    r"[/_=-]",
)
# High-entropy false positives. Each pattern is applied to a candidate and its preceding context,
# and masks only the characters it matches.
ALLOWLIST_PATTERNS = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"\bsha(1|256|384|512)[-:]\S+",  # integrity hashes
    r";base64,\S+",  # data URIs
    r"(?i)(?<![^\W_])[^\W_]*(example|sample|placeholder|changeme|dummy)[^\W_]*",  # placeholders
    r"(?<![\w+/])[\w+/]*EXAMPLE(KEY)?$",  # keys from documentation
    r"(?i)(?<![^\W_])[^\W_]*(abcdefgh|01234567|12345678)[^\W_]*",  # sequential characters
    rf"(?<![\w+/=-])(?>{'|'.join(_IDENTIFIER_PARTS)})++$",  # identifiers and paths
)
_CONTEXT = 16


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` that use every character set in ``mixes`` and reach ``bits`` of entropy in a window."""

    alphabet: str
    mixes: tuple[str, ...]
    window: int
    bits: float


# Base64, base32, base36 and hexadecimal. 99% of random window-length strings reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("A-Za-z0-9+/_=-", ("A-Z", "a-z"), 20, 3.5),
    CharacterClass("A-Z0-9", ("G-Z", "0-9"), 20, 3.25),
    CharacterClass("a-z0-9", ("g-z", "0-9"), 20, 3.3),
    CharacterClass("0-9a-fA-F", ("a-fA-F", "0-9"), 24, 2.9),
)


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window, updated incrementally as characters leave and enter."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts = Counter(run[:window])
    total = sum(terms[count] for count in counts.values())
    yield (terms[window] - total) / window
    for outgoing, incoming in zip(run, run[window:], strict=False):
        counts[outgoing] -= 1
        total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield (terms[window] - total) / window


class SecretScanner:
    """Scans text for secrets. The allow-list suppresses only entropy findings, never known-pattern matches.

    An assignment's span covers only its value, or starts at the keyword if ``whole_matches`` is set.
    """

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
        whole_matches: bool = False,
    ) -> None:
        self.whole_matches = whole_matches
        self.shapes = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, pattern, min_length in SECRET_PATTERNS
        ]
        self.classes = [
            (char_class, re.compile(f"[{char_class.alphabet}]{{{char_class.window},}}"))
            for char_class in classes
        ]
        self.allowed = [re.compile(pattern, re.ASCII) for pattern in allowlist]
        alphabet = [
            c
            for c in map(chr, range(128))
            if any(re.match(f"[{char_class.alphabet}]", c) for char_class in classes)
        ]
        self.candidate = re.compile(
            f"[{re.escape(''.join(alphabet))}]{{{min(char_class.window for char_class in classes)},}}"
        )

    def scan_all(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans sorted by start offset. On ties, known patterns come first, in definition order."""
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, text in _iter_matching_texts(
            "|".join(pattern for _, pattern, _ in SECRET_PATTERNS), texts
        ):
            spans[row] += self._known_shapes(text)
        for row, text in _iter_matching_texts(self.candidate.pattern, texts):
            spans[row] += self._random_runs(text)
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    def _known_shapes(self, text: str) -> Iterator[Span]:
        for kind, pattern, min_length in self.shapes:
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[pattern.groups]) >= min_length
            )
            yield from (
                (kind, *match.span(0 if self.whole_matches else pattern.groups))
                for match in matches
            )

    def _random_runs(self, text: str) -> Iterator[Span]:
        for candidate in self.candidate.finditer(text):
            start = candidate.start()
            masked_text = self._unexcused(text, *candidate.span())
            for char_class, run_pattern in self.classes:
                chars = list(masked_text)
                for run in run_pattern.finditer(masked_text):
                    if _is_high_entropy(run[0], char_class):
                        yield "entropy", start + run.start(), start + run.end()
                        chars[run.start() : run.end()] = " " * len(run[0])
                masked_text = "".join(chars)

    def _unexcused(self, text: str, start: int, end: int) -> str:
        """Return the candidate with all allow-list matches masked by spaces."""
        context = text[max(0, start - _CONTEXT) : end]
        chars = list(context)
        for pattern in self.allowed:
            for match in pattern.finditer(context):
                chars[match.start() : match.end()] = " " * len(match[0])
        return "".join(chars[start - end :])


def find_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Texts are scanned in full, and null and empty texts have no findings. Spans of different kinds may
    overlap. All rows are preserved, including duplicates, and an existing ``secrets`` column is overwritten.
    """
    scanner = scanner or SecretScanner()
    scan_udf = chunk_udf(
        lambda texts: [scanner.scan_all(texts)],
        "secrets array<struct<kind string, start int, end int>>",
    )
    return with_struct_fields(docs, scan_udf(as_text(text_column)))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    text_column: str = "text",
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects with ``marker``, merging overlaps. Other text is unchanged."""
    scanner = scanner or SecretScanner()

    def redact(texts: pa.Array) -> list[list[str | None]]:
        spans_by_row = scanner.scan_all(texts)
        return [
            [
                _redact_spans(texts[row].as_py(), spans, marker) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        ]

    text = as_text(text_column)
    return docs.withColumn(
        text_column,
        F.coalesce(chunk_udf(redact, "changed string")(text)["changed"], text),
    )


def _iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Iterate over (row index, text) for matching texts. Arrow's regex engine filters much faster than ``re``."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True)


def _is_high_entropy(run: str, char_class: CharacterClass) -> bool:
    has_required_chars = all(
        re.search(f"[{charset}]", run) for charset in char_class.mixes
    )
    return has_required_chars and any(
        bits >= char_class.bits for bits in window_entropies(run, char_class.window)
    )


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
