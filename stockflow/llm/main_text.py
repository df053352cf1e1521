"""Extract the main text of web pages, using a per-host suffix array to detect boilerplate.

The token streams of a host's pages are concatenated, and the suffix array counts the distinct pages that
contain each long substring. The element with the most page-specific text is the page's *body*. Outside
the body, blocks repeated on any other page are boilerplate and unique text is kept. Inside it, only blocks
repeated on nearly all of the host's pages are boilerplate, which preserves quotations and copied articles.
Comments and one-off ads never repeat, so they are removed based on their markup or position in the DOM.

Large hosts are partitioned into slices, each with its own suffix array. Page counts are then aggregated by
substring and thresholds are applied per host, so the result does not depend on the partitioning. Most
substrings occur in only one slice, so slices first compare short hash prefixes. Equal substrings have
equal prefixes, so full hashes are compared only for prefixes that occur more than once.
"""

import json
import math
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockflow.llm.arrays import (
    compress_integers,
    decompress_integers,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    to_python_strings,
    hash_words,
)
from stockflow.llm.frames import (
    as_text,
    broadcast_if_small,
    chunk_udf,
    with_struct_fields,
)
from stockflow.llm.html_blocks import Block, extract_text_blocks
from stockflow.llm.suffix_array import Repeats, max_covering_counts
from stockflow.sources.scratch import checkpoint

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Per-page overhead in bytes, on top of the HTML size. This caps the number of pages in a slice.
_PAGE_COST = 200
# Substrings are shuffled in compressed batches, which are far smaller than one row per substring. Each slice assigns
# substring IDs ("numbers") in hash order. IDs and keys (full hashes or hash prefixes) are delta-encoded.
_SLICE_KEY_FIELDS = {"host": pa.int64(), "slice": pa.int64()}
_SHARED_SUBSTRINGS_SCHEMA = pa.schema(
    {**_SLICE_KEY_FIELDS, "numbers": pa.binary(), "pages": pa.binary()}
)
_CANDIDATE_SUBSTRINGS_SCHEMA = _SHARED_SUBSTRINGS_SCHEMA.append(
    pa.field("keys", pa.binary())
).append(pa.field("bucket", pa.int64()))
_PAGE_COUNTS_SCHEMA = pa.schema(
    {**_SLICE_KEY_FIELDS, "host_pages": pa.int64(), "alike": pa.int64()}
)
# Allow at least 2**3 prefixes per byte of host data, which keeps the prefix collision rate at about 1-2%.
_SPARE_PREFIX_BITS = 3
# Each merge bucket holds roughly this many slices' worth of substrings.
_SLICES_PER_BUCKET = 2


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for boilerplate detection.

    A repeat spans at least ``min_tokens`` tokens, counting one per word and one for the start of each block.
    It is host-wide if it occurs on at least ``host_share`` of the host's pages and at least ``min_host_pages`` pages.
    ``slice_bytes`` is the target HTML size per suffix array, which bounds task memory.
    """

    min_tokens: int = 6
    host_share: float = 0.8
    min_host_pages: int = 3
    slice_bytes: int = 4_000_000


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (one block per line) and ``n_repeated`` (the number of removed
    blocks that the suffix array found on other pages). Other input columns are ignored.

    Null or empty HTML yields empty text, and pages are never truncated. A page whose URL has no host is
    not compared with other pages. Duplicate rows count as copies of a page, and a host that consists of
    copies keeps its article text. If elements tie on score, the first is chosen as the body.
    """
    pages_with_host = pages.select(
        "page_id", "url", as_text("html").alias("html"), _host_key().alias("host")
    )
    num_slices = F.ceil(
        F.sum(F.zeroifnull(F.octet_length("html")) + _PAGE_COST) / config.slice_bytes
    )
    host_stats = pages_with_host.groupBy("host").agg(
        F.count("*").alias("host_pages"), num_slices.alias("slices")
    )
    large_hosts = checkpoint(host_stats.where(F.col("slices") > 1))
    slice_id = F.zeroifnull(
        F.pmod(F.xxhash64("page_id", "url", "html"), F.col("slices"))
    )
    sliced_pages = pages_with_host.join(
        broadcast_if_small(large_hosts), "host", "left"
    ).withColumn("slice", slice_id)

    parse_html_udf = chunk_udf(
        lambda html_chunk: [
            [
                _serialize_blocks(extract_text_blocks(html))
                for html in to_python_strings(html_chunk)
            ]
        ],
        "blocks binary",
    )
    # All passes reuse this grouping, so pages are parsed and shuffled only once.
    pages_by_slice = (
        with_struct_fields(sliced_pages, parse_html_udf("html"))
        .drop("html")
        .groupBy("host", "slice")
    )

    def list_prefixes(group: pa.Table) -> pa.Table:
        return (
            _HostSlice(group, config).prefixes()
            if _is_sliced(group)
            else _CANDIDATE_SUBSTRINGS_SCHEMA.empty_table()
        )

    def list_hashes(group: pa.Table, candidates: pa.Table) -> pa.Table:
        return (
            _HostSlice(group, config).hashes(candidates)
            if candidates.num_rows
            else _CANDIDATE_SUBSTRINGS_SCHEMA.empty_table()
        )

    def count_boilerplate_pages(group: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return (
            _HostSlice(group, config).tally(shared_counts)
            if _is_sliced(group)
            else _PAGE_COUNTS_SCHEMA.empty_table()
        )

    def extract_articles(group: pa.Table, counts_and_flags: pa.Table) -> pa.Table:
        return _HostSlice(group, config).extract(counts_and_flags)

    def find_shared_substrings(batches: DataFrame) -> DataFrame:
        return batches.groupBy("host", "bucket").applyInArrow(
            _merge_shared_substrings, from_arrow_schema(_SHARED_SUBSTRINGS_SCHEMA)
        )

    candidate_schema = from_arrow_schema(_CANDIDATE_SUBSTRINGS_SCHEMA)
    candidates = find_shared_substrings(
        pages_by_slice.applyInArrow(list_prefixes, candidate_schema)
    )
    shared_counts = find_shared_substrings(
        pages_by_slice.cogroup(candidates.groupBy("host", "slice")).applyInArrow(
            list_hashes, candidate_schema
        )
    )
    page_counts = pages_by_slice.cogroup(
        shared_counts.groupBy("host", "slice")
    ).applyInArrow(count_boilerplate_pages, from_arrow_schema(_PAGE_COUNTS_SCHEMA))
    mostly_copies = 2 * F.sum("alike").over(Window.partitionBy("host")) > F.col(
        "host_pages"
    )
    copy_flags = page_counts.select(
        "host", "slice", mostly_copies.alias("mostly_copies")
    )
    counts_and_flags = shared_counts.unionByName(copy_flags, allowMissingColumns=True)
    output_schema = (
        pages.select("page_id", "url")
        .schema.toNullable()
        .add("text", "string")
        .add("n_repeated", "long")
    )
    return pages_by_slice.cogroup(
        counts_and_flags.groupBy("host", "slice")
    ).applyInArrow(extract_articles, output_schema)


def _serialize_blocks(blocks: list[Block]) -> bytes:
    """Serialize a page's blocks as compressed JSON, which is far smaller to shuffle than one row per block."""
    return zlib.compress(
        json.dumps(blocks, ensure_ascii=False, separators=(",", ":")).encode()
    )


def _deserialize_blocks(payload: bytes) -> list[Block]:
    return list(map(Block._make, json.loads(zlib.decompress(payload))))


def _is_sliced(group: pa.Table) -> bool:
    return group["slices"].null_count < group.num_rows


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    return compress_integers(
        np.diff(sorted_values, prepend=sorted_values.dtype.type(0))
    )


def _delta_decode(encoded: bytes) -> np.ndarray:
    return np.cumsum(decompress_integers(encoded))


def _merge_shared_substrings(bucket: pa.Table) -> pa.Table:
    """Sum page counts by key across a bucket's batches, keeping only substrings whose key occurs more than once."""
    batches = bucket.to_pylist()
    page_counts = [
        decompress_integers(batch["pages"]).astype(np.int64) for batch in batches
    ]
    _, key_ids = np.unique(
        np.concatenate([_delta_decode(batch["keys"]) for batch in batches]),
        return_inverse=True,
    )
    totals = np.bincount(key_ids, np.concatenate(page_counts)).astype(np.int64)[key_ids]
    rows = []
    for batch, local_counts, start in zip(
        batches,
        page_counts,
        lengths_to_offsets([len(counts) for counts in page_counts]),
        strict=False,
    ):
        host_counts = totals[start : start + len(local_counts)]
        if (is_shared := host_counts > local_counts).any():
            substring_ids = _delta_decode(batch["numbers"])[is_shared]
            rows.append(
                batch
                | {
                    "numbers": _delta_encode(substring_ids),
                    "pages": compress_integers(host_counts[is_shared]),
                }
            )
    return pa.Table.from_pylist(rows, _SHARED_SUBSTRINGS_SCHEMA)


def _host_key() -> Column:
    hostname = F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1))
    return F.when(hostname != "", F.xxhash64(hostname)).otherwise(
        F.xxhash64("page_id", "url", "html")
    )


class _HostSlice:
    """One partition of a host's pages, with a suffix array over their token streams."""

    def __init__(self, pages: pa.Table, config: BoilerplateConfig) -> None:
        self.pages, self.boilerplate = pages, config
        blocks_by_page = [
            _deserialize_blocks(payload) for payload in pages["blocks"].to_pylist()
        ]
        self.blocks = [block for page in blocks_by_page for block in page]
        self.page_blocks = lengths_to_offsets([len(page) for page in blocks_by_page])
        block_texts = pa.array(
            [f"<{block.tag}> {block.text}" for block in self.blocks], pa.string()
        )
        self.tokens, self.block_tokens = hash_words(block_texts)
        self.page_tokens = self.block_tokens[self.page_blocks]
        self.host_pages = pages["host_pages"][0].as_py() or pages.num_rows
        self.slices = pages["slices"][0].as_py() or 1
        self.most_pages = max(
            config.min_host_pages, math.ceil(config.host_share * self.host_pages)
        )
        self.name = {column: pages[column][0].as_py() for column in _SLICE_KEY_FIELDS}

    def prefixes(self) -> pa.Table:
        """Return every distinct substring keyed by its hash prefix, with a count of 1."""
        _, hashes, _ = self._substrings
        bits = min(
            (self.slices * self.boilerplate.slice_bytes).bit_length()
            + _SPARE_PREFIX_BITS,
            64,
        )
        return self._listed(
            np.arange(len(hashes)), np.ones(len(hashes), np.int64), bits
        )

    def hashes(self, candidates: pa.Table) -> pa.Table:
        """Return the full hash and local page count of each substring that may also occur in another slice."""
        starts, _, substring_ids = self._substrings
        is_candidate = self._given_counts(candidates)[starts] > 0
        page_indices = (
            np.searchsorted(self.page_tokens, starts[is_candidate], "right") - 1
        )
        substring_page_pairs = np.unique(
            substring_ids[is_candidate] * self.pages.num_rows + page_indices
        )
        return self._listed(
            *np.unique(substring_page_pairs // self.pages.num_rows, return_counts=True),
            bits=64,
        )

    def tally(self, shared_counts: pa.Table) -> pa.Table:
        """Return one row counting the pages that contain only host-wide text and non-content blocks."""
        # A substring unique to this slice can be host-wide only if the slice alone meets the page threshold.
        meets_page_threshold = self.pages.num_rows >= self.most_pages
        coverage = (
            self._cover(shared_counts)
            if meets_page_threshold
            else max_covering_counts(
                self._given_counts(shared_counts), self.boilerplate.min_tokens
            )
        )
        row = self.name | {
            "host_pages": self.host_pages,
            "alike": _count_boilerplate_only_pages(self._measured(coverage)),
        }
        return pa.Table.from_pylist([row], _PAGE_COUNTS_SCHEMA)

    def extract(self, counts_and_flags: pa.Table) -> pa.Table:
        """Extract each page's article using the host's shared substring counts and ``mostly_copies`` flag."""
        blocks_by_page = self._measured(self._cover(counts_and_flags))
        copy_flags = counts_and_flags["mostly_copies"].drop_null().to_pylist()
        mostly_copies = (
            copy_flags[0]
            if copy_flags
            else 2 * _count_boilerplate_only_pages(blocks_by_page) > len(blocks_by_page)
        )
        texts, removed_counts = zip(
            *(_extract_article(page, mostly_copies) for page in blocks_by_page),
            strict=True,
        )
        articles = self.pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        return articles.append_column(
            "n_repeated", pa.array(removed_counts, pa.int64())
        )

    def _cover(self, shared_counts: pa.Table) -> np.ndarray:
        """Return, for each token, the highest host-level page count of any substring covering it."""
        repeats = Repeats.find(
            self.tokens, np.diff(self.page_tokens), self.boilerplate.min_tokens
        )
        return repeats.cover(
            np.maximum(
                repeats.streams,
                self._given_counts(shared_counts)[repeats.first_position],
            )
        )

    def _measured(self, coverage: np.ndarray) -> list[list["_MeasuredBlock"]]:
        lengths = np.diff(self.block_tokens)
        thresholds = (2, self.most_pages)
        repeated, host_wide = (
            np.diff(lengths_to_offsets(coverage >= min_pages)[self.block_tokens])
            for min_pages in thresholds
        )
        measured_blocks = list(
            map(
                _MeasuredBlock,
                self.blocks,
                lengths.tolist(),
                repeated.tolist(),
                host_wide.tolist(),
            )
        )
        return [measured_blocks[start:end] for start, end in pairwise(self.page_blocks)]

    def _listed(
        self, substring_ids: np.ndarray, pages: np.ndarray, bits: int
    ) -> pa.Table:
        """Key sorted substrings by the top ``bits`` bits of their hashes and range-partition them, one batch per bucket."""
        _, hashes, _ = self._substrings
        keys = hashes[substring_ids] >> (64 - bits)
        num_buckets = math.ceil(self.slices / _SLICES_PER_BUCKET)
        lower_bounds = np.array(
            [(bucket << bits) // num_buckets for bucket in range(num_buckets)],
            np.uint64,
        )
        rows = []
        for bucket, (start, end) in enumerate(
            pairwise([*np.searchsorted(keys, lower_bounds), len(keys)])
        ):
            if start < end:
                encoded_fields = {
                    "numbers": _delta_encode(substring_ids[start:end]),
                    "keys": _delta_encode(keys[start:end]),
                }
                rows.append(
                    self.name
                    | encoded_fields
                    | {"pages": compress_integers(pages[start:end]), "bucket": bucket}
                )
        return pa.Table.from_pylist(rows, _CANDIDATE_SUBSTRINGS_SCHEMA)

    def _given_counts(self, shared_counts: pa.Table) -> np.ndarray:
        """Look up the aggregated count of the substring starting at each token, defaulting to 0."""
        counts = np.zeros(len(self.tokens), np.int64)
        if batches := shared_counts.filter(
            shared_counts["numbers"].is_valid()
        ).to_pylist():
            starts, hashes, substring_ids = self._substrings
            totals = np.zeros(len(hashes), np.int64)
            for batch in batches:
                totals[_delta_decode(batch["numbers"])] = decompress_integers(
                    batch["pages"]
                )
            counts[starts] = totals[substring_ids]
        return counts

    @cached_property
    def _substrings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start positions of within-page substrings, their sorted distinct hashes, and the substring ID at each start."""
        length = self.boilerplate.min_tokens
        starts = concat_ranges(
            self.page_tokens[:-1], np.maximum(np.diff(self.page_tokens) - length + 1, 0)
        )
        padded = np.append(self.tokens, np.zeros(length, np.uint64))
        return starts, *np.unique(
            rolling_hashes(padded, length)[starts], return_inverse=True
        )


@dataclass(slots=True)
class _MeasuredBlock:
    """A block with its total, repeated and host-wide token counts."""

    block: Block
    tokens: int
    repeated: int
    host_wide: int

    @property
    def claim(self) -> float:
        """The block's contribution to its container's body score. Repeated text is down-weighted."""
        content_tokens = self.tokens - (
            self.host_wide if self.block.article else self.repeated
        )
        weight = (
            content_tokens
            + (self.tokens - self.host_wide - content_tokens) / 4
            + self.host_wide / 1000
        )
        return (
            weight
            * (4 if self.block.article or self.block.tag == "h1" else 1)
            / (10 if self.block.links else 1)
        )

    @property
    def is_repeated(self) -> bool:
        return 2 * self.repeated > self.tokens

    @property
    def is_host_wide(self) -> bool:
        return self.host_wide == self.tokens


def _count_boilerplate_only_pages(pages: list[list[_MeasuredBlock]]) -> int:
    return sum(
        all(measured.is_host_wide or measured.block.furniture for measured in page)
        for page in pages
    )


def _extract_article(
    page: list[_MeasuredBlock], mostly_copies: bool
) -> tuple[str, int]:
    """Return a page's article text and the number of repeated blocks removed."""
    scores = Counter()
    for measured in page:
        if not measured.block.furniture:
            scores[measured.block.article or measured.block.container] += measured.claim
    body = max(scores, key=scores.get, default=None)
    body_mask = [
        not measured.block.furniture
        and (measured.block.article or measured.block.container) == body
        for measured in page
    ]
    body_blocks = [
        measured
        for measured, is_in_body in zip(page, body_mask, strict=True)
        if is_in_body
    ]
    has_article_markup = any(measured.block.article for measured in body_blocks)
    body_paths = {measured.block.path for measured in body_blocks}
    is_untitled = all(measured.block.tag != "h1" for measured in body_blocks)
    content_tokens = sum(
        measured.tokens for measured in body_blocks if not measured.is_host_wide
    )
    # Site notices never make up most of an explicitly marked article, so that much host-wide text indicates near-duplicates.
    is_copy = (
        3 * content_tokens < sum(measured.tokens for measured in body_blocks)
        if has_article_markup
        else mostly_copies
    )

    def should_keep(
        measured: _MeasuredBlock, is_in_body: bool, is_near_body: bool
    ) -> bool:
        if is_in_body:
            return (is_copy or not measured.is_host_wide) and (
                has_article_markup or not measured.block.links
            )
        is_unique_content = not (
            measured.block.furniture or measured.block.links or measured.is_repeated
        )
        is_title = is_untitled and measured.block.tag == "h1"
        return is_unique_content and (
            is_title
            or not has_article_markup
            and (is_near_body or measured.block.path in body_paths)
        )

    near_body_mask = (
        _flag_blocks_near_anchor(
            [measured.block for measured in page], body_mask.index(True)
        )
        if body_blocks
        else body_mask
    )
    keep_mask = list(map(should_keep, page, body_mask, near_body_mask))
    text = "\n".join(
        measured.block.text
        for measured, is_kept in zip(page, keep_mask, strict=True)
        if is_kept
    )
    return text, sum(
        measured.is_repeated and not is_kept
        for measured, is_kept in zip(page, keep_mask, strict=True)
    )


def _flag_blocks_near_anchor(blocks: list[Block], anchor_index: int) -> list[bool]:
    """Flag blocks that are inside the anchor block's container, or directly in that container's parent or a sibling."""
    anchor_depth = blocks[anchor_index].depth
    depths_before = accumulate(
        (block.shared for block in blocks[anchor_index:0:-1]), min
    )
    depths_after = accumulate(
        (block.shared for block in blocks[anchor_index + 1 :]), min
    )
    common_depths = [*reversed(list(depths_before)), anchor_depth, *depths_after]
    return [
        common_depth == anchor_depth
        or max(anchor_depth, block.depth) == common_depth + 1
        for block, common_depth in zip(blocks, common_depths, strict=True)
    ]
