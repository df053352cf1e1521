"""Cluster near-duplicate documents: find candidates with HyperMinHash and verify them on full shingle sets.

Documents with identical shingle sets are linked first and reduced to one representative. The rest are
bucketed by the LSH bands of their sketches. Each bucket picks its best-connected member as the pivot, and
buckets with the same pivot form a *star*, so a shingle set is shuffled once per star instead of once per
band. Each task links the members of a star and returns only a spanning forest, not every matching pair.

A star too large for one task is partitioned into blocks. Each block is first linked with the pivot included,
which merges a large group of near-duplicates in linear time. Members that provably cannot match another
cluster are then pruned, and the rest are compared across block pairs, so partitioning loses no links.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_run_starts,
    hash_words,
)
from stockflow.llm.components import connected_components
from stockflow.llm.frames import (
    Stage,
    as_text,
    broadcast_if_small,
    chunk_udf,
    prepare_for_skew_join,
    staging,
    with_struct_fields,
)
from stockflow.llm.hyperminhash import (
    Banding,
    estimate_jaccard,
    jaccard_estimate_lower_bound,
    build_sketches,
)
from stockflow.sources.scratch import checkpoint

# Per-member overhead in shingles, on top of the shingle set size. This caps the number of members in a block.
_MEMBER_COST = 250
# Use larger chunks than usual, because each distinct word is hashed once per chunk.
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and each shingle is stored as a 64-bit hash.
    ``miss_rate`` is the probability that banding misses a pair exactly at the threshold. ``block_shingles``
    bounds task memory without limiting the number of candidates or links.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and at most at 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, and their offsets.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words, offsets = hash_words(pc.ascii_lower(texts))
        shingles = mix64(rolling_hashes(words, self.shingle_words))
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
            else:
                sets.append(
                    mix64(rolling_hashes(words[start:end], max(1, end - start)))
                )
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        )

    def overlap_test(self):
        """Return an exact Jaccard threshold predicate on intersection size and summed set sizes, for arrays or columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            lambda intersection_size, total_size: intersection_size * denominator
            >= (total_size - intersection_size) * numerator
        )


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer ID, ``n_shingles``, ``component_id`` (the smallest ID in its cluster) and ``kept``.

    Texts that are null or have no words are never linked. Rows with a null ID are not linked either, and
    are kept with a null component. Rows that share an ID count as one document, which can be linked through
    any of its texts. Texts are never truncated. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), as_text(text_column).alias("text")
    )
    with staging() as stage:
        sketches = stage(_compute_sketches(texts, config))
        valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
        exact_duplicates = stage(_link_identical_sets(valid_sketches, stage))
        stars = stage(
            _build_candidate_stars(
                valid_sketches.join(
                    broadcast_if_small(exact_duplicates), ["id", "digest"], "left_anti"
                ),
                stage,
            )
        )
        shingle_sets = stage(_compute_shingle_sets(stars, texts, config))

        block_counts = stars.groupBy("pivot").agg(
            _block_count(F.col("size"), config).alias("blocks")
        )
        oversized_stars = stage(block_counts.filter(F.col("blocks") > 1))
        links = _verify_candidate_links(
            _assign_pivot_blocks(stars, oversized_stars), shingle_sets, config
        )
        roots = connected_components(
            links.unionByName(exact_duplicates.drop("digest")), stage
        )
        if not oversized_stars.isEmpty():
            unresolved = stage(
                _find_unresolved_members(
                    stars, oversized_stars, roots, shingle_sets, config
                )
            )
            if not unresolved.isEmpty():
                links = _verify_candidate_links(
                    _assign_block_pairs(unresolved, oversized_stars.count(), config),
                    shingle_sets,
                    config,
                )
                roots = connected_components(links.unionByName(roots), stage)

        clusters = sketches.join(broadcast_if_small(roots), "id", "left").select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
        return checkpoint(clusters)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, preserving all columns.

    Edge cases are handled as in ``near_duplicate_classes``. Rows that share a kept ID are deduplicated
    by ID and text.
    """
    clusters = near_duplicate_classes(docs, config, id_column, text_column).dropna(
        subset=[id_column]
    )
    id_stats = clusters.groupBy(id_column).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = checkpoint(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids), docs[id_column] == ids[id_column], how
        )

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_kept_ids = duplicate_ids.filter("kept")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_kept_ids, "left_semi").dropDuplicates(
            [id_column, text_column]
        )
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = Banding.for_threshold(config.threshold, config.miss_rate)

    def sketch_chunk(chunk: pa.Array) -> tuple[np.ndarray, list[bytes], pa.ListArray]:
        shingles, offsets = config.shingle_sets(chunk)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        band_keys = banding.keys(build_sketches(shingles, offsets))
        return (
            np.diff(offsets),
            digests,
            to_list_array(band_keys.ravel(), np.arange(len(offsets)) * banding.bands),
        )

    sketch_udf = chunk_udf(
        sketch_chunk, "size long, digest binary, bands array<long>", _CHUNK_BYTES
    )
    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _link_identical_sets(sketches: DataFrame, stage: Stage) -> DataFrame:
    """Link each duplicate to the smallest document ID with an identical shingle set."""
    groups = sketches.groupBy("digest").agg(
        F.min("id").alias("root"), F.max("id").alias("last")
    )
    duplicates = sketches.join(
        broadcast_if_small(stage(groups.filter(F.col("root") < F.col("last")))),
        "digest",
    )
    return duplicates.filter(F.col("id") > F.col("root")).select("id", "root", "digest")


def _build_candidate_stars(sketches: DataFrame, stage: Stage) -> DataFrame:
    """Return each document that shares an LSH bucket with another, once per distinct pivot of its buckets."""
    doc_bands = sketches.select("id", "size", F.explode("bands").alias("band"))
    buckets = stage(doc_bands.groupBy("band").count().filter(F.col("count") > 1))
    members = stage(doc_bands.join(broadcast_if_small(buckets), "band"))
    connectivity = members.groupBy("id").agg(
        F.sum("count").alias("reach"), F.collect_set("band").alias("bands")
    )
    pivot_candidates = connectivity.select(
        F.explode("bands").alias("band"), F.struct("reach", "id").alias("vote")
    )
    pivots = pivot_candidates.groupBy("band").agg(F.max("vote")["id"].alias("pivot"))
    return (
        members.join(broadcast_if_small(pivots, buckets.count()), "band")
        .select("pivot", "id", "size")
        .distinct()
    )


def _compute_shingle_sets(
    stars: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_chunk(chunk: pa.Array) -> list[pa.ListArray]:
        shingles, offsets = config.shingle_sets(chunk)
        return [to_list_array(shingles.view(np.int64), offsets)]

    candidates = texts.join(
        broadcast_if_small(stars.select("id")), "id", "left_semi"
    ).distinct()
    return with_struct_fields(
        candidates,
        chunk_udf(shingle_chunk, "shingles array<long>", _CHUNK_BYTES)("text"),
    ).drop("text")


def _block_count(size: Column, config: SimilarityConfig) -> Column:
    return F.least(
        F.ceil(F.sum(size + _MEMBER_COST) / config.block_shingles), F.count(size)
    )


def _assign_pivot_blocks(stars: DataFrame, oversized_stars: DataFrame) -> DataFrame:
    """Hash-partition each star's members into blocks, replicating the pivot to every block."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    hashed_block = F.array(F.pmod(F.xxhash64("id"), num_blocks))
    block = F.explode(
        F.when(
            F.col("id") == F.col("pivot"), F.sequence(F.lit(0), num_blocks - 1)
        ).otherwise(hashed_block)
    )
    assignments = stars.join(
        broadcast_if_small(oversized_stars), "pivot", "left"
    ).select("pivot", "id", block.alias("block"))
    return assignments.withColumns(
        {"label": F.col("id"), "first": F.col("block"), "second": F.col("block")}
    )


def _find_unresolved_members(
    stars: DataFrame,
    oversized_stars: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return members of oversized stars that share enough shingles with the star's other clusters to possibly match one."""
    members = stars.join(broadcast_if_small(oversized_stars), "pivot", "left_semi")
    members = members.join(broadcast_if_small(roots), "id", "left").withColumn(
        "label", F.coalesce("root", "id")
    )
    member_shingles = members.join(shingle_sets, "id").select(
        "pivot", "id", "size", "label", F.explode("shingles").alias("shingle")
    )
    shingle_stats = member_shingles.groupBy("pivot", "shingle").agg(
        (F.min("label") < F.max("label")).alias("crosses"),
        F.min("size").alias("smallest"),
    )
    cross_cluster_shingles = member_shingles.join(
        prepare_for_skew_join(shingle_stats.filter("crosses")), ["pivot", "shingle"]
    )
    overlap_bounds = cross_cluster_shingles.groupBy("pivot", "id", "size", "label").agg(
        F.count("*").alias("common"), F.min("smallest").alias("smallest")
    )
    can_match = config.overlap_test()(
        F.col("common"), F.col("size") + F.greatest("common", "smallest")
    )
    return overlap_bounds.filter(can_match).select("pivot", "id", "size", "label")


def _assign_block_pairs(
    members: DataFrame, num_stars: int, config: SimilarityConfig
) -> DataFrame:
    """Assign members to block pairs that cover every cross-cluster comparison within a star.

    A star's largest cluster is never compared with itself.
    """
    cluster_sizes = members.groupBy("pivot", "label").count()
    largest_clusters = cluster_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    members = members.join(prepare_for_skew_join(largest_clusters, num_stars), "pivot")
    members = members.withColumn("outsider", F.col("label") != F.col("largest"))
    block_counts = members.groupBy("pivot").agg(
        _block_count(F.when(F.col("outsider"), F.col("size")), config).alias("outer"),
        _block_count(F.when(~F.col("outsider"), F.col("size")), config).alias("inner"),
    )
    in_other_cluster = F.col("outsider")
    num_other_blocks = F.col("outer")
    num_largest_blocks = F.col("inner")
    id_hash = F.xxhash64("id")
    block = F.when(in_other_cluster, F.pmod(id_hash, num_other_blocks)).otherwise(
        num_other_blocks + F.pmod(id_hash, num_largest_blocks)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(in_other_cluster, num_other_blocks + num_largest_blocks).otherwise(
                num_other_blocks
            )
            - 1,
        )
    )
    assignments = members.join(
        prepare_for_skew_join(block_counts.filter(num_other_blocks > 0), num_stars),
        "pivot",
    )
    assignments = assignments.select(
        "pivot", "id", "label", block.alias("block"), paired_block.alias("partner")
    )
    return assignments.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )


def _verify_candidate_links(
    assignments: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the members of each block pair and return links between the labels of those that match."""
    meets_threshold = config.overlap_test()

    def link_block_pair(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        pivot, left_block, right_block = (part.as_py() for part in key)
        ids = group["id"].to_numpy()
        blocks = group["block"].to_numpy()
        left_indices = np.flatnonzero(blocks == left_block)
        probe_order = left_indices[
            np.argsort(ids[left_indices] != pivot, kind="stable")
        ]
        labels = group["label"].to_numpy()
        roots = _merge_classes(
            group["shingles"],
            labels,
            probe_order,
            blocks == right_block,
            config.threshold,
            meets_threshold,
        )
        return pa.table({"id": labels[roots < labels], "root": roots[roots < labels]})

    block_pairs = (
        broadcast_if_small(assignments)
        .join(shingle_sets, "id")
        .groupBy("pivot", "first", "second")
    )
    return block_pairs.applyInArrow(link_block_pair, "id long, root long")


def _merge_classes(
    shingle_sets: pa.ChunkedArray,
    labels: np.ndarray,
    probes: np.ndarray,
    is_pending: np.ndarray,
    threshold: float,
    meets_threshold,
) -> np.ndarray:
    """Merge each probe's cluster with those of matching pending members and return each member's smallest cluster label."""
    shingles, offsets = from_list_array(shingle_sets)
    sizes = np.diff(offsets)
    registers = build_sketches(shingles.view(np.uint64), offsets)
    _, shingle_ids, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared_counts = np.add.reduceat(
        (doc_frequencies > 1)[shingle_ids], offsets[:-1], dtype=np.int64
    )
    in_probe = np.zeros(len(doc_frequencies), bool)
    roots = labels.copy()
    for probe in probes:
        is_pending[probe] = False
        can_match = meets_threshold(
            np.minimum(shared_counts, shared_counts[probe]), sizes + sizes[probe]
        )
        candidates = np.flatnonzero(is_pending & can_match & (roots != roots[probe]))
        if len(candidates):
            estimates = estimate_jaccard(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                estimates >= jaccard_estimate_lower_bound(registers[probe], threshold)
            ]
        if len(candidates):
            probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingle_ids] = True
            hits = in_probe[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_shingle_ids] = False
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_roots = np.append(
                roots[
                    candidates[
                        meets_threshold(
                            intersection_sizes, sizes[candidates] + sizes[probe]
                        )
                    ]
                ],
                roots[probe],
            )
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots
