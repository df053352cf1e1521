import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stockflow.llm import frames
from stockflow.llm.arrays import lengths_to_offsets
from stockflow.llm.components import connected_components
from stockflow.llm.frames import staging
from stockflow.llm.hyperminhash import (
    Banding,
    estimate_jaccard,
    expected_collisions,
    jaccard_estimate_lower_bound,
    build_sketches,
)
from stockflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from stockflow.llm.queries import near_duplicate_documents, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts, k, threshold):
    shingle_sets = []
    min_similarity = Fraction(str(threshold))
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + k])
                for pos in range(max(bool(words), len(words) - k + 1))
            }
        )
    sizes = [len(shingles) for shingles in shingle_sets]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 0.7 * sizes[a] < sizes[b] < sizes[a] / 0.7
    )
    edges = [
        (a, b)
        for a, b in pairs
        if (n := len(shingle_sets[a] & shingle_sets[b]))
        >= min_similarity * (sizes[a] + sizes[b] - n)
    ]
    return [
        (n, sizes[n], root, root == n)
        for n, root in sorted(
            reference_components(range(len(shingle_sets)), edges).items()
        )
    ]


def sketches(*hash_sets):
    return build_sketches(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


@pytest.mark.parametrize("union", [5, 20, 200, 20_000])
def test_pairs_at_threshold_share_lsh_band_and_meet_jaccard_lower_bound(union):
    rng = np.random.default_rng(union)
    banding = Banding.for_threshold(0.8, 1e-5)
    estimates = []
    for _ in range(300):
        hashes = rng.integers(2**64, size=union, dtype=np.uint64)
        sketch_pair = sketches(hashes, hashes[union // 5 :])
        estimates.append(
            estimate_jaccard(
                sketch_pair[0], union, sketch_pair[1:], np.array([union * 4 // 5])
            )[0]
        )
        assert np.equal(*banding.keys(sketch_pair)).any() and estimates[
            -1
        ] >= jaccard_estimate_lower_bound(sketch_pair[0], 0.8)
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches(
        *np.random.default_rng(1).integers(2**64, size=(300, 3000), dtype=np.uint64)
    )
    mean_collisions = np.mean([(a == b).sum() for a, b in combinations(registers, 2)])
    assert mean_collisions == pytest.approx(
        expected_collisions(3000, np.array([3000]))[0], rel=0.1
    )


def test_connected_components_of_chain_and_star_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
    ]
    with staging() as stage:
        edges_df = spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], "id long, root long"
        )
        actual = sorted(map(tuple, connected_components(edges_df, stage).collect()))
    assert actual == [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in (*range(501, 700), 999)
    ]


@pytest.mark.parametrize(
    ("k", "threshold", "block_shingles"),
    [(3, 0.85, 1_000_000), (3, 0.85, 3000), (5, 0.8, 8000)],
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, k, threshold, block_shingles
):
    texts = [perturb_words(generate_text(0, 150), n % 8, n) for n in range(120)]
    texts += [perturb_words(texts[n], 2, -n) for n in range(0, 120, 3)]
    for step in range(25):
        texts.append(perturb_words(texts[-1], 2, 1000 + step))
    texts += [
        generate_text(1, 100) + " " + generate_text(n, 3 + n) for n in range(2, 40)
    ] + [generate_text(n) for n in range(50, 70)]
    texts += [*EDGE_CASE_TEXTS, "Twice \t OVER", "É", "é", "a b", "a b"]
    random.Random(2).shuffle(texts)
    result_df = near_duplicate_classes(
        documents(spark, texts),
        SimilarityConfig(k, threshold, block_shingles=block_shingles),
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(
        texts, k, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    text_specs = ("a", 22), ("a", 19), ("b", 22), ("b", 18)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(num_words))
        for prefix, num_words in text_specs
    ]
    assert column(
        near_duplicate_classes(documents(spark, texts), SimilarityConfig(3, 0.85)),
        "component_id",
    ) == [0, 0, 2, 3]


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    texts = column(read_table(spark, sample_dir, "documents"), "text")
    assert sorted(
        map(tuple, near_duplicate_documents(spark, sample_dir).collect())
    ) == brute_force_clusters(texts, 3, 0.85)


def test_deduplication_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(1)),
        (None, generate_text(1)),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "kept", "rows", "root"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id or 0 for row in deduplicated_df.collect()
    ) == [0, 1, 3, 4]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
