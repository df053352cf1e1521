import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.llm.arrays import GOLDEN_RATIO_64, mix64
from stockflow.llm.winnowing import (
    WinnowingConfig,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    shared_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_fingerprints(text, k, window):
    k = min(k, len(text))
    kgrams = [text[start : start + k] for start in range(len(text) - k + 1)]
    polynomial_hashes = [
        sum(
            (ord(c) + 1) * GOLDEN_RATIO_64**power for power, c in enumerate(kgram[::-1])
        )
        % 2**64
        for kgram in kgrams
    ]
    hashes = mix64(np.array(polynomial_hashes, np.uint64)).view(np.int64).tolist()
    windows = [
        range(start, min(start + window, len(kgrams)))
        for start in range(max(1, len(kgrams) - window + 1))
    ]
    positions = sorted(
        {min(indices, key=lambda i: (hashes[i], -i)) for indices in windows}
    )
    return [hashes[i] for i in positions], positions


@settings(database=None, deadline=None)
@given(st.text("ab😀", min_size=1, max_size=80), st.integers(1, 13), st.integers(1, 22))
def test_selection_matches_brute_force_with_rightmost_tie_break(text, k, window):
    hashes, positions = WinnowingConfig(k, window).select(text)
    assert (hashes.tolist(), positions.tolist()) == brute_force_fingerprints(
        text, k, window
    )


def test_finds_all_shared_substrings_at_guarantee_threshold(spark):
    pairs = [
        (
            generate_text(n, 20) + generate_text(-n)[:32] + generate_text(n + 99),
            "#" * n + generate_text(-n)[:32] + "#",
        )
        for n in range(1, 60)
    ]
    matches_col = shared_positions(
        fingerprint(F.col("own")), fingerprint(F.col("other"))
    )
    df = spark.createDataFrame(pairs, "own string, other string")
    for left, right, matches in df.withColumn("matches", matches_col).collect():
        assert matches and all(
            left[i : i + 12] == right[j : j + 12] for i, j in matches
        )


def test_similarity_decreases_with_less_overlap(spark):
    text = generate_text(1, 400)
    pairs = [
        (text, text),
        (text, text[:1200] + generate_text(2, 200)),
        (text, "x" * 500),
        (None, ""),
        (text, None),
    ]
    similarity = fingerprint_similarity(
        *(fingerprint(F.col(name))["hashes"] for name in "ab")
    )
    scores = [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]
    assert 0.2 < scores.pop(1) < 0.45 and scores == [1, 0, 1, 0]


def test_handles_edge_case_rows(spark):
    positions = column(
        fingerprint_documents(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "hashes")
        ),
        "positions",
    )
    assert positions == [
        WinnowingConfig().select(text or "")[1].tolist() for text in EDGE_CASE_TEXTS
    ]
    assert (
        positions[:3] == [[], [], [0]]
        and positions[-1][-1] >= len(EDGE_CASE_TEXTS[-1]) - 32
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
