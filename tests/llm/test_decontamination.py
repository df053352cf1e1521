"""Tests for benchmark decontamination. All benchmark items and their corrupted copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import frames, passage_index
from stockflow.llm.arrays import to_code_points
from stockflow.llm.decontamination import drop_contaminated, mark_contaminated
from stockflow.llm.passage_index import MatchingConfig, PassageIndex
from stockflow.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(f"item{num_words}", num_words) for num_words in (5, 9, 16, 22, 40, 70)
]


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]])
    return " ".join("".join(chars).split())


def min_edit_distance(item, text):
    """Return the minimum passage edit distance, computed by full alignment from every offset.

    Only passages within their edit budget count. Return None if there are none.
    """
    min_length = min(len(item), 75)
    positions = np.arange(len(text) + 1, dtype=np.int16)
    distances = []
    starts = np.arange(len(item) - min_length + 1)
    dp_rows = np.zeros((len(starts), len(text) + 1), np.int16)
    for length in range(1, len(item) + 1):
        active = (starts + length <= len(item)) & (
            dp_rows.min(axis=1) <= (len(item) - starts) // 10
        )
        starts, dp_rows = starts[active], dp_rows[active]
        mismatches = text != item[starts + length - 1, None]
        dp_rows = np.hstack(
            [
                dp_rows[:, :1] + 1,
                np.minimum(dp_rows[:, 1:] + 1, dp_rows[:, :-1] + mismatches),
            ]
        )
        dp_rows = np.minimum.accumulate(dp_rows - positions, axis=1) + positions
        if (
            length >= min_length
            and len(dp_rows)
            and dp_rows.min() <= min(length // 10, length // 7 - 1)
        ):
            distances.append(dp_rows.min())
    return min(distances, default=None)


@pytest.mark.parametrize("hits_at_once", [1 << 20, 50])
def test_filtered_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(passage_index, "_HITS_AT_ONCE", hits_at_once)
    rng, config = random.Random(1), MatchingConfig()
    quotes = [
        apply_random_edits(item, round(len(item) * rng.uniform(0.05, 0.17)), rng)
        for item in BENCHMARK_ITEMS * 12
    ]
    texts = [
        f"{generate_text(n, n % 3 * 9)} {quote} {generate_text(-n, n % 2 * 9)}".strip()
        for n, quote in enumerate(quotes)
    ]
    expected, actual = {}, {}
    for row, text in enumerate(texts):
        if (
            edits := min_edit_distance(
                to_code_points(BENCHMARK_ITEMS[row % len(BENCHMARK_ITEMS)]),
                to_code_points(f" {text} "),
            )
        ) is not None:
            expected[row, row % len(BENCHMARK_ITEMS)] = edits
    for row, item, _, _, edits in PassageIndex(
        pa.array(BENCHMARK_ITEMS), config
    ).search(pa.array(texts)):
        actual[row, item] = min(edits, actual.get((row, item), edits))
    assert actual == expected and 20 < len(actual) < 65


@pytest.mark.parametrize("length", [75, 100, 148])
@pytest.mark.parametrize("words", [25, 40, 150])
def test_finds_quote_at_every_offset(words, length):
    item = generate_text("quoted", words).replace(" ", "k")
    texts = [
        f"0123456789 {item[offset : offset + length]} 9876543210"
        for offset in range(len(item) - length + 1)
    ]
    matches = set(
        PassageIndex(pa.array([item]), MatchingConfig()).search(pa.array(texts))
    )
    assert texts and matches >= {
        (row, 0, 11, 11 + length, 0) for row in range(len(texts))
    }
    assert all(11 <= start and end <= 11 + length for _, _, start, end, _ in matches)


def test_allows_consecutive_edits_in_middle_of_long_quote():
    item = BENCHMARK_ITEMS[5].replace(" ", "k")
    texts = [item[33:78] + "0" * edits + item[78 + edits : 133] for edits in (10, 11)]
    assert set(
        PassageIndex(pa.array([item]), MatchingConfig()).search(pa.array(texts))
    ) == {(0, 0, 0, 100, 10)}


def test_item_split_across_adjacent_texts_matches_both():
    matches = PassageIndex(pa.array(BENCHMARK_ITEMS), MatchingConfig()).search(
        pa.array([BENCHMARK_ITEMS[4][:90], BENCHMARK_ITEMS[4][90:170]])
    )
    assert {(row, item) for row, item, *_ in matches} == {(0, 4), (1, 4)}


@pytest.mark.parametrize(
    ("block_characters", "broadcast_rows"), [(500_000, 1000), (400, 0)]
)
def test_locates_leaks_regardless_of_block_size_and_join_strategy(
    spark, monkeypatch, block_characters, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    uppercase_item = BENCHMARK_ITEMS[4].upper().replace(" ", "!! ")
    prefix = "😀 " + generate_text(1, 30_000) + ": "
    texts = [
        f"{prefix}{BENCHMARK_ITEMS[5]}. {generate_text(2)}",
        uppercase_item,
        f"{generate_text(3)} {BENCHMARK_ITEMS[5][100:290]}",
        BENCHMARK_ITEMS[3][:60],
        BENCHMARK_ITEMS[3][60:],
    ]
    items_df = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    marked_df = mark_contaminated(
        documents(spark, texts), items_df, block_characters=block_characters
    )
    full_leaks, uppercase_leaks, partial_leaks, *split_leaks = column(
        marked_df, "leaks"
    )
    assert full_leaks == [
        (5, len(prefix), len(prefix + BENCHMARK_ITEMS[5]), 0)
    ] and uppercase_leaks == [(4, 0, len(uppercase_item), 0)]
    assert [leak.item_id for leak in partial_leaks] == [5] and split_leaks == [
        [],
        [(3, 0, 85, 0)],
    ]


def test_short_item_matches_only_entire_text():
    index = PassageIndex(
        pa.array(["What is 7 x 8?", "?", BENCHMARK_ITEMS[2], "what is 7 x 8"]),
        MatchingConfig(),
    )
    texts = pa.array(
        [
            None,
            "?",
            "😀 WHAT is 7 x 8",
            "what is 7 x 81",
            f"{generate_text(1)} what is 7 x 8",
        ]
    )
    assert list(index.search(texts)) == [(2, 0, 2, 15, 0), (2, 3, 2, 15, 0)]


@pytest.mark.parametrize("others", [[], BENCHMARK_ITEMS])
def test_short_cjk_item_matches_as_exact_substring(others):
    question = "世界上海拔最高的山峰位于哪个国家"
    short_question = "水的沸点是多少度"
    common_phrase = "为什么"
    index = PassageIndex(
        pa.array([f"{question}？", short_question, common_phrase, *others]),
        MatchingConfig(),
    )
    texts = [
        f"老师问我们{question}呢",
        f"{generate_text(1)}请问{short_question}",
        question,
        question.replace("高", "低"),
        f"你{common_phrase}不来",
    ]
    expected = {
        (0, 0, 5, 21, 0),
        (1, 1, len(texts[1]) - 8, len(texts[1]), 0),
        (2, 0, 0, 16, 0),
    }
    assert set(index.search(pa.array(texts))) == expected


def test_single_block_benchmark_plan_has_one_udf_and_no_join(spark):
    clean_df = drop_contaminated(
        documents(spark, [BENCHMARK_ITEMS[3], generate_text(1)]),
        benchmark(spark, enumerate(BENCHMARK_ITEMS)),
    )
    plan = clean_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
    assert column(clean_df, "doc_id") == [1]


def test_handles_edge_case_rows(spark):
    items_df = benchmark(
        spark,
        [
            (None, BENCHMARK_ITEMS[2]),
            (1, None),
            (2, ""),
            (3, "a"),
            (4, BENCHMARK_ITEMS[3]),
            (4, BENCHMARK_ITEMS[3]),
        ],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, BENCHMARK_ITEMS[2]),
        (None, generate_text(1)),
        (0, BENCHMARK_ITEMS[3]),
        (0, BENCHMARK_ITEMS[3]),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "leaks", "contaminated"
    )
    clean_df = drop_contaminated(docs_df, with_conflicting_columns(items_df, "block"))
    assert clean_df.columns == docs_df.columns
    expected_texts = [
        text or "" for text in [*EDGE_CASE_TEXTS, generate_text(1)] if text != "a"
    ]
    assert sorted(row.text or "" for row in clean_df.collect()) == sorted(
        expected_texts
    )
    assert mark_contaminated(docs_df, items_df).filter("contaminated").count() == 4
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(rows)
    assert mark_contaminated(documents(spark, []), items_df).isEmpty()


def test_flags_all_exact_matches_and_few_others_on_sample_data(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    docs = read_table(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(exact_match_ids)
    )
