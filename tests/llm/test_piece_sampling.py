import math
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stockflow.llm import piece_lattice
from stockflow.llm.piece_sampling import PieceModel, decode_pieces, encode_pieces
from stockflow.llm.queries import PIECE_MODEL
from stockflow.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = st.lists(
    st.sampled_from([" ", "   ", "▁", "\n", "<s>", "<0x41>", "the", "é", "语"])
    | st.text(max_size=3)
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(vocabulary_path(PIECE_MODEL)).read_bytes(), alpha=0.2)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[end:], processor)
            )


@pytest.mark.parametrize("text", ["there", "né à", "a   b"])
def test_samples_match_exact_segmentation_distribution(model, library, text):
    paths = list(enumerate_segmentations("▁" + text.replace(" ", "▁"), library))
    weights = [math.exp(model.lattice.log_weights[list(path)].sum()) for path in paths]
    seeds = np.random.default_rng(1).integers(-(2**63), 2**63, 40_000)
    ids, offsets = model.encode([text.encode()] * len(seeds), seeds)
    path_counts = Counter(
        tuple(ids[start:end].tolist()) for start, end in pairwise(offsets)
    )
    assert path_counts.keys() <= set(paths) and len(path_counts) > 3
    assert [path_counts[path] / len(seeds) for path in paths] == pytest.approx(
        np.array(weights) / sum(weights), abs=0.01
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(TEXTS.map("".join), min_size=1, max_size=3),
    st.integers(-(2**63), 2**63 - 1),
)
def test_text_round_trips_through_both_decoders(model, library, texts, seed):
    encoded = [text.encode() for text in texts]
    ids, offsets = model.encode(encoded, np.full(len(texts), seed))
    assert model.decode(ids, offsets) == encoded
    assert [
        library.decode(ids[start:end].tolist()) for start, end in pairwise(offsets)
    ] == texts


@pytest.mark.parametrize("together", [1, 10**9])
def test_batched_and_sequential_encoding_produce_same_pieces(
    model, monkeypatch, together
):
    texts = [
        text.encode()
        for text in (
            generate_text(1),
            generate_text(2, language="ru"),
            "-" * 300 + " 😀" + " " * 70,
        )
    ]
    expected = model.encode(texts, np.arange(3))[0]
    monkeypatch.setattr(piece_lattice, "_MIN_TOGETHER", together)
    assert np.array_equal(model.encode(texts, np.arange(3))[0], expected)


def test_sampling_depends_only_on_text_key_and_seed(spark, model):
    docs_df = documents(spark, [generate_text(1)] * 20)
    samples = column(encode_pieces(docs_df, model), "piece_ids")
    assert len(set(map(tuple, samples))) == 20
    assert (
        column(
            encode_pieces(docs_df.filter("doc_id >= 7").repartition(3), model),
            "piece_ids",
        )
        == samples[7:]
    )
    assert column(encode_pieces(docs_df, model, seed=1), "piece_ids")[0] != samples[0]


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1)),
        (None, generate_text(1)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
        "piece_ids",
        "decoded",
    )
    result = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert [(row.decoded, row.lossless) for row in result] == [
        (text or "", True) for _, text in rows
    ]
    assert (
        result[0].piece_ids == result[1].piece_ids == []
        and result[-1].piece_ids == result[-2].piece_ids
    )
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_decoding_tolerates_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, [library.bos_id(), word_id, None, -5, 10**6]),
        (2, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>"), model
    )
    assert column(decoded_df, "decoded") == ["", "the", "\N{REPLACEMENT CHARACTER}"]
