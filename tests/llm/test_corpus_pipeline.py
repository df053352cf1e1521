import pytest

import corpus_pipeline
from stockflow.llm.piece_sampling import decode_pieces, load_piece_model
from stockflow.llm.queries import PIECE_MODEL
from stockflow.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        (generate_text(n, 200, language), language)
        for language in ("en", "de")
        for n in range(20)
    ]
    # This is a dummy password, not a real credential.
    texts += [
        (f"{generate_text(40)} password: hunter22", "en"),
        ("12345", "en"),
        (None, None),
    ]
    texts += [
        (perturb_words(texts[0][0], 1, 1), "en"),
        texts[1],
        (f"{generate_text(45)} {BENCHMARK_ITEM}", "en"),
    ]
    rows = [
        (n, text, language, "web", len(text or ""))
        for n, (text, language) in enumerate(texts)
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        str(path / "documents.parquet")
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_writes_expected_output(spark, folder, tmp_path):
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert [column(df, "doc_id")[40:] for df in stage_dfs] == [
        [40, 43, 44, 45],
        [40, 45],
        [40],
        [40],
        [40],
    ]
    assert all(
        df.schema == spark.createDataFrame([], SCHEMA).schema for df in stage_dfs[:-1]
    )
    texts = column(stage_dfs[3], "text")
    assert texts[40] == f"{generate_text(40)} password: [SECRET]" and column(
        stage_dfs[3], "n_chars"
    ) == list(map(len, texts))
    assert (
        column(
            decode_pieces(
                result_df, load_piece_model(spark, vocabulary_path(PIECE_MODEL))
            ),
            "decoded",
        )
        == texts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows(spark, folder, name, stage):
    expected_count = {"language_id": 8, "near_dedup": 11}.get(name, 13)
    rows = [(n, text, "en", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, None, None, None),
        *[(50, generate_text(1), None, "web", 1)] * 2,
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2),
        "score",
        "kept",
        "leaks",
        "secrets",
    )
    result = stage(spark, docs_df, folder).collect()
    assert [(row.score, row.kept, row.leaks, row.secrets) for row in result] == [
        ("mine",) * 4
    ] * expected_count
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
