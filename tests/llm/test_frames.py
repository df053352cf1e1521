import pyarrow as pa
from pyspark.sql import functions as F

from stockflow.llm.frames import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    as_text,
    chunk_udf,
    find_range_index,
    with_struct_fields,
)
from tests.llm.corpus import column, documents


def test_chunks_respect_row_and_byte_limits_without_splitting_rows(spark):
    chunk_info_udf = chunk_udf(
        lambda texts: [[len(texts)] * len(texts), texts], "rows int, seen string"
    )
    texts = [""] * (CHUNK_ROWS + 1) + ["x" * 3 * CHUNK_BYTES, "y" * CHUNK_BYTES, None]
    result_df = with_struct_fields(
        documents(spark, texts).coalesce(1), chunk_info_udf("text")
    )
    assert (
        column(result_df, "rows") == [CHUNK_ROWS] * CHUNK_ROWS + [2, 2, 1, 1]
        and column(result_df, "seen") == texts
    )


def test_filter_on_udf_result_evaluates_udf_once(spark):
    length_udf = chunk_udf(
        lambda texts: [pa.array(map(len, texts.to_pylist()))], "length long"
    )
    filtered_df = with_struct_fields(
        documents(spark, ["a", "bc"]), length_udf("text")
    ).filter("length > 1")
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert column(filtered_df, "length") == [2]


def test_invalid_utf8_is_passed_to_udf_as_replacement_characters(spark):
    identity_udf = chunk_udf(lambda texts: [texts.to_pylist()], "text string")
    assert (
        spark.range(1).select(identity_udf(as_text(F.lit(b"a\xff")))).first()[0].text
        == "a\N{REPLACEMENT CHARACTER}"
    )


def test_range_index_counts_boundaries_at_or_below_value(spark):
    for boundaries in ([], [3], [1, 2, 4, 7, 8]):
        rows = (
            spark.range(10)
            .select(find_range_index(F.col("id"), boundaries, "long"))
            .collect()
        )
        assert [row[0] for row in rows] == [
            sum(boundary <= n for boundary in boundaries) for n in range(10)
        ]
