"""Detect benchmark contamination: documents that quote benchmark items exactly or with small edits.

The benchmark is indexed in blocks of bounded size, and each block requires one scan of the documents.
The first block is matched inline while producing the output, so a single-block benchmark
costs one scan and no join. See ``passage_index`` for the search algorithm.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frames import (
    as_text,
    join_facts,
    chunk_udf,
    as_generator,
    row_key,
    staging,
    unique_column_name,
)
from stockflow.llm.passage_index import MatchingConfig, PassageIndex
from stockflow.operators.ranking import running_totals
from stockflow.sources.scratch import checkpoint

BLOCK_CHARACTERS = 500_000


def mark_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the spans of each document that match a benchmark ``text``.

    Each leak has the benchmark ``item_id``, its ``start`` and exclusive ``end`` in code points, and the edit
    distance (``edits``) of its closest passage. The full text is searched. Null and empty texts are never flagged,
    null items match nothing, and an empty benchmark flags no documents. Ids may be null or duplicated
    on either side. All rows are preserved, and existing columns with the output names are overwritten.
    """
    marked_df = _with_leaks(
        docs_df,
        "leaks",
        _assign_benchmark_blocks(benchmark_df, block_characters),
        config,
        id_column,
        text_column,
    )
    return marked_df.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, leaving the columns unchanged."""
    leaks_column = unique_column_name(docs_df, "leaks")
    marked_df = _with_leaks(
        docs_df,
        leaks_column,
        _assign_benchmark_blocks(benchmark_df, BLOCK_CHARACTERS),
        config,
        id_column,
        text_column,
    )
    return marked_df.filter(F.size(leaks_column) == 0).drop(leaks_column)


def _assign_benchmark_blocks(
    benchmark_df: DataFrame, block_characters: int
) -> DataFrame:
    """Deduplicate the items and assign each to a ``block``. A block exceeds the size limit by at most one item."""
    items_df = (
        benchmark_df.select("item_id", as_text("text").alias("text"))
        .filter(F.length("text") > 0)
        .distinct()
    )
    items_df = running_totals(
        items_df, ["item_id", "text"], characters=F.length("text")
    )
    return items_df.withColumn(
        "block", F.floor((F.col("characters") - F.length("text")) / block_characters)
    )


def _with_leaks(
    docs_df: DataFrame,
    leaks_column: str,
    items_df: DataFrame,
    config: MatchingConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add each row's leaks as the array ``leaks_column``. Leaks from later blocks are precomputed and joined in."""
    id_type = items_df.schema["item_id"].dataType.simpleString()
    join_key = row_key(id_column, text_column)

    def find_leaks(block: int) -> Column:
        search_udf = _make_leak_search_udf(
            items_df.filter(F.col("block") == block).toArrow(), id_type, config
        )
        return search_udf(as_text(text_column))["leaks"]

    leaks = find_leaks(0)
    if remaining_blocks := [
        row.block
        for row in items_df.select("block")
        .filter(F.col("block") > 0)
        .distinct()
        .collect()
    ]:
        with staging() as stage:
            leak_dfs = [
                stage(
                    docs_df.select(
                        join_key.alias("key"), F.explode(find_leaks(n)).alias("fact")
                    )
                )
                for n in remaining_blocks
            ]
            docs_df = join_facts(
                docs_df,
                join_key,
                checkpoint(reduce(DataFrame.union, leak_dfs)),
                leaks_column,
            )
        leaks = F.concat(leaks, leaks_column)
    return docs_df.withColumn(
        leaks_column, as_generator(F.sort_array(F.array_distinct(leaks)))
    )


def _make_leak_search_udf(items: pa.Table, id_type: str, config: MatchingConfig):
    """Build a UDF that finds leaks of these items in a text, merging overlapping matches of the same item."""
    index = PassageIndex(items["text"].combine_chunks(), config)
    item_ids = items["item_id"].to_pylist()

    def search(texts: pa.Array) -> list[list[list[dict]]]:
        leaks = [[] for _ in range(len(texts))]
        previous_key = None
        for row, item, start, end, edits in sorted(index.search(texts)):
            if (row, item) == previous_key and start <= (leak := leaks[row][-1])["end"]:
                leak.update(end=max(end, leak["end"]), edits=min(edits, leak["edits"]))
            else:
                leaks[row].append(
                    {
                        "item_id": item_ids[item],
                        "start": start,
                        "end": end,
                        "edits": edits,
                    }
                )
            previous_key = row, item
        return [leaks]

    return chunk_udf(
        search, f"leaks array<struct<item_id {id_type}, start int, end int, edits int>>"
    )
