"""DataFrame helpers shared by the text operators."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockflow.functions.columns import ColumnOrName, as_column
from stockflow.llm.arrays import find_run_starts
from stockflow.sources.scratch import staged

Stage = Callable[[DataFrame], DataFrame]

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 10
BROADCAST_ROWS = 500_000


def chunk_udf(
    func: Callable[..., Sequence], fields: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF that processes each batch in small chunks.

    ``func`` takes one array per argument and returns one sequence per field. A chunk has at most
    ``CHUNK_ROWS`` rows and, excluding its last row, ``chunk_bytes`` of the first argument, which bounds
    working memory regardless of Spark's batch size. Rows are never split.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        get_lengths = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        sizes = (
            get_lengths(columns[0]).fill_null(0).to_numpy().astype(np.int64)
            + chunk_bytes // CHUNK_ROWS
        )
        boundaries = [
            *find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes),
            len(sizes),
        ]
        output_chunks = [pa.array([], pa.struct(arrow_fields))]
        for start, end in pairwise(boundaries):
            results = func(*(column[start:end] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields, strict=True)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(output_chunks)

    return F.arrow_udf(apply, schema)


def as_text(column: ColumnOrName) -> Column:
    """Cast a column to a string that Python can decode. Invalid UTF-8 bytes become replacement characters."""
    return F.make_valid_utf8(as_column(column).cast("string"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def as_generator(column: Column) -> Column:
    """Wrap a column in a generator so Spark does not inline it into downstream filters and projections."""
    return F.explode(F.array(column))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, as_generator(struct_column))
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def row_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) join key that handles null or duplicate ids and avoids skew from duplicate texts."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def join_facts(df: DataFrame, key: Column, facts_df: DataFrame, name: str) -> DataFrame:
    """Add an array column ``name`` with the distinct ``fact`` values in ``facts_df`` for each row's ``key``."""
    key_column = unique_column_name(df, "key")
    facts_column = unique_column_name(df, "facts")
    grouped_df = facts_df.groupBy(F.col("key").alias(key_column)).agg(
        F.sort_array(F.collect_set("fact")).alias(facts_column)
    )
    joined_df = df.join(
        broadcast_if_small(grouped_df, facts_df.count()),
        key == F.col(key_column),
        "left",
    )
    return joined_df.withColumn(name, F.coalesce(facts_column, F.array())).drop(
        key_column, facts_column
    )


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return (
        F.broadcast(df)
        if (df.count() if rows is None else rows) <= BROADCAST_ROWS
        else df
    )


def prepare_for_skew_join(summary: DataFrame, rows: int | None = None) -> DataFrame:
    """Prepare an aggregate for a skewed join: broadcast if the upper bound ``rows`` is small enough, else rebalance.

    Spark splits a skewed join key only if both sides come directly from a shuffle.
    """
    return (
        F.broadcast(summary)
        if rows is not None and rows <= BROADCAST_ROWS
        else summary.hint("rebalance")
    )


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. Tables are deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


def constant(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def find_range_index(
    value: Column, split_points: Sequence, element_type: str
) -> Column:
    """Count the sorted split points less than or equal to the value, using binary search."""
    bounds = constant(split_points, element_type)
    steps = constant(
        [1 << bit for bit in reversed(range(len(split_points).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= value, low + step
        ).otherwise(low),
    )
