"""Union and join helpers shared across plans."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_summary(
    detail_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a summary with one row per key onto a detail table with many rows per key.

    The summary grows with the data, so it is not broadcast. Its partitions are far smaller than
    those of ``detail_df``, so a shuffle hash join is used to avoid sorting the large side.
    """
    return detail_df.join(summary_df.hint("shuffle_hash"), list(keys), "left")


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return create_literal_df(
        spark, {name: F.lit(None).cast(data_type) for name, data_type in schema.items()}
    ).limit(0)


def create_literal_df(spark: SparkSession, columns: Mapping[str, Column]) -> DataFrame:
    """Create a DataFrame from constant expressions. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(*alias_columns(columns))
