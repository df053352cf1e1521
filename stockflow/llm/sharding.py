"""Balanced sharding by sample-based range partitioning, using only DataFrame operations.

Records are sorted by group hash, then by id hash. Quantile boundaries from a size-weighted sample
split this order into many small ranges. Range sizes are computed exactly, oversized ranges are
resampled and split again, and consecutive ranges are combined into shards. Only boundaries and range
totals are collected to the client; their number depends only on the shard count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stockflow.llm.frames import constant, find_range_index, unique_column_name
from stockflow.sources.scratch import staged

_SORT_KEY_TYPE = "struct<key:long,tie:long>"
_HASH_SPACE_SIZE = 1 << 62


@dataclass(frozen=True)
class SplittingConfig:
    """Range partitioning granularity. Groups larger than about ``max_group_share`` of a shard may be split."""

    ranges_per_shard: int = 64
    samples_per_range: int = 32
    max_group_share: float = 0.05


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    record_id: Column,
    config: SplittingConfig = SplittingConfig(),
) -> DataFrame:
    """Add each record's zero-based ``shard`` and its ``slot``, a contiguous index within the shard.

    Records in the same group share a shard unless the group is too large for a balanced split. Records
    are never split, so few or very large records can leave shards empty. Sizes that are null or below 1
    count as 1, and null is a valid group or id. Rows with the same group and id get adjacent slots.
    The result is independent of input order and partitioning. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = F.struct(_hash(group).alias("key"), _hash(record_id).alias("tie"))
    weight = F.greatest(size.cast("long"), F.lit(1))
    with staged(df.select(sort_key.alias("place"), weight.alias("size"))) as sizes_df:
        boundaries, range_stats = _compute_range_partitions(
            sizes_df, num_shards, config
        )

    shard_by_range = [0] * (len(boundaries) + 1)
    slot_offsets = [0] * (len(boundaries) + 1)
    total_size = sum(stats.size for stats in range_stats)
    cumulative_size = 0
    shard_row_counts = [0] * num_shards
    for stats in range_stats:
        shard = shard_by_range[stats.range] = (
            (2 * cumulative_size + stats.size) * num_shards // (2 * total_size)
        )
        slot_offsets[stats.range] = shard_row_counts[shard]
        shard_row_counts[shard] += stats.rows
        cumulative_size += stats.size

    sort_key_column = unique_column_name(df, "place")
    range_column = unique_column_name(df, "range")
    bucketed_df = df.withColumn(sort_key_column, sort_key).withColumn(
        range_column, _assign_range(F.col(sort_key_column), boundaries)
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_column).orderBy(sort_key_column))
        - 1
    )
    return bucketed_df.withColumns(
        {
            "shard": F.get(constant(shard_by_range, "int"), range_column),
            "slot": F.get(constant(slot_offsets, "long"), range_column)
            + index_in_range,
        }
    ).drop(sort_key_column, range_column)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 2)


def _assign_range(sort_key: Column, boundaries: set[tuple[int, int]]) -> Column:
    return find_range_index(
        sort_key,
        [{"key": key, "tie": tiebreaker} for key, tiebreaker in sorted(boundaries)],
        _SORT_KEY_TYPE,
    )


def _compute_range_partitions(
    sizes_df: DataFrame, num_shards: int, config: SplittingConfig
) -> tuple[set[tuple[int, int]], list[Row]]:
    """Subdivide a single range until no oversized range can be split. Return the boundaries and range statistics."""
    boundaries: set[tuple[int, int]] = set()
    target_range_count = num_shards * config.ranges_per_shard
    while True:
        bucketed_df = sizes_df.withColumn(
            "range", _assign_range(F.col("place"), boundaries)
        )
        stats_df = bucketed_df.groupBy("range").agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            (F.min("place.key") == F.max("place.key")).alias("one_group"),
        )
        range_stats = sorted(stats_df.collect())
        target_size = sum(stats.size for stats in range_stats) / target_range_count
        max_group_size = target_size * config.ranges_per_shard * config.max_group_share
        oversized_ranges = [
            r
            for r in range_stats
            if r.size - r.largest > (max_group_size if r.one_group else 2 * target_size)
        ]
        if not oversized_ranges:
            return boundaries, range_stats
        oversized_df = bucketed_df.filter(
            F.array_contains(
                constant([stats.range for stats in oversized_ranges], "int"),
                F.col("range"),
            )
        )
        stride = sum(stats.size for stats in oversized_ranges) / (
            target_range_count * config.samples_per_range
        )
        new_boundaries = (
            _quantile_boundaries(
                _weighted_sample(oversized_df, stride, max_group_size), target_size
            )
            - boundaries
        )
        if not new_boundaries:
            return boundaries, range_stats
        boundaries |= new_boundaries


def _weighted_sample(
    bucketed_df: DataFrame, stride: float, max_group_size: float
) -> DataFrame:
    """Sample about one key per ``stride`` of size, weighted by the size it represents. Small groups collapse to one key."""
    sample_df = bucketed_df.filter(
        _hash(F.col("place")) / _HASH_SPACE_SIZE * stride < F.col("size")
    )
    key_weights_df = sample_df.groupBy("range", "place").agg(
        F.sum(F.greatest("size", F.lit(stride))).alias("weight")
    )
    is_splittable = (
        F.sum("weight").over(Window.partitionBy("range", "place.key")) > max_group_size
    )
    tiebreaker = F.when(is_splittable, F.col("place.tie")).otherwise(0).alias("tie")
    collapsed_df = key_weights_df.select(
        "range", "weight", F.struct("place.key", tiebreaker).alias("place")
    )
    return collapsed_df.groupBy("range", "place").agg(F.sum("weight").alias("weight"))


def _quantile_boundaries(
    sample_df: DataFrame, target_size: float
) -> set[tuple[int, int]]:
    """Return a boundary per ``target_size`` of cumulative weight. A group that fills a quantile gets its own range."""
    weight_midpoint = (
        F.sum("weight").over(Window.partitionBy("range").orderBy("place"))
        - F.col("weight") / 2
    )
    quantiles = sample_df.withColumn(
        "quantile", F.floor(weight_midpoint / target_size)
    ).groupBy("range", "quantile")
    starts = quantiles.agg(
        F.min("place").alias("place"), F.count("*").alias("places")
    ).collect()
    ends = {
        (start.place.key + 1, 0)
        for start in starts
        if start.places == 1 and start.place.tie == 0
    }
    return {tuple(start.place) for start in starts} | ends
