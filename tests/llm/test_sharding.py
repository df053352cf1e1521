import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from stockflow.llm.queries import document_shards
from stockflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def shard(df, num_shards=8):
    return assign_shards(
        df, num_shards, F.col("bytes"), F.col("group"), F.col("number")
    )


def records(spark, group_key):
    size = 1 + F.pow(F.pmod(F.xxhash64(group_key), F.lit(30)), 2).cast("long")
    return spark.range(30_000).select(
        F.col("id").alias("number"), group_key.alias("group"), size.alias("bytes")
    )


def group_by_shard(rows):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return rows_by_shard


def test_splits_skewed_group_and_colocates_small_groups(spark):
    rows = shard(
        records(spark, F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 7001))
    ).collect()
    shard_sizes = [
        sum(row.bytes for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert (
        len(rows) == 30_000
        and len(shard_sizes) == 8
        and max(shard_sizes) < 1.06 * min(shard_sizes)
    )
    shards_by_group = defaultdict(set)
    for row in rows:
        shards_by_group[row.group].add(row.shard)
    assert [group for group, shards in shards_by_group.items() if len(shards) > 1] == [
        -1
    ]


def test_sharding_is_independent_of_partitioning_and_uses_no_python_udfs(spark):
    df = records(spark, F.col("id")).filter(F.col("number") < 2000)
    result = shard(df)
    assert sorted(result.collect()) == sorted(shard(df.repartition(5)).collect())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "SinglePartition", "Join")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, "a", 0),
        (1, "a", -5),
        (2, "b", 10**12),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "number long, group string, bytes long"),
        "slot",
        "_place0",
    )
    result = shard(df).collect()
    assert (
        len(result) == 5
        and set(group_by_shard(result)) <= set(range(8))
        and result[0]["_place0"] == "mine"
    )
    assert shard(df.limit(0)).isEmpty()


def test_written_shards_contain_all_records_in_slot_order(spark, tmp_path):
    sharded = shard(records(spark, F.col("id")).filter(F.col("number") < 500), 2)
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=100)
    slots_per_file = [
        [row.slot for row in spark.read.parquet(str(f)).collect()]
        for f in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) <= 100
        for slots in slots_per_file
    )


def test_document_shards_reports_byte_sizes_and_checksums(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(document_shards(spark, str(tmp_path)).collect())
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded
    ]
    assert set(group_by_shard(rows)) <= set(range(16))
