"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frames import Stage, prepare_for_skew_join


def connected_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Map each id to the smallest id in its component, given edges from an ``id`` to a smaller ``root``.

    The smallest id of a component has no output row. In each iteration a node keeps only its smallest parent,
    hooks its other parents to that one, and moves to its grandparent (pointer jumping), halving long paths.
    No adjacency lists are collected, so a root with any number of members is only a skewed join key.
    """
    edges_df = stage(edges_df.select("id", "root", F.lit(True).alias("moved")))
    while True:
        num_edges, changed = edges_df.agg(F.count("*"), F.bool_or("moved")).first()
        if not changed:
            return edges_df.drop("moved")
        parents_df = prepare_for_skew_join(
            edges_df.groupBy("id").agg(F.min("root")), num_edges
        )
        joined_df = edges_df.join(parents_df.toDF("id", "own"), "id").join(
            parents_df.toDF("root", "next"), "root", "left"
        )
        should_hook = F.col("root") != F.col("own")
        next_edges_df = joined_df.select(
            F.when(should_hook, F.col("root")).otherwise(F.col("id")).alias("id"),
            F.when(should_hook, F.col("own"))
            .otherwise(F.coalesce("next", "root"))
            .alias("root"),
            (should_hook | F.col("next").isNotNull()).alias("moved"),
        )
        edges_df = stage(
            next_edges_df.groupBy("id", "root").agg(F.bool_or("moved").alias("moved"))
        )
