"""Connected components via iterative minimum-neighbour hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrate.llm.corpus import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has columns ``node`` and ``root``, where ``root < node``. Each iteration links a
    node's smaller neighbours to the smallest of them, then applies one pointer-jumping step, which
    halves long chains. Edges are only joined, never collected into adjacency lists, so high-degree
    nodes are safe.
    """
    while True:
        parents_df = edges_df.groupBy("node").agg(
            F.min("root").alias("parent"),
            (F.min("root") != F.max("root")).alias("forks"),
        )
        parents_df = materialize(parents_df, "parents")
        ancestors_df = parents_df.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        forest_df = parents_df.select("node", F.col("parent").alias("root"), "forks")
        if (
            forest_df.join(ancestors_df, "root", "left")
            .filter("forks or above is not null")
            .isEmpty()
        ):
            return forest_df.drop("forks")
        relinked_df = edges_df.join(parents_df, "node").select(
            F.when(F.col("root") == F.col("parent"), F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.col("parent").alias("root"),
        )
        compressed_df = relinked_df.join(ancestors_df, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        edges_df = materialize(compressed_df, "links")
