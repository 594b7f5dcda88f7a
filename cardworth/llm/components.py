"""Connected components implemented using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cardworth.llm.skew import salted_join, with_salt
from cardworth.runtime import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest node reachable from it.

    Self-loops and edges with a null endpoint are ignored. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. This takes about log n iterations even for a chain and never increases
    the edge count. Edges of high-degree nodes are salted to limit skew, and each iteration starts from a checkpoint.
    """
    edges = _canonicalize_edges(edges_df)
    while True:
        by_node = edges.select(
            inline(array(_endpoint_struct("high", 1), _endpoint_struct("low", 0)))
        ).groupBy("node")
        degree = count("*").alias("size")
        nodes = checkpoint(
            by_node.agg(
                F.min("low").alias("component"), F.sum("down").alias("down"), degree
            )
        )
        if nodes.where("down > 0 and size > 1").count() == 0:
            return nodes.select("node", "component")
        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        relinked = salted_join(
            edges.withColumnRenamed("low", "node"),
            nodes.where("size > down"),
            ["node"],
            "high",
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them. A high-degree node is
        # processed per salt bucket, so it keeps one smaller neighbour per bucket for the next iteration.
        relinked = with_salt(
            relinked, nodes.selectExpr("node as high", "down as size"), ["high"], "node"
        )
        relinked = relinked.withColumn(
            "lowest", F.min("component").over(Window.partitionBy("high", "salt"))
        )
        src_node = when(col("component") == col("lowest"), col("high")).otherwise(
            col("component")
        )
        edges = _canonicalize_edges(relinked.select(src_node, "lowest"))


def _endpoint_struct(node_col: str, is_high: int) -> Column:
    return struct(col(node_col).alias("node"), "low", lit(is_high).alias("down"))


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    valid_df = edges_df.toDF("a", "b").where("a != b")
    return checkpoint(
        valid_df.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
