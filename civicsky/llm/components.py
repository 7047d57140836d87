"""Connected components of a document graph."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civicsky.operators.skew import join_lookup
from civicsky.scratch import materialize, materialize_with_count


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of `input_edges` (doc_id, other) with the smallest ID in its component, as `component_id`.

    The root of each component (the node with that smallest ID) is omitted from the result.

    Each iteration attaches every node to its smallest neighbor's parent and rewires its remaining edges to
    the parents. The edge count never grows, paths shrink geometrically, and the edges of a high-degree node
    are only aggregated or looked up, never collected. `input_edges` is read twice and should be materialized.
    """
    edges = input_edges.select(
        F.greatest("doc_id", "other").alias("high"),
        F.least("doc_id", "other").alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        parents, row_count = materialize_with_count(
            edges.groupBy("high").agg(F.min("low"))
        )
        for endpoint in ("high", "low"):
            edges = join_lookup(
                edges,
                parents.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                lookup_rows=row_count,
            )
        high_parent = F.col("high_parent")
        low_parent = F.coalesce("low_parent", "low")
        is_parent_edge = F.col("low") == high_parent
        observation = Observation()
        edges = materialize(
            edges.select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.greatest(high_parent, low_parent))
                .alias("high"),
                F.least(high_parent, low_parent).alias("low"),
                (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
            )
            .filter(F.col("high") != F.col("low"))
            .observe(observation, F.count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get["moved"]:
            return materialize(edges.distinct().toDF("doc_id", "component_id"))


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id`; a document with no edges is its own component."""
    labeled = df.join(components, "doc_id", "left")
    return labeled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
