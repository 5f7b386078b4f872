"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from listing_lake.operators import joins
from listing_lake.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that an edge (a, b) connects to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each step, every node picks as its
    representative the first of itself and its neighbours in a random order, and the edges are relabelled with
    those representatives. The graph shrinks by a constant factor per step in expectation, regardless of topology.
    """
    edges = materialize(_symmetrize_edges(input_edges), "edges")
    steps: list[tuple[DataFrame, DataFrame | None]] = []
    while (edge_count := edges.count()) or not steps:
        labels = materialize(_select_representatives(edges, step=len(steps)), "leaders")
        hot_keys = (
            joins.find_hot_keys(edges, ["a"])
            if edge_count > joins.ROWS_PER_SALT
            else None
        )
        steps.append((labels, hot_keys))
        edges = materialize(
            _symmetrize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", labels, hot_keys), "b", labels, hot_keys
                )
            ),
            "edges",
        )

    # Compose the labels in reverse, starting from the smallest step, so each join is only as large as its step.
    components, _ = steps.pop()
    for labels, hot_keys in reversed(steps):
        components = _relabel_nodes(labels, "leader", components, hot_keys)
    return components.withColumnRenamed("leader", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.filter(col("a") != col("b")).select(inline(directions)).distinct()


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    # The first step orders by ID, which immediately contracts all nodes adjacent to a minimum ID.
    sort_key = xxhash64(lit(step), "candidate") if step else col("candidate")
    candidates = edges.select(
        col("a").alias("node"), explode(array("a", "b")).alias("candidate")
    )
    return candidates.groupBy("node").agg(min_by("candidate", sort_key).alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Replace each node in `column` with its representative from `labels`, if it has one."""
    mapping = labels.select(col("node").alias(column), col("leader").alias("followed"))
    joined = joins.salted_join(df, mapping, [column], "left", hot_keys)
    return joined.withColumn(column, coalesce("followed", column)).select(*df.columns)
