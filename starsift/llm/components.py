"""Connected components of a graph represented as a DataFrame of edges."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize, temporary_table
from starsift.sources.tables import broadcast_if_small, compact_if_small


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return a materialized table of ``(vertex, root)`` for every non-root vertex.

    ``input_edges`` has two vertex columns, and ``root`` is the smallest vertex in the component. In
    each iteration a vertex takes its smallest neighbour as parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and
    Tarjan, 2019). Paths shrink geometrically, the edge count never grows, and no vertex's adjacency
    list is collected in a single task.
    """
    high = F.greatest(*input_edges.columns)
    low = F.least(*input_edges.columns)
    edges = input_edges.filter(high > low).select(
        high.alias("vertex"), low.alias("root")
    )
    with ExitStack() as stack:
        edges = stack.enter_context(temporary_table(compact_if_small(edges)))
        while True:
            with stack.pop_all(), temporary_table(_find_parents(edges)) as parents:
                edges = stack.enter_context(
                    temporary_table(_contract_edges(edges, parents))
                )
            if edges.filter("moved").isEmpty():
                return materialize(edges.drop("moved"))


def _find_parents(edges: DataFrame) -> DataFrame:
    return compact_if_small(edges.groupBy("vertex").agg(F.min("root").alias("parent")))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    parents = broadcast_if_small(parents)
    joined_df = edges.join(parents, "vertex").join(
        parents.toDF("root", "above"), "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("parent")
    source = F.when(is_parent_edge, F.col("vertex")).otherwise(F.col("parent"))
    endpoints = source, F.coalesce("above", "root")
    has_moved = ~is_parent_edge | F.col("above").isNotNull()
    return compact_if_small(
        joined_df.groupBy(
            F.greatest(*endpoints).alias("vertex"), F.least(*endpoints).alias("root")
        )
        .agg(F.bool_or(has_moved).alias("moved"))
        .filter("vertex > root")
    )
