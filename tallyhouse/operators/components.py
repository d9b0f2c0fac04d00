"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration ranks
nodes by a new hash and merges every node into its lowest-ranked neighbour (or itself). This removes a constant fraction
of the nodes regardless of graph shape, so a chain of n nodes takes about log n iterations rather than n.

The first iteration ranks nodes by id instead, which immediately collapses any star centred on its smallest id.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder


def connected_components(
    edges: DataFrame, output_folder: Folder | None = None
) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Nodes with only self-loops are omitted. The result is materialized, under ``output_folder`` if given.
    """
    with scratch_folder(edges.sparkSession) as work_folder:
        mappings = []
        edges = materialize(edges.filter("a != b"), work_folder)
        for iteration in count():
            mapping = materialize(_find_min_neighbours(edges, iteration), work_folder)
            mappings.append(mapping)
            edges = materialize(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                ),
                work_folder,
            )
            if edges.isEmpty():
                break
        # Compose the mappings in reverse order, since the later ones are smaller.
        labels = mappings.pop()
        while len(mappings) > 1:
            labels = materialize(
                _relabel_nodes(mappings.pop(), "component", labels), work_folder
            )
        return materialize(
            _relabel_nodes(mappings.pop(), "component", labels) if mappings else labels,
            output_folder,
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    ranks = {
        endpoint: F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.lit(0)
        for endpoint in ("a", "b")
    }
    ranked_endpoints = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    joined = lookup(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
