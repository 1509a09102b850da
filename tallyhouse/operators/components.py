"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns, explode_records
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the undirected edge list (`node`, `neighbour`).

    Each iteration contracts every node into a nearby representative, and the edges between representatives form
    the next graph. A large fraction of the nodes is removed each time, so even a long chain takes a logarithmic
    number of progressively smaller iterations. Neighbours are aggregated, never collected into adjacency lists.
    Nodes with only a self-loop are omitted.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    edges = edges.select(
        explode_records(
            [node, neighbour], alias_columns(node=neighbour, neighbour=node)
        )
    )
    mappings = []
    while True:
        edges = materialize(edges.where(node != neighbour).distinct())
        if edges.isEmpty():
            break
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, mappings[-1]), mappings[-1]
        )

    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        leader_labels = labels.toDF("leader", "component")
        labels = skew_join(mapping, leader_labels, "leader", "left").select(
            "node", F.coalesce("component", "leader")
        )
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the highest-priority node among itself and its neighbours, then apply one pointer jump.

    Priority is floor(log2(degree)), so a hub's neighbours contract into it in one iteration. A hash breaks ties.
    """
    priority = F.struct(
        F.floor(F.log2(F.count("*"))), F.xxhash64(F.lit(seed), "neighbour"), "neighbour"
    )
    priorities = edges.groupBy("neighbour").agg(priority.alias("strength"))
    candidates = (
        skew_join(edges, priorities, "neighbour")
        .select("node", "strength")
        .union(priorities)
    )
    choices = candidates.groupBy("node").agg(
        F.max("strength")["neighbour"].alias("choice")
    )
    return skew_join(choices, choices.toDF("choice", "leader"), "choice").select(
        "node", "leader"
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, representatives: DataFrame
) -> DataFrame:
    return (
        skew_join(edges, representatives, "node")
        .select("neighbour", "leader")
        .toDF("node", "neighbour")
    )
