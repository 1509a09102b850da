"""Connected components of the near-duplicate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.runtime import Batches, map_batches, stores_result
from tallyhouse.operators.components import connected_components

# A single task merges this many edges (8 MB) in well under a second, whereas a distributed pass takes a dozen stages.
EDGES_PER_TASK = 500_000


@stores_result
def linked_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per `node` with its `component`, given materialized edges (`node`, `neighbour`).

    The edges are counted first. Above `edges_per_task`, distributed graph contraction is used, with the same result.
    """
    if edges.count() > edges_per_task:
        return connected_components(edges)
    return map_batches(
        edges.coalesce(1), _merge_components, "node long, component long"
    )


def _merge_components(batches: Batches) -> Batches:
    """Run union-find: attach each root to its smallest adjacent root and compress paths until no edge joins two trees."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["neighbour"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
