"""Connected components of a graph of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import checkpointed

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`) with its `component`, the smallest reachable node. Ignore self-loops.

    Each recursion level contracts every node into the neighbour that ranks first in a random order, shrinking the
    graph by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
    contractions", 2018). Only aggregations and salted joins are used, so nodes can have any degree. Once at most
    `links_per_task` edges remain, the graph is solved in memory in a single task.
    """
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = checkpointed(canonical_edges.distinct())
    if edges.count() <= links_per_task:
        return checkpointed(
            edges.coalesce(1).mapInArrow(
                _label_components_locally, "node long, component long"
            )
        )

    neighbours = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    neighbours = neighbours.select("node", F.explode(F.array("a", "b")).alias("other"))
    first_neighbour = F.min_by("other", F.xxhash64("other", F.lit(level)))
    contractions = checkpointed(
        neighbours.groupBy("node").agg(first_neighbour.alias("into"))
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        remapped = Lookup.measure(
            contractions.withColumnRenamed("node", endpoint)
        ).join(edges, [endpoint], other_endpoint)
        edges = remapped.select(F.col("into").alias(endpoint), other_endpoint)

    contracted_roots = connected_components(edges, links_per_task, level + 1).toDF(
        "into", "root"
    )
    node_roots = Lookup.measure(contracted_roots).join(contractions, ["into"], "node")
    node_roots = checkpointed(
        node_roots.select("node", F.coalesce("root", "into").alias("root"))
    )
    component_ids = Lookup.compute(
        node_roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return checkpointed(
        component_ids.join(node_roots, ["root"], "node").select("node", "component")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    parents = np.arange(len(nodes))
    while not np.array_equal(*(roots := parents[endpoints])):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
