"""Connected components, with an iteration count logarithmic in graph size regardless of diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014). A link is an edge directed from a `member` to a smaller `root`. Each step is
a per-node minimum and a join, so no task has to collect the neighbours of a high-degree node.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.joins import salted_join
from txrisk.sources.scratch import IterationCheckpoint, materialize

# Number of links a task buffers before contracting them.
_LINKS_PER_BLOCK = 250_000

# Pickle `contract_to_stars` by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `member` of a two-column undirected edge list to the smallest node in its component.

    That node is the component's `root` and has no row of its own.
    """
    src, dst = map(F.col, edges.columns)
    links = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("member"), F.least(src, dst).alias("root")
    )
    checkpoint = IterationCheckpoint(edges.sparkSession)
    links = checkpoint.advance(partial(_contract_locally, links))
    while not _is_star_forest(links):
        links = checkpoint.advance(partial(_run_star_iteration, links))
    return links


def _run_star_iteration(links: DataFrame) -> DataFrame:
    return _contract_locally(_small_star(materialize(_large_star(links))))


def _min_root_per_member(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy(F.col("member").alias(key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(links, _min_root_per_member(links, "root"), ["root"], "member")
    return joined.select("member", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(
        links, _min_root_per_member(links, "member"), ["member"], "root"
    )
    member = F.when(F.col("root") == F.col("smallest"), F.col("member")).otherwise(
        F.col("root")
    )
    return joined.select(
        member.alias("member"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every member has exactly one outgoing link and no incoming links."""
    nodes = links.select(
        F.posexplode(F.array("root", "member")).alias("is_member", "node")
    )
    degrees = nodes.groupBy("node").agg(
        F.max("is_member").alias("is_member"), F.count("*").alias("n")
    )
    return degrees.filter("is_member = 1 AND n > 1").isEmpty()


def _contract_locally(links: DataFrame) -> DataFrame:
    """Contract each block of links into stars. This map-side combine reduces the iteration count."""

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _LINKS_PER_BLOCK:
                yield contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield contract_to_stars(pa.concat_batches(buffer))

    materialized = materialize(links)
    return materialized.coalesce(
        materialized.count() // _LINKS_PER_BLOCK + 1
    ).mapInArrow(contract_partition, materialized.schema)


def contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a batch to one link per non-root node, pointing to the smallest node in its component."""
    endpoints = pa.concat_arrays(links.columns)
    nodes = endpoints.unique().sort()
    members, roots = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[members] != parent[roots]).any():
        pairs = np.sort([parent[members], parent[roots]], axis=0)
        np.minimum.at(parent, pairs[1], pairs[0])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(parent[non_roots])], links.schema
    )
