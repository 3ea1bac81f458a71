"""Find near-duplicate embeddings using NN-descent (Dong, Charikar and Li, WWW 2011).

Each node keeps a list of the nearest neighbours found so far, and every pass compares the node with
its neighbours' neighbours. The lists are initialized, and refreshed in each pass, with nodes that are
nearby when all nodes are sorted by the signs of random projections.

A link is a pair of nodes whose similarity reaches the threshold. A neighbour list is saturated once
it has `list_size` links. It then grows to hold every further link, since lists are stored as table
rows and have no size limit. The saturated nodes of a dense cluster pool their lists under one leader,
so that their neighbours are compared once rather than once per node.

Large groups of duplicates are never expanded into pairs. Exact duplicates collapse into one node.
Near-duplicates within half the threshold angle of a common centroid form a ball: by the triangle
inequality they are all linked, so their links are only counted, and the search is limited to links
that leave the ball.

Passes continue until an audit, which compares a sample of nodes with all nodes, shows the target recall.
The sample grows until enough of its nodes have links. If links are too rare for that, the recall is
unknown, and the search continues until a pass adds no links.
"""

import math
import warnings
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.node_meetings import CANDIDATES_SCHEMA, CandidateGenerator
from txrisk.llm.salting import salted_lookup, with_group_totals
from txrisk.llm.vectors import (
    to_padded_matrix,
    get_count_and_dimension,
    sample_vectors,
    rowwise_dot,
    exclude_sampled,
    deduplicate_vectors,
    l2_normalize_rows,
    vector_digest,
)
from txrisk.operators.components import connected_components
from txrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_result,
    create_small_dataframe,
)

SIMILARITY_THRESHOLD = 0.9

_NO_MIN_SIMILARITY = -2.0
_BALL_SORT_ORDERS = 3
_BALL_MARGIN = 1e-9
_BALLS_SCHEMA = "id long, root long, ball long, ball_copies long"

# The search has converged when at most this fraction of linked nodes got their first link in the latest pass.
_CONVERGENCE_GROWTH_RATE = 0.01


@dataclass(frozen=True)
class DescentSettings:
    """Tuning parameters for NN-descent.

    `projections` is the number of sort orders tried per pass; twice as many initialize the neighbour lists.

    The audit samples up to `max_audit_blocks` blocks of `audit_nodes` nodes. It stops once it covers
    all nodes or has `min_audit_linked` nodes with a link outside their ball.
    """

    list_size: int = 8
    projections: int = 6
    tile_nodes: int = 512
    min_ball_nodes: int = 32
    audit_nodes: int = 2_000
    target_recall: float = 0.995
    max_passes: int = 10
    seed: int = 42
    min_audit_linked: int = 200
    max_audit_blocks: int = 32


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Return `n_links`, `component_id`, `kept` and the search's `audited_recall` for each `vec_id`.

    Two vectors are linked if the search finds that their cosine similarity is at least `threshold` in
    double precision. `n_links` counts the other directly linked vectors, including exact duplicates.
    `component_id` is the smallest id in the connected component, and that vector is marked `kept`.
    `audited_recall` is null if links are too rare for the audit to measure it. Warns if recall is below
    target after the last pass or, when recall is null, if the last pass still added links.

    Vectors that are null, empty, zero or contain non-finite values have no links, and shorter vectors
    are zero-padded. Rows are deduplicated by id. Rows with a null id produce a single row that is kept
    and has no links. An empty input gives an empty result.
    """

    def build() -> DataFrame:
        vectors = materialize(
            deduplicate_vectors(embeddings).withColumn("digest", vector_digest())
        )
        aggs = (
            F.min("id").alias("id"),
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
        )
        nodes = materialize(vectors.dropna().groupBy("digest").agg(*aggs))
        balls, links, recall = _NNDescent(
            nodes.drop("digest"), threshold, settings
        ).run()

        edges = (
            links.filter("id < other")
            .select("id", "other")
            .union(balls.select("id", "root"))
        )
        enriched_nodes = (
            nodes.join(
                links.groupBy("id").agg(F.sum("copies").alias("linked")), "id", "left"
            )
            .join(balls.select("id", "ball_copies"), "id", "left")
            .join(connected_components(edges).toDF("id", "root"), "id", "left")
        )
        n_links = (
            F.coalesce("ball_copies", "copies") - 1 + F.coalesce("linked", F.lit(0))
        )
        result_struct = F.struct(
            n_links.alias("n_links"), F.coalesce("root", "id").alias("root")
        )
        results = enriched_nodes.select("digest", result_struct)
        component_id = F.coalesce("outcome.root", "id")
        return salted_lookup(
            vectors.drop("vector"), F.col("digest"), results, "outcome", "id"
        ).select(
            F.col("id").alias("vec_id"),
            F.coalesce("outcome.n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )

    return materialize_result(embeddings.sparkSession, build)


class _NNDescent:
    """A single search over a materialized DataFrame of distinct vectors with `id`, `vector` and `copies` columns."""

    def __init__(self, nodes: DataFrame, threshold: float, settings: DescentSettings):
        self._nodes = nodes
        self._threshold = threshold
        self._settings = settings
        self._count, width = get_count_and_dimension(nodes)
        self._meetings = CandidateGenerator(width, threshold, settings.list_size)
        self._is_link = F.col("cosine") >= threshold
        self._random = np.random.default_rng(settings.seed)

    def run(self) -> tuple[DataFrame, DataFrame, float | None]:
        """Return the ball members, all other links in both directions, and the audited recall of those links."""
        spark = self._nodes.sparkSession
        settings = self._settings
        if self._count < 2:
            return (
                create_small_dataframe(spark, [], _BALLS_SCHEMA),
                create_small_dataframe(spark, [], CANDIDATES_SCHEMA),
                1.0,
            )
        balls = materialize_result(spark, self._balls)
        nodes = materialize(self._nodes.join(balls.select("id", "ball"), "id", "left"))
        ground_truth, is_conclusive = self._audit_sample(nodes)

        graph_checkpoint = IterationCheckpoint(spark)
        stats_checkpoint = IterationCheckpoint(spark)
        graph = graph_checkpoint.advance(partial(self._seeded, nodes))
        node_stats = stats_checkpoint.advance(partial(self._summary, nodes, graph))
        (recall, linked_nodes, link_count), converged = (
            _estimate_recall(node_stats, ground_truth),
            False,
        )
        for _ in range(settings.max_passes):
            graph = graph_checkpoint.advance(
                partial(self._refined, nodes, graph, node_stats)
            )
            node_stats = stats_checkpoint.advance(partial(self._summary, nodes, graph))
            prev_linked_nodes, prev_link_count, (recall, linked_nodes, link_count) = (
                linked_nodes,
                link_count,
                _estimate_recall(node_stats, ground_truth),
            )
            converged = (
                linked_nodes - prev_linked_nodes
                <= _CONVERGENCE_GROWTH_RATE * linked_nodes
                if is_conclusive
                else link_count == prev_link_count
            )
            if recall >= settings.target_recall and converged:
                break
        if recall < settings.target_recall:
            warnings.warn(
                f"the audit found only {recall:.1%} of the links; allow more passes",
                stacklevel=2,
            )
        elif not is_conclusive and not converged:
            warnings.warn(
                "links are too rare to audit and the search has not settled; allow more passes",
                stacklevel=2,
            )
        return balls, graph.filter(self._is_link), recall if is_conclusive else None

    def _audit_sample(self, nodes: DataFrame) -> tuple[DataFrame, bool]:
        """Return the `true_degree` of sampled nodes that have links, and whether they suffice to measure recall."""
        settings = self._settings
        unsampled = nodes
        degree_rows = []
        num_sampled = 0
        is_conclusive = False
        while (
            not is_conclusive
            and num_sampled < settings.max_audit_blocks * settings.audit_nodes
        ):
            block = sample_vectors(unsampled, settings.audit_nodes)
            degree_rows += (
                self._meetings.true_degrees(nodes, block).toArrow().to_pylist()
            )
            unsampled = exclude_sampled(nodes, block)
            num_sampled = num_sampled + len(block)
            is_conclusive = (
                len(degree_rows) >= settings.min_audit_linked
                or num_sampled == self._count
            )
        return (
            create_small_dataframe(
                nodes.sparkSession, degree_rows, "id long, true_degree long"
            ),
            is_conclusive,
        )

    def _balls(self) -> DataFrame:
        """Cluster nodes by their nearest neighbours, and keep the members near the centroid of each large cluster."""
        width = self._meetings.width
        half_angle_cosine = math.sqrt((1 + self._threshold) / 2)

        def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
            cosines = rowwise_dot(
                *(
                    l2_normalize_rows(to_padded_matrix(side, width))
                    for side in (vectors, centroids)
                )
            )
            return pa.array(cosines >= half_angle_cosine + _BALL_MARGIN)

        initial_columns = {
            "floor": F.lit(half_angle_cosine**2),
            "ball": F.lit(None).cast("long"),
        }
        knn_generator = replace(self._meetings, threshold=math.inf)
        knn_edges = knn_generator.in_sort_orders(
            self._nodes.withColumns(initial_columns), _BALL_SORT_ORDERS, self._random
        )
        clusters = connected_components(knn_edges.select("id", "other")).toDF(
            "id", "root"
        )
        members = materialize(
            clusters.union(clusters.select("root", "root").distinct()).join(
                self._nodes, "id"
            )
        )

        by_dimension = members.select("root", F.posexplode("vector")).groupBy(
            "root", "pos"
        )
        means = by_dimension.agg(F.avg("col").alias("mean"), F.count("*").alias("size"))
        means = means.filter(F.col("size") >= self._settings.min_ball_nodes)
        centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
            "centre"
        )
        with_centroids = salted_lookup(
            members,
            F.col("root"),
            materialize(means.groupBy("root").agg(centroid)),
            "centre",
            "id",
        )
        ball_members = with_centroids.filter(
            F.arrow_udf(is_near_centroid, "boolean")(
                "vector", F.coalesce("centre", "vector")
            )
        ).dropna()
        balls = materialize(
            ball_members.select(
                "id", "root", "copies", F.xxhash64("root").alias("ball")
            )
        )
        return with_group_totals(
            balls, "ball", "id", {"ball_copies": (F.sum, "copies")}
        ).drop("copies")

    def _seeded(self, nodes: DataFrame) -> DataFrame:
        initial_nodes = nodes.withColumn("floor", F.lit(_NO_MIN_SIMILARITY))
        return self._merged(
            self._meetings.in_sort_orders(
                initial_nodes, 2 * self._settings.projections, self._random
            )
        )

    def _refined(
        self, nodes: DataFrame, graph: DataFrame, node_stats: DataFrame
    ) -> DataFrame:
        nodes_with_floor = materialize(
            nodes.join(node_stats.select("id", "floor"), "id")
        )
        pool_candidates = self._meetings.in_pools(
            nodes_with_floor, self._pools(graph, node_stats), self._settings.tile_nodes
        )
        projection_candidates = self._meetings.in_sort_orders(
            nodes_with_floor, self._settings.projections, self._random
        )
        return self._merged(graph.union(pool_candidates).union(projection_candidates))

    def _merged(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate candidate edges, keeping every link and each node's `list_size` nearest other neighbours."""
        edges = candidates.groupBy("id", "other", "copies", "ball").agg(
            F.max("cosine").alias("cosine")
        )
        return edges.filter(self._is_link).union(
            self._nearest(edges.filter(~self._is_link))
        )

    def _nearest(self, edges: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
        )
        return (
            edges.withColumn("place", rank)
            .filter(F.col("place") <= self._settings.list_size)
            .drop("place")
        )

    def _summary(self, nodes: DataFrame, graph: DataFrame) -> DataFrame:
        """Return each node's link count (`degree`), the similarity a candidate must exceed (`floor`), and its `pool`.

        Each ball is one pool, which also takes in the saturated nodes that link into it. Other pool
        leaders are chosen at random on every call, so that the pools of a loosely connected cluster
        overlap differently in each pass.
        """
        list_size = self._settings.list_size
        salt = F.lit(int(self._random.integers(1 << 31)))
        node_stats = graph.groupBy("id").agg(
            F.count_if(self._is_link).alias("degree"),
            F.when(F.count_if(~self._is_link) >= list_size, F.min("cosine")).alias(
                "floor"
            ),
            F.mode(F.when(self._is_link, F.col("ball")), deterministic=True).alias(
                "reached"
            ),
            F.min(F.when(self._is_link, F.xxhash64(salt, "other"))).alias("leader"),
        )
        own_pool = F.xxhash64(salt, "id")
        saturated_pool = F.when(
            F.col("degree") >= list_size,
            F.coalesce("reached", F.least(own_pool, "leader")),
        )
        joined = nodes.join(node_stats, "id", "left").fillna(
            {"degree": 0, "floor": _NO_MIN_SIMILARITY}
        )
        return joined.select(
            "id",
            "ball",
            "degree",
            "floor",
            F.coalesce("ball", saturated_pool, own_pool).alias("pool"),
        )

    def _pools(self, graph: DataFrame, node_stats: DataFrame) -> DataFrame:
        """Return the members of each `pool`: its nodes, their neighbours and their nearest reverse neighbours."""
        reverse_edges = (
            graph.filter(~self._is_link)
            .select("other", "id", "cosine")
            .toDF("id", "other", "cosine")
        )
        neighbours = graph.select("id", "other").union(
            self._nearest(reverse_edges).drop("cosine")
        )
        members = (
            node_stats.select("pool", "id")
            .union(neighbours.join(node_stats, "id").select("pool", "other"))
            .distinct()
        )
        is_core = F.col("ball").eqNullSafe(F.col("pool")).alias("core")
        return materialize(
            members.join(node_stats.select("id", "ball"), "id").select(
                "pool", "id", is_core
            )
        )


def _estimate_recall(
    node_stats: DataFrame, ground_truth: DataFrame
) -> tuple[float, int, int]:
    """Return the recall on the audit sample, and the number of linked nodes and of links in the whole graph.

    Recall is averaged per node so that a large cluster cannot mask missed pairs. It is 1.0 if the
    sample has no links.
    """
    degree = F.col("degree")
    num_audited = ground_truth.count()
    joined = node_stats.join(F.broadcast(ground_truth), "id", "left")
    aggs = F.sum(degree / F.col("true_degree")), F.count_if(degree > 0), F.sum(degree)
    recall_sum, linked_nodes, link_count = joined.agg(*aggs).first()
    return recall_sum / num_audited if num_audited else 1.0, linked_nodes, link_count
