"""Graph algorithms over wallet-to-wallet transactions.

Each iteration is a join followed by a partially aggregated groupBy. Results are checkpointed to the
shared scratch directory, so query plans stay short and a lost executor costs at most one step.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.operators.alerts import filter_high_risk, is_high_risk
from txrisk.operators.components import connected_components
from txrisk.operators.ends import (
    COUNTERPARTY_COL,
    counterparty_unless_self,
    explode_wallet_sides,
)
from txrisk.operators.joins import SALT_COL, SaltedJoin, salted_join
from txrisk.operators.skew import (
    can_broadcast,
    materialize_if_large,
    get_shuffle_task_count,
)
from txrisk.schema import (
    HIGH_RISK_THRESHOLD,
    RECEIVER,
    RISK_SCORE,
    SENDER,
    BLOCK_TIMESTAMP,
    WALLET,
)
from txrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    create_small_dataframe,
)

# ID of the virtual node that pools risk for PageRank restarts. Wallet node IDs are never negative.
_POOL_NODE_ID = -1

_STEPS_PER_CHECKPOINT = 4
_HOPS_PER_CHECKPOINT = 8

# Returns the outgoing edges of the given wallets, joined with those wallets' other columns.
_OutEdgeLookup = Callable[[DataFrame], DataFrame]


@contextmanager
def _partition_edges_by_sender(edges: DataFrame) -> Iterator[_OutEdgeLookup]:
    """Partition and sort edges by sender, salting hot keys, and yield an outgoing-edge lookup.

    The edges are shuffled once, so each iteration shuffles only its wallets. The cache is backed
    by a materialized table, from which a lost partition is recomputed.
    """
    materialized_edges = materialize(edges)
    sender_join = SaltedJoin(materialized_edges, [SENDER], RECEIVER)
    join_keys = [SENDER, SALT_COL] if sender_join.has_hot_keys else [SENDER]
    salted_edges = (
        sender_join.salted(materialized_edges)
        if sender_join.has_hot_keys
        else materialized_edges
    )
    cached_edges = (
        salted_edges.repartition(get_shuffle_task_count(edges.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def get_out_edges(wallets: DataFrame) -> DataFrame:
        senders = wallets.withColumnRenamed(WALLET, SENDER)
        return cached_edges.join(
            sender_join.repeated(senders) if sender_join.has_hot_keys else senders,
            join_keys,
        ).drop(SALT_COL)

    try:
        # Spark only uses a cache's partitioning once the cache has been populated.
        cached_edges.count()
        yield get_out_edges
    finally:
        cached_edges.unpersist()


def find_risky_clusters(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Cluster wallets connected by high-risk transactions, using the smallest hash as the cluster ID."""
    risky_edges = filter_high_risk(scored, threshold).select(SENDER, RECEIVER)
    component_roots = connected_components(risky_edges).toDF(WALLET, "root")
    # Attribute each transaction to its sender, or to its receiver if the sender is null, to count it once.
    is_attributed = F.col("is_sender") | F.col(COUNTERPARTY_COL).isNull()
    wallets = materialize_if_large(
        explode_wallet_sides(risky_edges)
        .groupBy(WALLET)
        .agg(F.count_if(is_attributed).alias("own_rows"))
        .join(component_roots, WALLET, "left")
        .select(WALLET, F.coalesce("root", WALLET).alias("cluster_id"), "own_rows")
    )
    cluster_stats = wallets.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.sum("own_rows").alias("cluster_risky_count"),
    )
    return salted_join(wallets, cluster_stats, ["cluster_id"], WALLET).drop("own_rows")


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Return transactions with a positive amount between two distinct, non-null wallets."""
    return transactions.filter(
        (F.col(SENDER) != F.col(RECEIVER)) & (F.col("value_eth") > 0)
    )


def compute_exposure_hops(transactions: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return each wallet reachable by payments from `wallets`, with its minimum `hops` and source wallet.

    Runs a breadth-first search with no depth limit, expanding only the current frontier.
    """
    reached = materialize(
        wallets.select(
            WALLET, F.lit(0).alias("hops"), F.col(WALLET).alias("source_hash")
        )
    )
    checkpoint = IterationCheckpoint(transactions.sparkSession)
    depth = 0
    with _partition_edges_by_sender(
        filter_payments(transactions).select(SENDER, RECEIVER).distinct()
    ) as get_out_edges:
        while not (frontier := reached.filter(F.col("hops") == depth)).isEmpty():
            reached = checkpoint.advance(
                partial(_expand_frontier, get_out_edges, reached, frontier)
            )
            depth += _HOPS_PER_CHECKPOINT
    return reached


def _expand_frontier(
    leaving: _OutEdgeLookup, reached: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Advance the search by up to `_HOPS_PER_CHECKPOINT` hops and return all wallets reached so far."""
    for _ in range(_HOPS_PER_CHECKPOINT):
        edges_by_receiver = leaving(frontier).groupBy(F.col(RECEIVER).alias(WALLET))
        neighbors = edges_by_receiver.agg(
            (F.min("hops") + 1).alias("hops"), F.min("source_hash").alias("source_hash")
        )
        visited = reached.select(WALLET)
        if not can_broadcast(visited):
            # Later hops find few wallets. Semi-joining on those avoids shuffling the whole visited set.
            neighbors = materialize(neighbors)
            visited = visited.join(neighbors, WALLET, "left_semi")
        frontier = materialize(neighbors.join(visited, WALLET, "left_anti"))
        if frontier.isEmpty():
            break
        reached = reached.union(frontier)
    return reached


def trace_funds_forward(
    scored: DataFrame,
    wallets: DataFrame,
    max_hops: int = 5,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Find wallets reachable from the high-risk payments of `wallets` via strictly later payments.

    An earlier arrival allows every payment that a later one does, so paths are never enumerated:
    each iteration expands only the wallets whose earliest arrival has just improved.
    """
    timestamped_payments = filter_payments(scored).filter(
        F.col(BLOCK_TIMESTAMP).isNotNull()
    )
    arrivals_by_hop = []
    with _partition_edges_by_sender(
        timestamped_payments.select(SENDER, RECEIVER, BLOCK_TIMESTAMP, RISK_SCORE)
    ) as get_out_edges:
        active_edges = filter_high_risk(
            get_out_edges(wallets.select(WALLET, F.lit(0).alias("hops"))), threshold
        )
        for _ in range(max_hops):
            arrivals = active_edges.groupBy(F.col(RECEIVER).alias(WALLET)).agg(
                F.min(BLOCK_TIMESTAMP).alias("arrival"),
                (F.min("hops") + 1).alias("hops"),
            )
            if arrivals_by_hop:
                with_earliest = arrivals.join(
                    _earliest_arrivals(arrivals_by_hop), WALLET, "left"
                )
                is_earlier = F.coalesce(
                    F.col("arrival") < F.col("earliest_arrival"), F.lit(True)
                )
                arrivals = with_earliest.filter(is_earlier).select(*arrivals.columns)
            arrivals_by_hop.append(materialize(arrivals))
            active_edges = get_out_edges(arrivals_by_hop[-1]).filter(
                F.col(BLOCK_TIMESTAMP) > F.col("arrival")
            )
    return _earliest_arrivals(arrivals_by_hop)


def propagate_risk(
    scored: DataFrame,
    steps: int = 20,
    passed_on: float = 0.85,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Run personalized PageRank, restarting in proportion to each wallet's high-risk event count.

    `passed_on` is the damping factor: the fraction of a wallet's risk sent along its outgoing edges
    per iteration. The rest is pooled and redistributed by `seed_share`. The pool is a virtual node
    whose edges give the distribution of its risk one iteration after redistribution. Each iteration
    is then a single join and sum, with no global total to compute and broadcast. Iterations shuffle
    numeric node IDs, which are an eighth the size of wallet hashes.
    """
    spark = scored.sparkSession
    wallet_counts = materialize(
        explode_wallet_sides(scored)
        .groupBy(WALLET)
        .agg(
            F.count_if(is_high_risk(threshold)).alias("events"),
            F.count(F.when(F.col("is_sender"), counterparty_unless_self())).alias(
                "links"
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    total_events = wallet_counts.agg(F.sum("events")).first()[0] or 0
    wallets = wallet_counts.withColumn(
        "seed_share", F.try_divide("events", F.lit(total_events))
    )
    if total_events == 0:
        return wallets.select(
            WALLET, "seed_share", F.lit(0.0).alias("propagated_risk")
        ).limit(0)

    node_risk = create_small_dataframe(
        spark, [{WALLET: _POOL_NODE_ID, "risk": 1.0}], f"{WALLET} long, risk double"
    )
    checkpoint = IterationCheckpoint(spark)
    with _partition_edges_by_sender(
        _build_transition_weights(scored, wallets, passed_on)
    ) as get_out_edges:
        for completed_steps in range(0, steps, _STEPS_PER_CHECKPOINT):
            node_risk = checkpoint.advance(
                partial(
                    _run_pagerank_steps,
                    get_out_edges,
                    node_risk,
                    min(_STEPS_PER_CHECKPOINT, steps - completed_steps),
                )
            )

    pooled_risk = (
        node_risk.filter(F.col(WALLET) == _POOL_NODE_ID)
        .agg(zero_if_null(F.sum("risk")))
        .scalar()
    )
    risk = zero_if_null("risk") + pooled_risk * F.col("seed_share")
    with_risk = wallets.join(
        node_risk.withColumnRenamed(WALLET, "node"), "node", "left"
    )
    return with_risk.select(WALLET, "seed_share", risk.alias("propagated_risk"))


def _run_pagerank_steps(
    leaving: _OutEdgeLookup, held: DataFrame, steps: int
) -> DataFrame:
    for _ in range(steps):
        edges_by_receiver = leaving(held).groupBy(F.col(RECEIVER).alias(WALLET))
        held = edges_by_receiver.agg(
            F.sum(F.col("risk") * F.col("share")).alias("risk")
        )
    return held


def _build_transition_weights(
    scored: DataFrame, wallets: DataFrame, passed_on: float
) -> DataFrame:
    """Compute the `share` of a sender's risk that each receiver gets per iteration, including the pool node."""
    transfer_counts = (
        scored.filter(F.col(SENDER) != F.col(RECEIVER))
        .groupBy(SENDER, RECEIVER)
        .count()
    )
    transfer_counts = materialize_if_large(transfer_counts)
    receiver_nodes = wallets.select(
        F.col(WALLET).alias(RECEIVER), F.col("node").alias("target")
    )
    with_sender_nodes = salted_join(
        transfer_counts, wallets.withColumnRenamed(WALLET, SENDER), [SENDER], RECEIVER
    )
    indexed_edges = SaltedJoin(transfer_counts, [RECEIVER], SENDER).join(
        with_sender_nodes, receiver_nodes
    )
    transfer_weights = indexed_edges.select(
        F.col("node").alias(SENDER),
        F.col("target").alias(RECEIVER),
        (passed_on * F.col("count") / F.col("links")).alias("share"),
        "seed_share",
    )
    restart_share = F.when(F.col("links") > 0, 1 - passed_on).otherwise(1.0)
    wallet_weights = transfer_weights.union(
        wallets.select("node", F.lit(_POOL_NODE_ID), restart_share, "seed_share")
    )
    pool_weights = (
        wallet_weights.filter(F.col("seed_share") > 0)
        .groupBy(F.lit(_POOL_NODE_ID).alias(SENDER), RECEIVER)
        .agg(F.sum(F.col("seed_share") * F.col("share")).alias("share"))
    )
    return wallet_weights.drop("seed_share").unionByName(pool_weights)


def _earliest_arrivals(steps: list[DataFrame]) -> DataFrame:
    arrivals = reduce(DataFrame.unionByName, steps).groupBy(WALLET)
    return arrivals.agg(
        F.min("arrival").alias("earliest_arrival"), F.min("hops").alias("min_hops")
    )
