"""Queries over the wallet transaction graph."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import graph
from txrisk.operators.features import with_value_eth
from txrisk.queries.dataset import Dataset
from txrisk.schema import HIGH_RISK_THRESHOLD


def risky_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallets of the scored report, grouped by chains of high-risk transactions."""
    return graph.find_risky_clusters(
        Dataset(spark, data_dir).archive(HIGH_RISK_THRESHOLD)
    )


def watchlist_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's hop distance from a watchlisted wallet in the ledger's payment graph."""
    dataset = Dataset(spark, data_dir)
    return graph.compute_exposure_hops(
        with_value_eth(dataset.ledger(pool_missing=False)), dataset.watchlist()
    )


def trace_funds_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets reachable from watchlisted wallets' high-risk payments, with earliest arrival times."""
    dataset = Dataset(spark, data_dir)
    return graph.trace_funds_forward(dataset.archive(), dataset.watchlist())


def propagate_wallet_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk along transfers and return each wallet's share of the total."""
    return graph.propagate_risk(Dataset(spark, data_dir).archive())
