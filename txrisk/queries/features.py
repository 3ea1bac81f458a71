"""Queries that compute and profile features of the ledger's transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import features, history, sketches
from txrisk.plans import deliveries
from txrisk.queries.dataset import EXPORT, LEDGER, SALT, Dataset
from txrisk.schema import (
    FEATURES,
    SENDER_TX_GAP,
    RECEIVED_COUNT,
    RECEIVER,
    SENDER,
    SENT_COUNT,
    BLOCK_TIMESTAMP,
    TX_HASH,
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine model features and the sender statistics for each row."""
    derived_columns = [
        name for name in features.DERIVED_COLUMNS if name != SENDER_TX_GAP
    ]
    features_df = Dataset(spark, data_dir).features()
    return features_df.select(
        TX_HASH,
        BLOCK_TIMESTAMP,
        SENDER,
        RECEIVER,
        *derived_columns,
        "gas",
        "gas_price",
        SENDER_TX_GAP
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's deliveries incrementally and return the stored wallet features."""
    dataset = Dataset(spark, data_dir)
    paths = (dataset.path(LEDGER), dataset.path(EXPORT), dataset.output())
    stored_df = deliveries.incremental_feature_refresh(spark, *paths, SALT)
    return stored_df.select(
        TX_HASH, SENDER, SENT_COUNT, RECEIVED_COUNT, "value_z_score", SENDER_TX_GAP
    )


def point_in_time_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's value z-score using only its sender's earlier transactions."""
    return history.point_in_time_z_scores(Dataset(spark, data_dir).sent_once())


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender activity over trailing 1-hour and 24-hour windows for each transaction."""
    return history.sender_velocity(
        Dataset(spark, data_dir).sent_once(pool_missing=False)
    )


def clipped_sender_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of value per sender, excluding outliers."""
    return history.clipped_sender_baselines(Dataset(spark, data_dir).sent_once())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the nine features."""
    return sketches.feature_quantiles(Dataset(spark, data_dir).features())


def approx_hot_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the senders and receivers that account for at least 0.5% of all rows."""
    return sketches.find_hot_wallets(Dataset(spark, data_dir).ledger())


def value_in_eth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's sender and value in ETH."""
    ledger_df = Dataset(spark, data_dir).ledger()
    return features.with_value_eth(ledger_df).select(TX_HASH, SENDER, "value_eth")


def transaction_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's transaction fee in wei."""
    return features.with_transaction_fee(Dataset(spark, data_dir).ledger()).select(
        TX_HASH, "tx_fee"
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of each row's block timestamp."""
    return features.with_hour_of_day(Dataset(spark, data_dir).ledger()).select(
        TX_HASH, "hour"
    )


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of value per sender."""
    return features.compute_sender_stats(value_in_eth(spark, data_dir))


def attach_sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's value joined with its sender's mean and standard deviation."""
    transactions_df = value_in_eth(spark, data_dir)
    return features.attach_sender_stats(
        transactions_df, features.compute_sender_stats(transactions_df)
    )


def value_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each row's value relative to its sender's transactions."""
    z_scores_df = features.value_z_score(attach_sender_stats(spark, data_dir))
    return z_scores_df.select(TX_HASH, "value_z_score")


def address_tx_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row, count the transactions sent by its sender and received by its receiver."""
    counts_df = features.with_address_tx_counts(Dataset(spark, data_dir).ledger())
    return counts_df.select(TX_HASH, SENT_COUNT, RECEIVED_COUNT)


def sender_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row, compute the seconds since its sender's previous transaction."""
    return features.with_sender_time_gap(Dataset(spark, data_dir).ledger()).select(
        TX_HASH, SENDER_TX_GAP
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's feature vector, expanded into one column per feature."""
    vectors_df = features.with_feature_vector(Dataset(spark, data_dir).features())
    feature_columns = [
        F.col("features")[index].alias(name) for index, name in enumerate(FEATURES)
    ]
    return vectors_df.select(TX_HASH, *feature_columns)
