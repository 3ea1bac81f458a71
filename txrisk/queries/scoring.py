"""Queries that score transactions and report on the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.ml import monitoring
from txrisk.operators import scoring
from txrisk.operators.cleaning import coerce_timestamps
from txrisk.operators.features import DERIVED_COLUMNS
from txrisk.plans import backfill, exploration, reporting
from txrisk.queries.dataset import EXPORT, LEDGER, SALT, UPLOADS, Dataset
from txrisk.schema import (
    ALERT_COLUMNS,
    SENDER_TX_GAP,
    INPUT_COLUMNS,
    RECEIVER,
    RISK_SCORE,
    SENDER,
    BLOCK_TIMESTAMP,
    TX_HASH,
)


def score_with_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger row's heuristic risk score, without using a model."""
    features_df = scoring.with_heuristic_features(Dataset(spark, data_dir).ledger())
    return scoring.with_heuristic_risk(
        features_df.select(TX_HASH, SENDER, "value_z_score", "tx_fee")
    )


def score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger row's raw score and risk score with the saved model."""
    dataset = Dataset(spark, data_dir)
    scored_df = reporting.score_with_model(
        spark, dataset.path(LEDGER), data_dir, dataset.output(), SALT
    )
    return scored_df.select(TX_HASH, SENDER, RECEIVER, "raw_score", RISK_SCORE)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's scores and anomaly flag for each row, before per-batch normalization."""
    dataset = Dataset(spark, data_dir)
    scored_df = dataset.model().transform(dataset.features())
    return scored_df.select(TX_HASH, "anomaly_score", "raw_score", "is_anomaly")


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return its watchlist with per-wallet row counts from its other reports."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output()
    reporting.risk_report(spark, dataset.path(LEDGER), data_dir, output_dir, SALT)
    return reporting.report_coverage(spark, output_dir)


def publish_scored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full scored report as read back from its CSV files, which are in time order."""
    dataset = Dataset(spark, data_dir)
    report_df = reporting.publish_scored_report(
        spark, dataset.path(LEDGER), data_dir, dataset.output(), SALT
    )
    id_columns = [
        "position",
        TX_HASH,
        BLOCK_TIMESTAMP,
        F.col("block_number").cast("long"),
        "indexed_at",
        SENDER,
        RECEIVER,
    ]
    derived_columns = [name for name in DERIVED_COLUMNS if name != SENDER_TX_GAP]
    typed_df = coerce_timestamps(report_df, ["indexed_at"])
    return typed_df.select(
        *id_columns,
        *derived_columns,
        "gas",
        "gas_price",
        SENDER_TX_GAP,
        "raw_score",
        RISK_SCORE
    )


def heuristic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text export's top alerts using the heuristic fallback, as if no model had been trained."""
    dataset = Dataset(spark, data_dir)
    empty_model_dir = dataset.output()
    alerts_df = reporting.risk_report(
        spark,
        dataset.path(EXPORT),
        empty_model_dir,
        dataset.output(),
        SALT,
        fallback=True,
        skip_histories=True,
    )
    return alerts_df.select(*ALERT_COLUMNS, "score_method")


def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger with the saved model and return the top alerts without writing any reports."""
    dataset = Dataset(spark, data_dir)
    alerts_df = reporting.analyze(
        dataset.raw(LEDGER).select(*INPUT_COLUMNS), SALT, dataset.model()
    ).alerts
    return alerts_df.select("alert_rank", *ALERT_COLUMNS, "score_method")


def analyze_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each uploaded file as a separate batch and return its top alerts."""
    uploads_path = Dataset(spark, data_dir).path(UPLOADS)
    return reporting.analyze_uploads(spark, uploads_path, data_dir, SALT).alerts.drop(
        "score_method"
    )


def explore_upload_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-wallet metrics for each uploaded file."""
    return exploration.explore_upload_wallets(
        spark, Dataset(spark, data_dir).path(UPLOADS), data_dir, SALT
    )


def backfill_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day of the ledger as a separate batch and return the daily summaries."""
    dataset = Dataset(spark, data_dir)
    return backfill.backfill_daily_scores(
        spark, dataset.path(LEDGER), dataset.output(), SALT
    )


def explain_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each of the model's top alerts."""
    dataset = Dataset(spark, data_dir)
    return monitoring.explain_top_alerts(dataset.features(), dataset.model())


def compare_model_and_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the heuristic and the saved model."""
    dataset = Dataset(spark, data_dir)
    return monitoring.compare_with_heuristic(dataset.features(), dataset.model())
