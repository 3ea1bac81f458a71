"""Jobs that train models on analyst verdicts or wallet behavior."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.ml import segments
from txrisk.ml.calibration import PROBABILITY_COL, fit_calibration
from txrisk.ml.classifier import fit_classifier, predict_illicit
from txrisk.operators.cleaning import deduplicate_transactions, prepare_transactions
from txrisk.operators.evaluation import LABEL, latest_labels, ranking_metrics
from txrisk.operators.features import build_features
from txrisk.operators.wallets import wallet_profiles
from txrisk.plans.training import distinct_ledger
from txrisk.schema import FEATURES, BLOCK_TIMESTAMP, TX_HASH
from txrisk.sources.files import join_path
from txrisk.sources.readers import read_report, read_transactions, read_verdicts
from txrisk.sources.scratch import materialize, create_small_dataframe
from txrisk.sources.versions import VersionedFolder
from txrisk.sources.writers import write_table

log = logging.getLogger(__name__)


def train_verdict_classifier(
    spark: SparkSession,
    input_path: str,
    verdicts_path: str,
    model_dir: str,
    salt: str,
    test_from: date,
) -> DataFrame:
    """Train a classifier on labelled transactions mined before `test_from` and evaluate it on the rest.

    Publishes `classifier` and `test_metrics` as one version. Returns every transaction with its `subset`
    and the `illicit_probability` predicted by the reloaded classifier.
    """
    labels = latest_labels(read_verdicts(spark, verdicts_path))
    subset = (
        F.when(F.col(LABEL).isNull(), "unlabelled")
        .when(
            F.col(BLOCK_TIMESTAMP) < datetime.combine(test_from, time.min, UTC), "train"
        )
        .otherwise("test")
    )
    features = build_features(distinct_ledger(spark, input_path, salt)).join(
        labels, TX_HASH, "left"
    )
    dataset = materialize(
        features.select(TX_HASH, subset.alias("subset"), LABEL, *FEATURES)
    )
    classifier = fit_classifier(dataset.filter(F.col("subset") == "train"))

    def write_artifacts(version_dir: str) -> None:
        classifier.write().save(join_path(version_dir, "classifier"))
        test_predictions = predict_illicit(
            dataset.filter(F.col("subset") == "test"), classifier
        )
        metrics = ranking_metrics(test_predictions, LABEL, PROBABILITY_COL)
        metrics_row = write_table(
            metrics, join_path(version_dir, "test_metrics")
        ).first()
        log.info(
            "Test ROC AUC %s, average precision %s",
            metrics_row.roc_auc,
            metrics_row.average_precision,
        )

    version = VersionedFolder(spark, model_dir).publish(write_artifacts)
    reloaded_classifier = LogisticRegressionModel.load(
        join_path(version.path, "classifier")
    )
    return predict_illicit(dataset, reloaded_classifier).select(
        TX_HASH, "subset", PROBABILITY_COL
    )


def calibrate_risk_scores(
    spark: SparkSession, scored_path: str, verdicts_path: str, output_path: str
) -> DataFrame:
    """Fit, save and return a calibration that maps risk scores to the probability of being illicit."""
    scored = read_report(spark, scored_path, "scored report")
    labels = latest_labels(read_verdicts(spark, verdicts_path))
    return write_table(fit_calibration(scored, labels), output_path)


def segment_wallets(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    salt: str,
    segment_count: int = 8,
) -> DataFrame:
    """Cluster wallets and return each wallet's `segment` and its `distance` to the segment centroid.

    Publishes `segment_means` and `standardization` as one version.
    """
    ledger = prepare_transactions(
        read_transactions(spark, input_path), salt, pool_missing=False
    )
    segmentation = segments.segment_wallets(
        wallet_profiles(deduplicate_transactions(ledger)), segment_count
    )
    scaler_params = create_small_dataframe(
        spark,
        segmentation.scaler.entries(),
        "feature string, mean double, scale double",
    )

    def write_artifacts(version_dir: str) -> None:
        write_table(segmentation.means, join_path(version_dir, "segment_means"))
        write_table(
            scaler_params.coalesce(1), join_path(version_dir, "standardization")
        )

    VersionedFolder(spark, model_dir).publish(write_artifacts)
    return segmentation.wallets
