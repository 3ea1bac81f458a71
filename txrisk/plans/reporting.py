"""Jobs that score transactions and generate analyst reports."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.ml.model import AnomalyModel
from txrisk.ml.store import load_model, load_model_or_warn
from txrisk.operators import watchlist as lists
from txrisk.operators.alerts import top_alerts
from txrisk.operators.cleaning import (
    clean_report,
    needs_text_parsing,
    prepare_transactions,
    existing_columns,
)
from txrisk.operators.features import build_features
from txrisk.operators.ordering import asc_nulls_last, sort_balanced
from txrisk.operators.scoring import score_transactions
from txrisk.operators.skew import materialize_if_large
from txrisk.operators.uploads import LINE, UPLOAD, parse_uploads
from txrisk.parallel import run_concurrently
from txrisk.schema import (
    ALERT_COLUMNS,
    CALL_DATA,
    SENDER_TX_GAP,
    HIGH_RISK_THRESHOLD,
    RECEIVER,
    ROW_ID,
    RISK_SCORE,
    SENDER,
    BLOCK_TIMESTAMP,
    TX_HASH,
    WALLET,
    WATCHLIST_SIZE,
)
from txrisk.sources.csv_files import read_csv
from txrisk.sources.exports import read_wallet_histories, write_wallet_histories
from txrisk.sources.files import join_path
from txrisk.sources.readers import read_report, read_table, read_transactions
from txrisk.sources.scratch import materialize, scratch_scope
from txrisk.sources.writers import write_report, write_reports, write_table

# Subdirectory name of each report under a job's output directory.
SCORED = "scored"
TOP_ALERTS = "top_alerts"
WATCHLIST = "watchlist"
DEEP_DIVE = "deep_dive"
HISTORIES = "wallet_histories"

SUMMARY_ALERT_COUNT = 5

# Call data may embed plaintext addresses, so reports exclude it by default.
UNPUBLISHED_COLUMNS = (CALL_DATA,)

_ROW_ID_COLUMNS = (ROW_ID, LINE)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reports:
    """Reports derived from a scored table, per batch defined by `scope`. Each is computed on first access."""

    scored: DataFrame
    threshold: float = HIGH_RISK_THRESHOLD
    list_size: int = WATCHLIST_SIZE
    scope: Sequence[str] = ()
    row_ids: Sequence[str] = ()

    @cached_property
    def alerts(self) -> DataFrame:
        return top_alerts(self.scored, scope=self.scope, row_ids=self.row_ids)

    @cached_property
    def watchlist(self) -> DataFrame:
        watchlist_df = lists.watchlist(
            self.scored, self.threshold, self.list_size, self.scope
        )
        return materialize(lists.with_risk_level(watchlist_df, scope=self.scope))

    @cached_property
    def deep_dive(self) -> DataFrame:
        return lists.deep_dive(self.scored, self.watchlist, self.scope)

    def write(
        self, output_dir: str, file_format: str = "csv", skip_histories: bool = False
    ) -> None:
        """Overwrite the four reports and, unless skipped, the wallet histories in `output_dir`."""
        metadata_columns = existing_columns(
            self.alerts, [*self.scope, "alert_rank", "score_method"]
        )
        tables = {
            SCORED: self.scored,
            TOP_ALERTS: self.alerts.select(*ALERT_COLUMNS, *metadata_columns),
            WATCHLIST: self.watchlist,
            DEEP_DIVE: self.deep_dive,
        }
        write_tasks = [partial(write_reports, tables, output_dir, file_format)]
        if not skip_histories:
            watchlist_df = (
                lists.clean_watchlist(self.watchlist) if self.scope else self.watchlist
            )
            histories_df = lists.wallet_histories(self.scored, watchlist_df)
            write_tasks.append(
                partial(
                    write_wallet_histories,
                    histories_df,
                    watchlist_df,
                    join_path(output_dir, HISTORIES),
                )
            )
        run_concurrently(self.scored.sparkSession, *write_tasks)


def features_from_raw(
    raw_df: DataFrame,
    salt: str,
    pool_missing: bool = True,
    scope: Sequence[str] = (),
    row_ids: Sequence[str] = (),
) -> DataFrame:
    """Build features from raw transactions.

    This takes several scans, so large text inputs are materialized to avoid parsing them repeatedly.
    """
    prepared_df = prepare_transactions(raw_df, salt, pool_missing)
    return build_features(
        (
            materialize_if_large(prepared_df)
            if needs_text_parsing(raw_df)
            else prepared_df
        ),
        scope,
        row_ids,
    )


def build_scoring_features(
    raw_df: DataFrame, salt: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Build features, treating all missing addresses as one wallet. Row IDs, if present, break ties."""
    return features_from_raw(
        raw_df, salt, scope=scope, row_ids=existing_columns(raw_df, _ROW_ID_COLUMNS)
    )


def analyze(
    raw_df: DataFrame,
    salt: str,
    model: AnomalyModel | None = None,
    threshold: float = HIGH_RISK_THRESHOLD,
    list_size: int = WATCHLIST_SIZE,
    scope: Sequence[str] = (),
) -> Reports:
    """Score raw transactions with the model, or the heuristic if none is given. Writes no reports."""
    features_df = build_scoring_features(raw_df, salt, scope)
    row_ids = existing_columns(raw_df, _ROW_ID_COLUMNS)
    return Reports(
        score_transactions(features_df, model, scope),
        threshold,
        list_size,
        scope,
        row_ids,
    )


def analyze_uploads(
    spark: SparkSession,
    lines_path: str,
    model_dir: str | None,
    salt: str,
    upload_id: int | None = None,
) -> Reports:
    """Score each uploaded CSV file, or only `upload_id`, as a separate batch. Reports are scoped by upload."""
    lines_df = read_table(spark, lines_path, "upload lines")
    parsed_df = parse_uploads(
        lines_df if upload_id is None else lines_df.filter(F.col(UPLOAD) == upload_id)
    ).cells
    return analyze(
        parsed_df, salt, load_model_or_warn(spark, model_dir), scope=[UPLOAD]
    )


def score_with_model(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_path: str,
    salt: str,
    drop_columns: Sequence[str] = (),
    time_formats: Sequence[str] = (),
    features: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Score every transaction with the saved model; write and return the scored table.

    Extra input columns pass through, except for `drop_columns`. A caller that has cached the result of
    `build_scoring_features` for this input can supply it through the `features` callable.
    """
    raw_df = read_transactions(spark, input_path, time_formats).drop(*drop_columns)
    model = load_model(spark, model_dir)
    with scratch_scope(spark):
        features_df = features() if features else build_scoring_features(raw_df, salt)
        return write_table(score_transactions(features_df, model), output_path)


def risk_report(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_dir: str,
    salt: str,
    threshold: float = HIGH_RISK_THRESHOLD,
    list_size: int = WATCHLIST_SIZE,
    fallback: bool = False,
    file_format: str = "csv",
    drop_columns: Sequence[str] = UNPUBLISHED_COLUMNS,
    time_formats: Sequence[str] = (),
    skip_histories: bool = False,
) -> DataFrame:
    """Score all transactions, overwrite all reports and return the written top alerts.

    A missing or malformed model fails the job before it writes anything. With `fallback` the job
    warns and uses the heuristic instead. Extra input columns pass through, except for `drop_columns`.
    """
    raw_df = read_transactions(spark, input_path, time_formats).drop(*drop_columns)
    model = (
        load_model_or_warn(spark, model_dir)
        if fallback
        else load_model(spark, model_dir)
    )
    with scratch_scope(spark):
        analyze(raw_df, salt, model, threshold, list_size).write(
            output_dir, file_format, skip_histories
        )

    alerts_df = read_report(spark, join_path(output_dir, TOP_ALERTS))
    for alert in alerts_df.orderBy("alert_rank").take(SUMMARY_ALERT_COUNT):
        log.info(
            "Alert %d: %s scores %.2f",
            alert["alert_rank"],
            alert[TX_HASH],
            alert[RISK_SCORE],
        )
    return alerts_df


def publish_scored_report(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_path: str,
    salt: str,
    drop_columns: Sequence[str] = UNPUBLISHED_COLUMNS,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Replace the full scored report by CSV files that, taken in name order, are in time order.

    The order costs a sort, which `risk_report` spares. Returns the records as read back, each with
    its `position` in those files.
    """
    raw_df = read_transactions(spark, input_path, time_formats).drop(*drop_columns)
    model = load_model(spark, model_dir)
    with scratch_scope(spark):
        scored_df = analyze(raw_df, salt, model).scored
        write_report(
            sort_balanced(
                scored_df,
                *asc_nulls_last(BLOCK_TIMESTAMP, TX_HASH),
                F.desc(SENDER_TX_GAP)
            ),
            output_path,
        )
    return clean_report(read_csv(spark, output_path, position="position"))


def report_coverage(spark: SparkSession, output_dir: str) -> DataFrame:
    """For each wallet on the saved watchlist, count its rows in the history, deep-dive and alert reports."""
    watchlist_df = read_report(spark, join_path(output_dir, WATCHLIST))
    deep_dive_df = read_report(spark, join_path(output_dir, DEEP_DIVE))
    count_sources = {
        "history_rows": read_wallet_histories(
            watchlist_df, join_path(output_dir, HISTORIES)
        ).select(WALLET),
        "received_rows": deep_dive_df.filter(F.col("direction") == "received").select(
            RECEIVER
        ),
        "top_alert_rows": read_report(spark, join_path(output_dir, TOP_ALERTS)).select(
            SENDER
        ),
    }
    coverage_df = watchlist_df.select(WALLET, lists.RISKY_COUNT_COL)
    for count_column, hashes_df in count_sources.items():
        counts_df = (
            hashes_df.toDF(WALLET).groupBy(WALLET).agg(F.count("*").alias(count_column))
        )
        coverage_df = coverage_df.join(counts_df, WALLET, "left")
    return coverage_df.fillna(0, list(count_sources))
