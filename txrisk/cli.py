"""Command-line interface. Run with `python -m txrisk <command> --option ...` or through spark-submit.

Each command's options are generated from the signature of its function. Tables are passed as paths.
Salts are read from files to keep them out of the process list and the shell history.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from pathlib import Path
from typing import get_args, get_origin

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from txrisk.errors import TxRiskError
from txrisk.ml import monitoring
from txrisk.ml.store import load_model, load_scaler
from txrisk.operators import (
    alerts,
    correlation,
    distributions,
    graph,
    history,
    sketches,
    wallets,
    watchlist,
)
from txrisk.operators.cleaning import deduplicate_transactions
from txrisk.operators.evaluation import latest_labels, threshold_sweep
from txrisk.operators.features import with_value_eth
from txrisk.operators.skew import materialize_if_large
from txrisk.plans import (
    backfill,
    deliveries,
    evaluation,
    exploration,
    ingest,
    investigation,
    learning,
    privacy,
    reporting,
    retraining,
    training,
    watchlists,
)
from txrisk.schema import (
    EXPORT_FEED_SCHEMA,
    LEDGER_COLUMNS,
    LEDGER_FEED_SCHEMA,
    SCORED_FEED_SCHEMA,
    VERDICT_FEED_SCHEMA,
)
from txrisk.session import build_session
from txrisk.sources.csv_files import MULTI_LINE_SETTING
from txrisk.sources.readers import (
    read_report,
    read_table,
    read_transactions,
    read_verdicts,
    read_watchlist,
)
from txrisk.sources.writers import write_report
from txrisk.streaming import alerts as scored_streams
from txrisk.streaming import scoring as scoring_streams
from txrisk.streaming import transactions as ledger_streams
from txrisk.streaming.feeds import folder_feed
from txrisk.streaming.jobs import StreamJob


def _read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return with_value_eth(
        read_report(spark, path, "pseudonymised ledger").select(*LEDGER_COLUMNS)
    )


def _read_distinct_transactions(spark: SparkSession, path: str) -> DataFrame:
    return materialize_if_large(deduplicate_transactions(_read_ingested(spark, path)))


# Readers that load a table or model from its path, keyed by parameter name.
READERS: Mapping[str, Callable[[SparkSession, str], object]] = {
    "ledger": read_transactions,
    "transactions": _read_distinct_transactions,
    "scored": read_report,
    "features": read_report,
    "wallets": read_watchlist,
    "searches": read_table,
    "labels": lambda spark, path: latest_labels(read_verdicts(spark, path)),
    "model": load_model,
    "scaler": load_scaler,
}


@dataclass(frozen=True)
class Command:
    """A CLI command: its function, the schemas of its streaming inputs, and any reader overrides."""

    function: Callable
    feeds: Mapping[str, str] = field(default_factory=dict)
    readers: Mapping[str, Callable[[SparkSession, str], object]] = field(
        default_factory=dict
    )

    @property
    def parameters(self) -> Mapping[str, inspect.Parameter]:
        return inspect.signature(self.function).parameters

    def run(
        self, spark: SparkSession, options: Mapping
    ) -> DataFrame | StreamJob | reporting.Reports:
        stream_readers = {
            name: partial(folder_feed, schema=schema)
            for name, schema in self.feeds.items()
        }
        readers = {**READERS, **self.readers, **stream_readers}
        kwargs = {
            name: readers[name](spark, value) if name in readers and value else value
            for name, value in {**options, "spark": spark}.items()
            if name in self.parameters
        }
        return self.function(**kwargs)


COMMANDS = {
    "ingest": Command(ingest.ingest_export),
    "validate": Command(ingest.validate_export),
    "reprocess": Command(ingest.reprocess_quarantine),
    "load-uploads": Command(ingest.load_upload_files),
    "merge": Command(deliveries.merge_export_into_ledger),
    "refresh-features": Command(deliveries.incremental_feature_refresh),
    "pseudonymize": Command(privacy.pseudonymize_transactions),
    "redact": Command(privacy.redact_embedded_addresses),
    "rotate-salt": Command(privacy.rotate_salt),
    "train": Command(training.train_anomaly_model),
    "tune": Command(training.tune_anomaly_model),
    "backtest": Command(training.backtest_monthly_retraining),
    "recalibrate": Command(training.recalibrate_offset),
    "score": Command(reporting.score_with_model),
    "report": Command(reporting.risk_report),
    "publish": Command(reporting.publish_scored_report),
    "retrain-and-report": Command(retraining.retrain_and_report),
    "backfill": Command(backfill.backfill_daily_scores),
    "analyze-uploads": Command(reporting.analyze_uploads),
    "explore-uploads": Command(exploration.explore_upload_wallets),
    "upload-activity": Command(exploration.upload_wallet_activity),
    "explain": Command(monitoring.explain_top_alerts),
    "compare": Command(monitoring.compare_with_heuristic),
    "drift": Command(monitoring.feature_drift),
    "sweep": Command(threshold_sweep),
    "evaluate": Command(evaluation.evaluate_scores),
    "evaluate-verdicts": Command(evaluation.evaluate_against_verdicts),
    "train-classifier": Command(learning.train_verdict_classifier),
    "calibrate": Command(learning.calibrate_risk_scores),
    "segment": Command(learning.segment_wallets),
    "watchlist": Command(watchlists.generate_watchlist),
    "refresh-watchlist": Command(watchlists.refresh_watchlist),
    "rolling-watchlist": Command(watchlist.rolling_watchlist),
    "top-alerts": Command(alerts.top_alerts),
    "triage": Command(alerts.triage_alerts),
    "funding": Command(alerts.find_funding_sources),
    "panel": Command(investigation.dashboard_watchlist_panel),
    "drilldown": Command(investigation.dashboard_wallet_drilldown),
    "overview": Command(wallets.overview_kpis),
    "search": Command(wallets.search_wallets),
    "timeline": Command(wallets.wallet_timeline),
    "wallet-kpis": Command(wallets.wallet_kpis),
    "top-senders": Command(wallets.top_senders_by_avg_risk),
    "counterparties": Command(wallets.top_counterparties),
    "sparklines": Command(wallets.risk_sparklines),
    "active-wallets": Command(investigation.summarize_active_wallets),
    "profiles": Command(wallets.wallet_profiles),
    "hot-wallets": Command(
        sketches.find_hot_wallets, readers={"transactions": _read_ingested}
    ),
    "velocity": Command(history.sender_velocity),
    "point-in-time": Command(history.point_in_time_z_scores),
    "clipped-baselines": Command(history.clipped_sender_baselines),
    "export-activity": Command(investigation.export_wallet_activity),
    "export-histories": Command(investigation.export_wallet_histories),
    "export-cases": Command(investigation.export_case_bundles),
    "clusters": Command(graph.find_risky_clusters),
    "exposure": Command(graph.compute_exposure_hops),
    "trace": Command(graph.trace_funds_forward),
    "propagate": Command(graph.propagate_risk),
    "histogram": Command(distributions.risk_histogram),
    "density": Command(distributions.risk_density),
    "box-by-hour": Command(distributions.risk_box_by_hour),
    "density-by-hour": Command(distributions.risk_density_by_hour),
    "value-vs-risk": Command(distributions.value_vs_risk),
    "risk-over-time": Command(distributions.risk_over_time),
    "correlation": Command(correlation.feature_correlation),
    "stream-ingest": Command(
        ledger_streams.ingest_transactions, {"feed": LEDGER_FEED_SCHEMA}
    ),
    "stream-screen": Command(
        ledger_streams.screen_against_watchlist, {"feed": LEDGER_FEED_SCHEMA}
    ),
    "stream-baselines": Command(
        ledger_streams.sender_baselines, {"feed": LEDGER_FEED_SCHEMA}
    ),
    "stream-bursts": Command(
        ledger_streams.sender_bursts, {"feed": LEDGER_FEED_SCHEMA}
    ),
    "stream-score": Command(
        scoring_streams.score_against_ledger, {"feed": EXPORT_FEED_SCHEMA}
    ),
    "stream-adaptive": Command(
        scoring_streams.score_adaptively, {"feed": LEDGER_FEED_SCHEMA}
    ),
    "stream-watchlist": Command(
        scored_streams.live_watchlist, {"feed": SCORED_FEED_SCHEMA}
    ),
    "stream-top-alerts": Command(
        scored_streams.daily_top_alerts, {"feed": SCORED_FEED_SCHEMA}
    ),
    "stream-windows": Command(
        scored_streams.risk_windows, {"feed": SCORED_FEED_SCHEMA}
    ),
    "stream-reviews": Command(
        scored_streams.alert_reviews,
        {"feed": SCORED_FEED_SCHEMA, "verdicts": VERDICT_FEED_SCHEMA},
    ),
}

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _read_salt(path: str) -> str:
    try:
        return Path(path).read_text().rstrip("\r\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read {path}: {error.strerror}"
        ) from error


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is inspect.Parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "[%(default)s]"}
    )
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.name.endswith("salt"):
        parser.add_argument(
            f"{flag}-file",
            dest=parameter.name,
            metavar="FILE",
            type=_read_salt,
            **kwargs,
        )
    elif param_type is DataFrame or parameter.name in READERS:
        parser.add_argument(flag, metavar="PATH", **kwargs)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _CONVERTERS:
        nargs = "*" if get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(flag, type=_CONVERTERS[param_type], nargs=nargs, **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Transaction risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in command.parameters.values():
            _add_option(subparser, parameter)
        if command.feeds:
            subparser.add_argument(
                "--every", help="keep running, with a batch every e.g. '1 minute'"
            )
        subparser.add_argument(
            "--multi-line", action="store_true", help="CSV cells may hold line breaks"
        )
        subparser.add_argument(
            "--save-result", metavar="PATH", help="write the result there as CSV"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"txrisk {args.command}")
    if args.multi_line:
        spark.conf.set(MULTI_LINE_SETTING, "true")
    try:
        result = COMMANDS[args.command].run(spark, vars(args))
        if isinstance(result, StreamJob):
            if args.every:
                result.start(processingTime=args.every).awaitTermination()
            result = result.catch_up()
        elif isinstance(result, reporting.Reports):
            result = result.alerts
        if args.save_result:
            write_report(result, args.save_result)
        else:
            result.show(truncate=False)
    except (TxRiskError, ValueError, SparkRuntimeException) as error:
        print(f"txrisk {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
