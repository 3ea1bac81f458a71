"""Wallet explorer for uploaded files. Scores and metrics are computed independently for each upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.text import normalize_text
from txrisk.operators.uploads import UPLOAD
from txrisk.operators.wallets import wallet_activity, wallet_kpis
from txrisk.plans.reporting import analyze_uploads
from txrisk.schema import WALLET
from txrisk.sources.writers import write_report


def explore_upload_wallets(
    spark: SparkSession,
    lines_path: str,
    model_dir: str | None,
    salt: str,
    upload_id: int | None = None,
    hash_prefix: str | None = None,
) -> DataFrame:
    """Return each wallet's KPIs per upload and side, and whether it is on that upload's watchlist.

    `upload_id` selects one upload, and `hash_prefix` filters wallets case-insensitively. Writes no output.
    """
    reports = analyze_uploads(spark, lines_path, model_dir, salt, upload_id)
    kpis = wallet_kpis(reports.scored, scope=[UPLOAD])
    if hash_prefix is not None:
        kpis = kpis.filter(F.col(WALLET).startswith(normalize_text(F.lit(hash_prefix))))
    watchlisted = reports.watchlist.select(
        UPLOAD, WALLET, F.lit(True).alias("is_listed")
    )
    return kpis.join(watchlisted, [UPLOAD, WALLET], "left").fillna(False, "is_listed")


def upload_wallet_activity(
    spark: SparkSession,
    lines_path: str,
    model_dir: str | None,
    salt: str,
    upload_id: int,
    wallet: str,
    side: str = "both",
    output_path: str | None = None,
) -> DataFrame:
    """Return a wallet's transactions in one upload, and export them as CSV if `output_path` is set."""
    scored = analyze_uploads(spark, lines_path, model_dir, salt, upload_id).scored
    selected_wallet = spark.range(1).select(
        F.lit(upload_id).alias(UPLOAD), normalize_text(F.lit(wallet)).alias(WALLET)
    )
    activity = wallet_activity(scored, selected_wallet, side, scope=[UPLOAD])
    if output_path is not None:
        write_report(activity, output_path)
    return activity
