"""Access to the directory of Parquet tables used by the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txrisk.ml.model import AnomalyModel
from txrisk.ml.store import load_model
from txrisk.operators.cleaning import deduplicate_transactions, prepare_transactions
from txrisk.operators.features import build_features, with_value_eth
from txrisk.operators.skew import materialize_if_large
from txrisk.schema import LEDGER_COLUMNS, SENDER, BLOCK_TIMESTAMP, TX_HASH
from txrisk.sources import readers
from txrisk.sources.files import join_path
from txrisk.sources.scratch import new_scratch_path

# Salt used to hash the wallets in the dataset's saved reports and watchlists.
SALT = "test-salt"

LEDGER = "chain_transactions"
EXPORT = "export_rows"
UPLOADS = "upload_lines"
ARCHIVE = "scored_archive"
VERDICTS = "analyst_verdicts"
WATCHLIST = "saved_watchlist"
SEARCHES = "wallet_searches"


@dataclass(frozen=True)
class Dataset:
    """Loads tables stored at `<folder>/<name>.parquet` and the model saved in the same directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return join_path(self.folder, f"{table}.parquet")

    def output(self) -> str:
        """Return a new scratch path for job output."""
        return new_scratch_path(self.spark, "output")

    def raw(self, table: str) -> DataFrame:
        return readers.read_table(self.spark, self.path(table), table)

    def ledger(self, pool_missing: bool = True) -> DataFrame:
        """Return the typed, pseudonymized ledger, including duplicates."""
        return prepare_transactions(self.raw(LEDGER), SALT, pool_missing).select(
            *LEDGER_COLUMNS
        )

    def features(self, pool_missing: bool = True) -> DataFrame:
        return build_features(self.ledger(pool_missing))

    def sent_once(self, pool_missing: bool = True) -> DataFrame:
        """Return deduplicated transactions with their sender, timestamp and ETH value."""
        transactions_df = with_value_eth(self.ledger(pool_missing)).select(
            TX_HASH, SENDER, BLOCK_TIMESTAMP, "value_eth"
        )
        return materialize_if_large(deduplicate_transactions(transactions_df))

    def archive(self, min_score: float | None = None) -> DataFrame:
        """The saved scored report, cleaned."""
        return readers.read_report(self.spark, self.path(ARCHIVE), ARCHIVE, min_score)

    def watchlist(self) -> DataFrame:
        return readers.read_watchlist(self.spark, self.path(WATCHLIST))

    def model(self) -> AnomalyModel:
        return load_model(self.spark, self.folder)
