"""Column names, schemas and report defaults."""

TX_HASH = "transaction_hash"
BLOCK_TIMESTAMP = "block_timestamp"
SENDER = "from_address_hashed"
RECEIVER = "to_address_hashed"
WALLET = "wallet_hash"
RISK_SCORE = "risk_score"
SENT_COUNT = "from_address_hashed_tx_count"
RECEIVED_COUNT = "to_address_hashed_tx_count"
SENDER_TX_GAP = "time_since_last_sender_tx"
DELIVERY_NO = "delivery_no"
ROW_ID = "row_id"
CALL_DATA = "call_data"

# The seven input columns and their accepted header aliases, in order of precedence.
HEADER_ALIASES = {
    "block_timestamp": ("timestamp", "time"),
    "transaction_hash": ("tx_hash", "hash"),
    "from_address": ("from",),
    "to_address": ("to",),
    "value": ("value_wei", "amount"),
    "gas": (),
    "gas_price": (),
}
INPUT_COLUMNS = tuple(HEADER_ALIASES)
ADDRESS_COLUMNS = ("from_address", "to_address")
NUMBER_COLUMNS = ("value", "gas", "gas_price")

# Transaction columns after type casting and pseudonymisation.
LEDGER_COLUMNS = (TX_HASH, BLOCK_TIMESTAMP, SENDER, RECEIVER, *NUMBER_COLUMNS)

# Input features of the anomaly model, in feature vector order.
FEATURES = (
    "value_eth",
    "tx_fee",
    "hour",
    "from_address_hashed_tx_count",
    "to_address_hashed_tx_count",
    "value_z_score",
    "gas",
    "gas_price",
    "time_since_last_sender_tx",
)

# Output columns of the top-alerts and wallet history reports.
ALERT_COLUMNS = (TX_HASH, "value_eth", RISK_SCORE, BLOCK_TIMESTAMP, SENDER)
HISTORY_COLUMNS = (BLOCK_TIMESTAMP, "value_eth", RISK_SCORE)

# Report defaults: the minimum score of a high-risk transaction, and the top-N limits.
HIGH_RISK_THRESHOLD = 95.0
WATCHLIST_SIZE = 50
ALERT_COUNT = 100

# Feed schemas. Streaming sources need an explicit schema; undeclared columns are ignored.
LEDGER_FEED_SCHEMA = (
    "transaction_hash string, block_timestamp timestamp, from_address string, to_address string, "
    "value double, gas double, gas_price double, indexed_at timestamp"
)
EXPORT_FEED_SCHEMA = (
    "row_id bigint, delivery_no int, tx_hash string, block_timestamp string, from_address string, "
    "to_address string, amount string, value_wei string, gas string, gas_price string"
)
SCORED_FEED_SCHEMA = (
    "transaction_hash string, block_timestamp timestamp, from_address_hashed string, "
    "to_address_hashed string, value_eth double, risk_score double"
)
VERDICT_FEED_SCHEMA = "verdict_id bigint, transaction_hash string, is_illicit boolean, decided_at timestamp"
