"""DuckDB reference SQL for the `features` queries."""

from txrisk.queries.common_sql import (
    EXPORT_CTE,
    LEDGER_CTE,
    DISTINCT_SENT_CTE,
    STRICT_LEDGER_CTE,
    features,
    sample_std,
)
from txrisk.schema import FEATURES


def _build_feature_query(columns: str) -> str:
    return f"WITH {LEDGER_CTE}, {features()} SELECT transaction_hash, {columns} FROM features"


def _sigma_clipping_cte(number: int) -> str:
    sender_window = "OVER (PARTITION BY from_address_hashed)"
    return f"""kept_{number} AS (
    SELECT * FROM kept_{number - 1}
    QUALIFY min(value_eth) {sender_window} = max(value_eth) {sender_window}
        OR abs(value_eth - avg(value_eth) {sender_window}) <= 3 * stddev_samp(value_eth) {sender_window})"""


BUILD_FEATURES = _build_feature_query("""
    block_timestamp, from_address_hashed, to_address_hashed, value_eth, tx_fee, hour,
    from_address_hashed_tx_count, to_address_hashed_tx_count, sender_mean, sender_std,
    value_z_score, gas, gas_price, time_since_last_sender_tx""")

VALUE_IN_ETH = _build_feature_query("from_address_hashed, value_eth")
TRANSACTION_FEE = _build_feature_query("tx_fee")
HOUR_OF_DAY = _build_feature_query("hour")
ATTACH_SENDER_STATS = _build_feature_query(
    "from_address_hashed, value_eth, sender_mean, sender_std"
)
VALUE_Z_SCORE = _build_feature_query("value_z_score")
ADDRESS_TX_COUNTS = _build_feature_query(
    "from_address_hashed_tx_count, to_address_hashed_tx_count"
)
SENDER_TIME_GAP = _build_feature_query("time_since_last_sender_tx")
FEATURE_MATRIX = _build_feature_query(
    ", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES)
)

SENDER_STATS = f"""
WITH {LEDGER_CTE}
SELECT from_address_hashed, avg(value / 1e18) AS sender_mean,
    {sample_std("value / 1e18")} AS sender_std
FROM ledger GROUP BY from_address_hashed"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {LEDGER_CTE}, {EXPORT_CTE},
kept AS (
    SELECT * FROM (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM export)
    WHERE transaction_hash IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_hash ORDER BY delivery_no NULLS FIRST, row_id) = 1),
{features("kept")}
SELECT transaction_hash, from_address_hashed, from_address_hashed_tx_count,
    to_address_hashed_tx_count, value_z_score, time_since_last_sender_tx
FROM features"""

POINT_IN_TIME_Z_SCORES = f"""
WITH {LEDGER_CTE}, {DISTINCT_SENT_CTE}
SELECT *, coalesce((value_eth - prior_mean) / nullif(prior_std, 0), 0) AS prior_z_score
FROM (
    SELECT t.transaction_hash, t.from_address_hashed, t.value_eth,
        count(p.value_eth) AS prior_count, avg(p.value_eth) AS prior_mean,
        {sample_std("p.value_eth")} AS prior_std
    FROM sent t LEFT JOIN sent p
        ON p.from_address_hashed = t.from_address_hashed AND p.block_timestamp < t.block_timestamp
    GROUP BY t.transaction_hash, t.from_address_hashed, t.value_eth)"""

SENDER_VELOCITY = f"""
WITH {STRICT_LEDGER_CTE}, {DISTINCT_SENT_CTE}
SELECT t.transaction_hash, t.from_address_hashed,
    count(*) FILTER (p.block_timestamp > t.block_timestamp - INTERVAL 1 HOUR) AS count_1h,
    count(*) AS count_24h, coalesce(sum(p.value_eth), 0) AS eth_24h
FROM sent t JOIN sent p ON p.from_address_hashed = t.from_address_hashed
    AND p.block_timestamp <= t.block_timestamp
    AND p.block_timestamp > t.block_timestamp - INTERVAL 24 HOUR
GROUP BY t.transaction_hash, t.from_address_hashed"""

CLIPPED_SENDER_BASELINES = f"""
WITH {LEDGER_CTE}, {DISTINCT_SENT_CTE},
kept_0 AS (
    SELECT *, count(*) OVER (PARTITION BY from_address_hashed) AS value_count
    FROM sent WHERE value_eth IS NOT NULL),
{", ".join(map(_sigma_clipping_cte, range(1, 6)))}
SELECT from_address_hashed, count(*) AS kept_count, max(value_count) - count(*) AS dropped_count,
    avg(value_eth) AS clipped_mean, {sample_std("value_eth")} AS clipped_std
FROM kept_5 GROUP BY from_address_hashed"""

APPROX_HOT_WALLETS = f"""
WITH {LEDGER_CTE}
SELECT role, wallet_hash, count(*) AS estimated_count
FROM (
    SELECT 'sender' AS role, from_address_hashed AS wallet_hash FROM ledger
    UNION ALL SELECT 'receiver', to_address_hashed FROM ledger)
GROUP BY role, wallet_hash HAVING 200 * count(*) >= (SELECT count(*) FROM ledger)"""
