"""DuckDB SQL batch queries that reproduce the final output of the queries in `streams`."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    EXPORT_CTE,
    LEDGER_CTE,
    SAVED_WATCHLIST_CTE,
    MODEL_SCORED_CTE,
    DISTINCT_SENT_CTE,
    STRICT_LEDGER_CTE,
    WATCHLIST_CTE,
    sample_std,
)

STREAM_INGEST_TRANSACTIONS = f"""
WITH {LEDGER_CTE}
SELECT DISTINCT l.*, (epoch_us(indexed_at) - epoch_us(l.block_timestamp)) / 1e6 AS delay_seconds
FROM ledger l JOIN chain_transactions USING (transaction_hash)"""

STREAM_WATCHLIST_SCREENING = f"""
WITH {LEDGER_CTE}, {SAVED_WATCHLIST_CTE}
SELECT DISTINCT transaction_hash, coalesce(s.wallet_hash, r.wallet_hash) AS wallet_hash,
    if(s.wallet_hash IS NULL, 'received', 'sent') AS direction, block_timestamp,
    value / 1e18 AS value_eth
FROM ledger
LEFT JOIN listed s ON s.wallet_hash = from_address_hashed
LEFT JOIN listed r ON r.wallet_hash = to_address_hashed
WHERE coalesce(s.wallet_hash, r.wallet_hash) IS NOT NULL"""

STREAM_SENDER_BASELINES = f"""
WITH {LEDGER_CTE}, {DISTINCT_SENT_CTE}
SELECT from_address_hashed, count(block_timestamp) AS tx_count, max(block_timestamp) AS last_sent,
    count(value_eth) AS value_count, avg(value_eth) AS sender_mean,
    {sample_std("value_eth")} AS sender_std
FROM sent GROUP BY from_address_hashed"""

STREAM_SENDER_BURSTS = f"""
WITH {STRICT_LEDGER_CTE}, {DISTINCT_SENT_CTE},
gaps AS (
    SELECT *, block_timestamp - lag(block_timestamp) OVER (
        PARTITION BY from_address_hashed ORDER BY block_timestamp) AS gap
    FROM sent WHERE from_address_hashed IS NOT NULL AND block_timestamp IS NOT NULL),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECOND) OVER (
        PARTITION BY from_address_hashed ORDER BY block_timestamp) AS run_no
    FROM gaps)
SELECT from_address_hashed, min(block_timestamp) AS burst_start, max(block_timestamp) AS burst_end,
    count(*) AS tx_count, coalesce(sum(value_eth), 0) AS total_eth
FROM runs GROUP BY from_address_hashed, run_no HAVING count(*) >= 3"""

STREAM_SCORE_TRANSACTIONS = f"""
WITH RECURSIVE {LEDGER_CTE}, {EXPORT_CTE},
senders AS (
    SELECT from_address_hashed, count(block_timestamp) AS from_address_hashed_tx_count,
        avg(value / 1e18) AS sender_mean, {sample_std("value / 1e18")} AS sender_std,
        max(block_timestamp) AS last_sent
    FROM ledger GROUP BY from_address_hashed),
receivers AS (
    SELECT to_address_hashed, count(block_timestamp) AS to_address_hashed_tx_count
    FROM ledger GROUP BY to_address_hashed),
features AS MATERIALIZED (
    SELECT *, row_id AS row_no, 0 AS batch, value / 1e18 AS value_eth, gas * gas_price AS tx_fee,
        hour(block_timestamp) AS hour,
        (value / 1e18 - sender_mean) / nullif(sender_std, 0) AS value_z_score,
        greatest((epoch_us(block_timestamp) - epoch_us(last_sent)) / 1e6, 0)
            AS time_since_last_sender_tx
    FROM export
    LEFT JOIN senders USING (from_address_hashed) LEFT JOIN receivers USING (to_address_hashed)),
{MODEL_SCORED_CTE}
SELECT row_id, transaction_hash, from_address_hashed, raw_score, raw_score < 0 AS is_anomaly
FROM model_scored"""

STREAM_WATCHLIST = f"""
WITH {WATCHLIST_CTE}
SELECT wallet_hash, risky_tx_count, risk_level, max(block_timestamp) AS last_risky_at
FROM watchlist JOIN ends USING (wallet_hash) WHERE risk_score >= 95 GROUP BY ALL"""

STREAM_DAILY_TOP_ALERTS = f"""
WITH {ARCHIVE_CTE}
SELECT alert_date,
    (row_number() OVER (PARTITION BY alert_date ORDER BY risk_score DESC, transaction_hash))::INT
        AS alert_rank,
    transaction_hash, risk_score
FROM (
    SELECT block_timestamp::DATE AS alert_date, transaction_hash, max(risk_score) AS risk_score
    FROM archive WHERE block_timestamp IS NOT NULL AND risk_score IS NOT NULL GROUP BY ALL)
QUALIFY alert_rank <= 100"""

STREAM_RISK_WINDOWS = f"""
WITH {ARCHIVE_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, block_timestamp) - to_minutes(15 * i) AS window_start,
    count(*) AS tx_count, avg(risk_score) AS avg_risk, max(risk_score) AS max_risk,
    count(*) FILTER (risk_score >= 95) AS high_risk_count
FROM archive, range(4) t(i)
WHERE block_timestamp IS NOT NULL AND risk_score IS NOT NULL GROUP BY window_start"""

STREAM_ALERT_REVIEWS = f"""
WITH {ARCHIVE_CTE},
alerts AS (
    SELECT DISTINCT transaction_hash, block_timestamp
    FROM archive WHERE risk_score >= 95 AND block_timestamp IS NOT NULL)
SELECT a.transaction_hash, block_timestamp, verdict_id, is_illicit,
    (epoch_us(decided_at) - epoch_us(block_timestamp)) / 1e6 AS review_seconds
FROM alerts a LEFT JOIN analyst_verdicts v ON v.transaction_hash = a.transaction_hash
    AND epoch_us(decided_at) - epoch_us(block_timestamp) BETWEEN 0 AND 168 * 3600e6"""
