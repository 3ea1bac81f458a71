"""DuckDB SQL equivalents of the queries in `wallets`."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    WALLET_SIDES_CTE,
    SAVED_WATCHLIST_CTE,
    STRICT_LEDGER_CTE,
    WATCHLIST_CTE,
    normalize_text_sql,
)

# Join each watchlist wallet to the transactions it sent or received. Self-transfers match only once.
_WALLET_TRANSACTIONS_CTE = f"""{ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE},
touching AS (
    SELECT wallet_hash, a.*,
        if(wallet_hash = from_address_hashed, to_address_hashed, from_address_hashed) AS other
    FROM listed JOIN archive a ON wallet_hash IN (from_address_hashed, to_address_hashed))"""

_WALLET_SIDES_CTE = f"""{WALLET_SIDES_CTE},
sides AS (
    SELECT * FROM ends
    UNION ALL
    SELECT * REPLACE ('both' AS side) FROM ends
    WHERE ends.side = 'sent' OR other IS DISTINCT FROM wallet_hash)"""

_SENT_RISK_CTE = f"""{ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE},
sent_risk AS (
    SELECT wallet_hash, risky_tx_count, count(transaction_hash) AS sent_count,
        coalesce(avg(risk_score), 0) AS avg_risk
    FROM listed LEFT JOIN archive ON wallet_hash = from_address_hashed GROUP BY ALL)"""

DASHBOARD_WATCHLIST_PANEL = f"""
WITH {_SENT_RISK_CTE}
SELECT wallet_hash, wallet_hash[:16] || '...' AS preview, risky_tx_count AS alert_count, sent_count,
    avg_risk, count(*) OVER () AS wallets_monitored
FROM sent_risk"""

WALLET_AVG_RISK = f"WITH {_SENT_RISK_CTE} SELECT * FROM sent_risk"

WATCHLIST_LISTING = f"""
WITH {WATCHLIST_CTE}
SELECT wallet_hash, wallet_hash[:16] || '...' AS preview, risky_tx_count AS alert_count
FROM watchlist"""

OVERVIEW_KPIS = f"""
WITH {ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE}
SELECT (SELECT count(*) FROM listed) AS watchlist_count, count(*) AS deep_dive_count,
    avg(risk_score) AS avg_risk, count(*) FILTER (risk_score >= 95) AS high_risk_count
FROM archive
WHERE from_address_hashed IN (SELECT wallet_hash FROM listed)
    OR to_address_hashed IN (SELECT wallet_hash FROM listed)"""

WALLET_TIMELINES = f"""
WITH {ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE}
SELECT wallet_hash,
    row_number() OVER (PARTITION BY wallet_hash
        ORDER BY block_timestamp, transaction_hash, risk_score, value_eth) AS seq,
    transaction_hash, block_timestamp, value_eth, risk_score,
    coalesce(risk_score >= 95, false) AS is_risky
FROM archive JOIN listed ON wallet_hash = from_address_hashed"""

WALLET_ACTIVITY = f"""
WITH {_WALLET_TRANSACTIONS_CTE}
SELECT wallet_hash,
    CASE wallet_hash WHEN other THEN 'self' WHEN from_address_hashed THEN 'sent'
        ELSE 'received' END AS role,
    other AS counterparty_hash, transaction_hash, block_timestamp, value_eth, risk_score
FROM touching"""

EXPORT_WALLET_HISTORIES = f"""
WITH {ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE}
SELECT wallet_hash, wallet_hash[:16] || '_' || sha1(wallet_hash) || '_sent.csv' AS file_name,
    count(transaction_hash) AS row_count,
    strftime(min(block_timestamp), '%Y-%m-%d %H:%M:%S+0000') AS first_sent,
    strftime(max(block_timestamp), '%Y-%m-%d %H:%M:%S+0000') AS last_sent
FROM listed LEFT JOIN archive ON wallet_hash = from_address_hashed GROUP BY wallet_hash"""

EXPORT_CASE_BUNDLES = f"""
WITH {_WALLET_TRANSACTIONS_CTE}
SELECT wallet_hash, count(*) FILTER (from_address_hashed = wallet_hash) AS sent_count,
    count(*) FILTER (to_address_hashed = wallet_hash) AS received_count,
    count(*) FILTER (risk_score >= 95) AS high_risk_count,
    count(DISTINCT nullif(other, wallet_hash)) AS counterparty_count, max(risk_score) AS max_risk,
    first(transaction_hash ORDER BY risk_score DESC, transaction_hash)
        FILTER (risk_score IS NOT NULL) AS top_transaction_hash
FROM listed LEFT JOIN touching USING (wallet_hash) GROUP BY wallet_hash"""

WALLET_KPIS = f"""
WITH {_WALLET_SIDES_CTE}
SELECT wallet_hash, side, count(*) AS tx_count, avg(risk_score) AS avg_risk,
    max(risk_score) AS max_risk, max(block_timestamp) AS last_seen
FROM sides GROUP BY wallet_hash, side"""

SEARCH_WALLETS = f"""
WITH {_WALLET_SIDES_CTE}, {SAVED_WATCHLIST_CTE},
searches AS (
    SELECT search_id, {normalize_text_sql("hash_prefix")} AS prefix,
        if({normalize_text_sql("side")} IN ('sent', 'received'), {normalize_text_sql("side")}, 'both') AS wanted
    FROM wallet_searches)
SELECT search_id, wallet_hash, count(*) AS tx_count,
    wallet_hash IN (SELECT wallet_hash FROM listed) AS is_listed
FROM searches JOIN sides ON side = wanted AND starts_with(wallet_hash, prefix)
GROUP BY search_id, wallet_hash"""

TOP_SENDERS_BY_AVG_RISK = f"""
WITH {ARCHIVE_CTE}
SELECT (row_number() OVER (ORDER BY avg_risk DESC, wallet_hash))::INT AS sender_rank, *
FROM (
    SELECT from_address_hashed AS wallet_hash, round(avg(risk_score), 9) AS avg_risk,
        count(*) AS scored_count
    FROM archive WHERE from_address_hashed IS NOT NULL AND risk_score IS NOT NULL GROUP BY ALL)
QUALIFY sender_rank <= 10"""

WALLET_PROFILES = f"""
WITH {STRICT_LEDGER_CTE},
ends AS (
    SELECT *, from_address_hashed AS wallet_hash, to_address_hashed AS other, true AS is_sent
    FROM ledger
    UNION SELECT *, to_address_hashed, from_address_hashed, false FROM ledger)
SELECT wallet_hash, count(*) FILTER (is_sent) AS sent_count,
    count(*) FILTER (NOT is_sent) AS received_count,
    coalesce(sum(value / 1e18) FILTER (is_sent), 0) AS sent_eth,
    coalesce(sum(value / 1e18) FILTER (NOT is_sent), 0) AS received_eth,
    coalesce(sum(gas * gas_price) FILTER (is_sent), 0) AS fees_wei,
    count(DISTINCT nullif(other, wallet_hash)) AS counterparty_count,
    min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM ends WHERE wallet_hash IS NOT NULL GROUP BY wallet_hash"""

WATCHLIST_COUNTERPARTIES = f"""
WITH {_WALLET_TRANSACTIONS_CTE}
SELECT wallet_hash,
    (row_number() OVER (PARTITION BY wallet_hash ORDER BY count(*) DESC, other))::INT
        AS counterparty_rank,
    other AS counterparty_hash, count(*) AS tx_count,
    coalesce(sum(value_eth) FILTER (from_address_hashed = wallet_hash), 0) AS sent_eth,
    coalesce(sum(value_eth) FILTER (to_address_hashed = wallet_hash), 0) AS received_eth,
    max(risk_score) AS max_risk, other IN (SELECT wallet_hash FROM listed) AS is_listed
FROM touching WHERE other <> wallet_hash GROUP BY wallet_hash, other
QUALIFY counterparty_rank <= 10"""

WALLET_RISK_SPARKLINES = f"""
WITH {_WALLET_TRANSACTIONS_CTE},
grid AS (
    SELECT DISTINCT wallet_hash, block_timestamp::DATE AS tx_date
    FROM listed, archive WHERE block_timestamp IS NOT NULL)
SELECT g.wallet_hash, tx_date,
    count(risk_score) FILTER (block_timestamp::DATE = tx_date) AS tx_count,
    avg(risk_score) FILTER (block_timestamp::DATE = tx_date) AS avg_risk,
    avg(risk_score) AS avg_risk_7d
FROM grid g LEFT JOIN touching t
    ON t.wallet_hash = g.wallet_hash AND block_timestamp::DATE BETWEEN tx_date - 6 AND tx_date
GROUP BY g.wallet_hash, tx_date"""

DASHBOARD_WALLET_DRILLDOWN = f"""
WITH {WATCHLIST_CTE}, {SAVED_WATCHLIST_CTE},
sent AS (
    SELECT wallet_hash, date_trunc('second', block_timestamp) AS block_timestamp, value_eth, risk_score
    FROM watchlist JOIN archive ON wallet_hash = from_address_hashed)
SELECT wallet_hash,
    row_number() OVER (PARTITION BY wallet_hash ORDER BY block_timestamp, risk_score, value_eth) AS seq,
    if(wallet_hash IN (SELECT wallet_hash FROM listed), 'history', 'deep_dive') AS source,
    block_timestamp, value_eth, risk_score, coalesce(risk_score >= 95, false) AS is_risky
FROM sent"""
