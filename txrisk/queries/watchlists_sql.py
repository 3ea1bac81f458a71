"""DuckDB SQL equivalents of the queries in `watchlists`."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    WALLET_SIDES_CTE,
    LABELS_CTE,
    SAVED_WATCHLIST_CTE,
)
from txrisk.queries.common_sql import WATCHLIST_CTE as _WATCHLIST


def _build_deep_dive_query(watchlist_table: str) -> str:
    return f"""
SELECT a.*, if(w.wallet_hash IS NULL, 'received', 'sent') AS direction,
    coalesce(w.risky_tx_count, 0) AS risky_tx_count
FROM archive a LEFT JOIN {watchlist_table} w ON w.wallet_hash = a.from_address_hashed
WHERE w.wallet_hash IS NOT NULL OR a.to_address_hashed IN (SELECT wallet_hash FROM {watchlist_table})"""


CLEANED_REPORT = f"WITH {ARCHIVE_CTE} SELECT * FROM archive"

TOP_ALERTS = f"""
WITH {ARCHIVE_CTE}
SELECT (row_number() OVER (ORDER BY risk_score DESC, transaction_hash, block_timestamp, value_eth,
        from_address_hashed))::INT AS alert_rank,
    transaction_hash, value_eth, risk_score, block_timestamp, from_address_hashed
FROM archive WHERE risk_score IS NOT NULL QUALIFY alert_rank <= 100"""

ALERT_FUNDING_SOURCES = f"""
WITH {ARCHIVE_CTE},
alerts AS (SELECT *, row_number() OVER () AS alert_no FROM archive WHERE risk_score >= 95)
SELECT a.transaction_hash, a.from_address_hashed, a.risk_score, p.transaction_hash AS funding_hash,
    p.from_address_hashed AS funder_hash, p.value_eth AS funding_eth,
    (epoch_us(a.block_timestamp) - epoch_us(p.block_timestamp)) / 1e6 AS seconds_before
FROM alerts a LEFT JOIN archive p ON p.to_address_hashed = a.from_address_hashed
    AND p.from_address_hashed <> p.to_address_hashed AND p.value_eth > 0
    AND p.block_timestamp < a.block_timestamp
QUALIFY row_number() OVER (PARTITION BY alert_no
    ORDER BY p.block_timestamp DESC, p.transaction_hash, p.from_address_hashed, p.value_eth) = 1"""

HIGH_RISK = f"WITH {ARCHIVE_CTE} SELECT * FROM archive WHERE risk_score >= 95"

FLAG_RISKY = f"""
WITH {ARCHIVE_CTE}
SELECT transaction_hash, risk_score, coalesce(risk_score >= 95, false) AS is_risky FROM archive"""

RISKY_COUNTS_BY_ROLE = f"WITH {_WATCHLIST} SELECT * FROM risky_counts"

WALLET_RISK_TOTALS = f"""
WITH {_WATCHLIST}
SELECT *, rank() OVER (ORDER BY risky_tx_count DESC) AS wallet_rank FROM risky_counts"""

WATCHLIST = f"WITH {_WATCHLIST} SELECT wallet_hash, risky_tx_count FROM watchlist"

BANDED_WATCHLIST = f"WITH {_WATCHLIST} SELECT * FROM watchlist"

REFRESH_WATCHLIST = f"""
WITH {_WATCHLIST}, {SAVED_WATCHLIST_CTE}
SELECT wallet_hash,
    CASE WHEN l.risky_tx_count IS NULL THEN 'added' WHEN w.risky_tx_count IS NULL THEN 'dropped'
        ELSE 'kept' END AS status,
    l.risky_tx_count AS old_count, coalesce(c.risky_tx_count, 0) AS new_count, risk_level
FROM listed l FULL JOIN watchlist w USING (wallet_hash) LEFT JOIN risky_counts c USING (wallet_hash)"""

ROLLING_WATCHLIST = f"""
WITH {WALLET_SIDES_CTE},
dates AS (
    SELECT list_date, lag(list_date) OVER (ORDER BY list_date) AS previous_date
    FROM (SELECT DISTINCT block_timestamp::DATE AS list_date FROM archive)),
lists AS (
    SELECT list_date, previous_date, wallet_hash, count(*) AS risky_tx_count,
        (row_number() OVER (PARTITION BY list_date ORDER BY count(*) DESC, wallet_hash))::INT
            AS wallet_rank
    FROM dates JOIN ends ON block_timestamp::DATE BETWEEN list_date - 6 AND list_date
    WHERE risk_score >= 95 GROUP BY list_date, previous_date, wallet_hash QUALIFY wallet_rank <= 50)
SELECT l.list_date, l.wallet_hash, l.wallet_rank, l.risky_tx_count, p.wallet_hash IS NULL AS is_new
FROM lists l LEFT JOIN lists p ON p.list_date = l.previous_date AND p.wallet_hash = l.wallet_hash"""

WATCHLIST_DEEP_DIVE = f"WITH {_WATCHLIST} {_build_deep_dive_query('watchlist')}"

DEEP_DIVE = (
    f"WITH {ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE} {_build_deep_dive_query('listed')}"
)

WALLET_HISTORIES = f"""
WITH {ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE}
SELECT wallet_hash, block_timestamp, value_eth, risk_score
FROM archive JOIN listed ON wallet_hash = from_address_hashed"""

TRIAGE_ALERTS = f"""
WITH {ARCHIVE_CTE}, {LABELS_CTE},
alerts AS (
    SELECT transaction_hash, min(block_timestamp) AS block_timestamp, max(risk_score) AS risk_score
    FROM archive WHERE risk_score >= 95 GROUP BY transaction_hash)
SELECT transaction_hash, block_timestamp, risk_score,
    CASE WHEN 3 * (risk_score - 95) <= 5 THEN 'High' WHEN 3 * (risk_score - 95) <= 10 THEN 'Severe'
        ELSE 'Critical' END AS severity,
    CASE WHEN is_illicit THEN 'illicit' WHEN NOT is_illicit THEN 'cleared' ELSE 'open' END AS status,
    CASE WHEN is_illicit IS NULL THEN row_number() OVER (
        PARTITION BY is_illicit ORDER BY risk_score DESC, block_timestamp, transaction_hash) END AS queue_rank
FROM alerts LEFT JOIN labels USING (transaction_hash)"""
