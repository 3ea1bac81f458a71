"""DuckDB SQL equivalents of the queries in `graph`."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    WALLET_SIDES_CTE,
    SAVED_WATCHLIST_CTE,
    STRICT_LEDGER_CTE,
)

RISKY_WALLET_CLUSTERS = f"""
WITH RECURSIVE {WALLET_SIDES_CTE},
risky AS MATERIALIZED (SELECT * FROM ends WHERE risk_score >= 95),
linked AS (
    SELECT wallet_hash, wallet_hash AS origin FROM risky
    UNION
    SELECT other, origin FROM linked JOIN risky USING (wallet_hash) WHERE other > origin),
clusters AS (SELECT wallet_hash, min(origin) AS cluster_id FROM linked GROUP BY wallet_hash),
row_counts AS (
    SELECT cluster_id, count(*) AS cluster_risky_count
    FROM archive JOIN clusters ON wallet_hash = coalesce(from_address_hashed, to_address_hashed)
    WHERE risk_score >= 95 GROUP BY cluster_id)
SELECT wallet_hash, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    cluster_risky_count
FROM clusters JOIN row_counts USING (cluster_id)"""

WATCHLIST_EXPOSURE_HOPS = f"""
WITH RECURSIVE {STRICT_LEDGER_CTE}, {SAVED_WATCHLIST_CTE},
payments AS MATERIALIZED (SELECT * FROM ledger WHERE value > 0 AND to_address_hashed IS NOT NULL),
reached(wallet_hash, hops, source_hash) USING KEY (wallet_hash) AS (
    SELECT wallet_hash, 0, wallet_hash FROM listed
    UNION ALL
    SELECT to_address_hashed, min(hops) + 1, min(source_hash)
    FROM reached JOIN payments ON from_address_hashed = wallet_hash
    WHERE to_address_hashed NOT IN (SELECT wallet_hash FROM recurring.reached)
    GROUP BY to_address_hashed)
SELECT * FROM reached"""

TRACE_FUNDS_FORWARD = f"""
WITH RECURSIVE {ARCHIVE_CTE}, {SAVED_WATCHLIST_CTE},
payments AS MATERIALIZED (
    SELECT * FROM archive
    WHERE from_address_hashed <> to_address_hashed AND value_eth > 0 AND block_timestamp IS NOT NULL),
trails AS (
    SELECT to_address_hashed AS wallet_hash, block_timestamp AS arrival, 1 AS hops
    FROM payments JOIN listed ON wallet_hash = from_address_hashed WHERE risk_score >= 95
    UNION
    SELECT to_address_hashed, block_timestamp, hops + 1
    FROM trails JOIN payments ON wallet_hash = from_address_hashed AND block_timestamp > arrival
    WHERE hops < 5)
SELECT wallet_hash, min(arrival) AS earliest_arrival, min(hops) AS min_hops
FROM trails GROUP BY wallet_hash"""

PROPAGATE_WALLET_RISK = f"""
WITH RECURSIVE {WALLET_SIDES_CTE},
wallets AS MATERIALIZED (
    SELECT wallet_hash,
        count(*) FILTER (risk_score >= 95) / (SELECT count(*) FROM ends WHERE risk_score >= 95)
            AS seed_share,
        count(*) FILTER (side = 'sent' AND other <> wallet_hash) AS link_count
    FROM ends WHERE EXISTS (FROM ends WHERE risk_score >= 95) GROUP BY wallet_hash),
links AS MATERIALIZED (SELECT * FROM ends WHERE side = 'sent' AND other <> wallet_hash),
risks AS (
    SELECT *, seed_share AS risk, 0 AS step FROM wallets
    UNION ALL
    SELECT r.wallet_hash, seed_share, link_count,
        coalesce(inflow, 0) + seed_share * sum(if(link_count > 0, 15e-2, 1) * risk) OVER (), step + 1
    FROM risks r LEFT JOIN (
        SELECT other, sum(85e-2 * risk / link_count) AS inflow
        FROM risks JOIN links USING (wallet_hash) GROUP BY other) ON other = r.wallet_hash
    WHERE step < 20)
SELECT wallet_hash, seed_share, risk AS propagated_risk FROM risks WHERE step = 20"""
