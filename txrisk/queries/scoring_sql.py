"""DuckDB SQL equivalents of the queries in `scoring`."""

from txrisk.queries.common_sql import (
    EXPORT_CTE,
    HEURISTIC_SCORED_CTE,
    LEDGER_CTE,
    MODEL_SCORED_CTE,
    features,
    forest_scores_cte,
    unpivot_features_sql,
    to_utc_sql,
)
from txrisk.queries.ingest_sql import UPLOADS
from txrisk.schema import ALERT_COLUMNS

_ALERT_COLUMNS_SQL = ", ".join(ALERT_COLUMNS)

SCORED_LEDGER = f"RECURSIVE {LEDGER_CTE}, {features()}, {MODEL_SCORED_CTE}"

SCORE_WITH_HEURISTIC = f"""
WITH {LEDGER_CTE}, {features()}, {HEURISTIC_SCORED_CTE}
SELECT transaction_hash, from_address_hashed, value_z_score, tx_fee, risk_score
FROM heuristic_scored"""

SCORE_WITH_MODEL = f"""
WITH {SCORED_LEDGER}
SELECT transaction_hash, from_address_hashed, to_address_hashed, raw_score, risk_score
FROM model_scored"""

ANOMALY_SCORES = f"""
WITH {SCORED_LEDGER}
SELECT transaction_hash, anomaly_score, raw_score, raw_score < 0 AS is_anomaly FROM model_scored"""

RISK_REPORT = f"""
WITH {SCORED_LEDGER},
listed AS (
    SELECT wallet_hash, count(*) AS risky_tx_count
    FROM (
        SELECT unnest([from_address_hashed, to_address_hashed]) AS wallet_hash
        FROM model_scored WHERE risk_score >= 95)
    GROUP BY wallet_hash ORDER BY risky_tx_count DESC, wallet_hash LIMIT 50),
alerts AS (SELECT * FROM model_scored ORDER BY risk_score DESC, transaction_hash LIMIT 100),
received AS (SELECT * FROM model_scored ANTI JOIN listed ON from_address_hashed = wallet_hash)
SELECT wallet_hash, risky_tx_count,
    (SELECT count(*) FROM model_scored WHERE from_address_hashed = wallet_hash) AS history_rows,
    (SELECT count(*) FROM received WHERE to_address_hashed = wallet_hash) AS received_rows,
    (SELECT count(*) FROM alerts WHERE from_address_hashed = wallet_hash) AS top_alert_rows
FROM listed"""

HEURISTIC_REPORT = f"""
WITH {EXPORT_CTE}, {features("export")}, {HEURISTIC_SCORED_CTE}
SELECT {_ALERT_COLUMNS_SQL}, 'heuristic' AS score_method
FROM heuristic_scored ORDER BY risk_score DESC, transaction_hash, row_id LIMIT 100"""

ANALYZE = f"""
WITH {SCORED_LEDGER}
SELECT (row_number() OVER (ORDER BY risk_score DESC, transaction_hash))::INT AS alert_rank,
    {_ALERT_COLUMNS_SQL}, 'model' AS score_method
FROM model_scored QUALIFY alert_rank <= 100"""

ANALYZE_UPLOADS = f"""
WITH RECURSIVE {UPLOADS}, {features("uploads", "upload_id", "line_no")}, {MODEL_SCORED_CTE}
SELECT upload_id,
    (row_number() OVER (
        PARTITION BY upload_id ORDER BY risk_score DESC, transaction_hash, line_no))::INT AS alert_rank,
    line_no, {_ALERT_COLUMNS_SQL}
FROM model_scored QUALIFY alert_rank <= 100"""

BACKFILL_DAILY_SCORES = f"""
WITH {LEDGER_CTE}, {features(batch="block_timestamp::DATE")}, {HEURISTIC_SCORED_CTE}
SELECT batch AS tx_date, count(*) AS tx_count, avg(risk_score) AS avg_risk,
    count(*) FILTER (risk_score >= 95) AS high_risk_count,
    first(transaction_hash ORDER BY risk_score DESC, transaction_hash) AS top_transaction_hash
FROM heuristic_scored WHERE batch IS NOT NULL GROUP BY batch"""

EXPLAIN_TOP_ALERTS = f"""
WITH {SCORED_LEDGER},
alerts AS MATERIALIZED (
    SELECT *, (row_number() OVER (
        ORDER BY risk_score DESC, transaction_hash, time_since_last_sender_tx DESC))::INT AS alert_rank
    FROM model_scored QUALIFY alert_rank <= 100),
cells AS {unpivot_features_sql("alerts", "alert_rank, transaction_hash, risk_score, anomaly_score")},
variants AS (
    SELECT alert_rank || s.feature AS row_no, c.feature,
        CASE WHEN c.feature = s.feature THEN s.mean ELSE c.x END AS x
    FROM cells c, scaler s),
{forest_scores_cte("neutral", "variants")}
SELECT alert_rank, feature, transaction_hash, risk_score, coalesce(x, 0) AS feature_value,
    c.anomaly_score - n.anomaly_score AS contribution
FROM cells c JOIN neutral n ON n.row_no = alert_rank || feature"""

COMPARE_MODEL_AND_HEURISTIC = f"""
WITH {SCORED_LEDGER}, {HEURISTIC_SCORED_CTE},
scores AS (
    SELECT m.transaction_hash, max(m.risk_score) AS m, max(h.risk_score) AS h
    FROM model_scored m JOIN heuristic_scored h USING (row_no) GROUP BY m.transaction_hash),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY m DESC, transaction_hash) AS m_place,
        row_number() OVER (ORDER BY h DESC, transaction_hash) AS h_place,
        rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2 AS m_rank,
        rank() OVER (ORDER BY h) + (count(*) OVER (PARTITION BY h) - 1) / 2 AS h_rank
    FROM scores)
SELECT count(*) AS tx_count, count(*) FILTER (m >= 95) AS model_high_count,
    count(*) FILTER (h >= 95) AS heuristic_high_count,
    count(*) FILTER (m >= 95 AND h >= 95) AS both_high_count,
    count(*) FILTER (m_place <= 100 AND h_place <= 100) AS top_overlap,
    CASE WHEN min(m) < max(m) AND min(h) < max(h) THEN corr(m_rank, h_rank) END AS rank_correlation
FROM ranked"""

PUBLISH_SCORED_REPORT = f"""
WITH {SCORED_LEDGER},
extras AS (SELECT DISTINCT transaction_hash, block_number, {to_utc_sql("indexed_at")} AS indexed_at FROM chain_transactions)
SELECT row_number() OVER (ORDER BY block_timestamp, transaction_hash, time_since_last_sender_tx DESC) - 1
        AS position,
    transaction_hash, block_timestamp, block_number, indexed_at, from_address_hashed, to_address_hashed,
    value_eth, tx_fee, hour, from_address_hashed_tx_count, to_address_hashed_tx_count, sender_mean,
    sender_std, value_z_score, gas, gas_price, time_since_last_sender_tx, raw_score, risk_score
FROM model_scored JOIN extras USING (transaction_hash)"""

EXPLORE_UPLOAD_WALLETS = f"""
WITH RECURSIVE {UPLOADS}, {features("uploads", "upload_id", "line_no")}, {MODEL_SCORED_CTE},
sides AS (
    SELECT *, from_address_hashed AS wallet_hash, 'sent' AS side FROM model_scored
    UNION ALL SELECT *, to_address_hashed, 'received' FROM model_scored
    UNION ALL SELECT *, unnest(list_distinct([from_address_hashed, to_address_hashed])), 'both' FROM model_scored),
listed AS (
    SELECT upload_id, wallet_hash, true AS is_on_list FROM sides WHERE side <> 'both' AND risk_score >= 95
    GROUP BY upload_id, wallet_hash
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, wallet_hash) <= 50)
SELECT upload_id, wallet_hash, side, count(*) AS tx_count, avg(risk_score) AS avg_risk,
    max(risk_score) AS max_risk, max(block_timestamp) AS last_seen, count(is_on_list) > 0 AS is_listed
FROM sides LEFT JOIN listed USING (upload_id, wallet_hash) GROUP BY upload_id, wallet_hash, side"""
