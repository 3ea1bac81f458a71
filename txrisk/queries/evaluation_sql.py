"""DuckDB reference SQL for the `evaluation` queries."""

from txrisk.queries.common_sql import ARCHIVE_CTE, WALLET_SIDES_CTE, LABELS_CTE

_PSEUDO_LABELLED_CTE = f"""{ARCHIVE_CTE},
cut AS (
    SELECT scores[floor(place)::INT + 1] + (place - floor(place))
        * (scores[ceil(place)::INT + 1] - scores[floor(place)::INT + 1]) AS threshold
    FROM (
        SELECT list(risk_score ORDER BY risk_score) AS scores, 99e-2 * (count(*) - 1) AS place
        FROM archive WHERE risk_score IS NOT NULL)),
pseudo_labelled AS (
    SELECT transaction_hash, block_timestamp, risk_score, threshold,
        (risk_score >= threshold)::INT AS is_simulated_anomaly
    FROM archive, cut WHERE risk_score IS NOT NULL)"""

_LABELLED_ROWS_CTE = f"""{ARCHIVE_CTE}, {LABELS_CTE},
labelled AS (
    SELECT * FROM archive JOIN labels USING (transaction_hash) WHERE risk_score IS NOT NULL)"""

_ROC_AUC_EXPR = """(
    SELECT avg((sign(p.risk_score - n.risk_score) + 1) / 2)
    FROM labelled p, labelled n WHERE p.is_illicit AND NOT n.is_illicit) AS roc_auc"""

_AVERAGE_PRECISION = """(
    SELECT avg((SELECT avg(is_illicit::INT) FROM labelled WHERE risk_score >= p.risk_score))
    FROM labelled p
    WHERE is_illicit AND EXISTS (FROM labelled WHERE NOT is_illicit)) AS average_precision"""

PSEUDO_LABELS = f"WITH {_PSEUDO_LABELLED_CTE} SELECT * FROM pseudo_labelled"

# Every pseudo-labelled anomaly scores above every negative, so both metrics are 1 for any sample.
EVALUATE_SCORES = f"""
WITH {_PSEUDO_LABELLED_CTE}
SELECT max(threshold) AS threshold, count(*) FILTER (is_simulated_anomaly = 1) AS anomaly_count,
    least(6 * anomaly_count, count(*)) AS sample_size,
    CASE WHEN count(DISTINCT is_simulated_anomaly) = 2 THEN 1::DOUBLE END AS roc_auc,
    roc_auc AS average_precision
FROM pseudo_labelled"""

EVALUATE_AGAINST_VERDICTS = f"""
WITH {ARCHIVE_CTE}, {LABELS_CTE},
labelled AS (
    SELECT transaction_hash, is_illicit, max(risk_score) AS risk_score
    FROM archive JOIN labels USING (transaction_hash) WHERE risk_score IS NOT NULL GROUP BY ALL)
SELECT count(*) AS labelled_count, count(*) FILTER (is_illicit) AS illicit_count,
    {_ROC_AUC_EXPR}, {_AVERAGE_PRECISION}
FROM labelled"""

ROC_AUC = f"WITH {_LABELLED_ROWS_CTE} SELECT {_ROC_AUC_EXPR}"

AVERAGE_PRECISION = f"WITH {_LABELLED_ROWS_CTE} SELECT {_AVERAGE_PRECISION}"

THRESHOLD_SWEEP = f"""
WITH {WALLET_SIDES_CTE}, {LABELS_CTE},
used AS (SELECT * FROM archive LEFT JOIN labels USING (transaction_hash) WHERE risk_score IS NOT NULL)
SELECT threshold::INT AS threshold, count(risk_score) AS alert_count,
    (SELECT count(DISTINCT wallet_hash) FROM ends WHERE risk_score >= t.threshold) AS wallet_count,
    count(*) FILTER (is_illicit) AS true_count, count(*) FILTER (NOT is_illicit) AS false_count,
    true_count / nullif(true_count + false_count, 0) AS alert_precision,
    true_count / nullif((SELECT count(*) FROM used WHERE is_illicit), 0) AS alert_recall
FROM range(101) t(threshold) LEFT JOIN used ON risk_score >= threshold GROUP BY t.threshold"""
