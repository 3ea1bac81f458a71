"""DuckDB reference SQL for the `distributions` queries."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    HEURISTIC_SCORED_CTE,
    LEDGER_CTE,
    features,
    unpivot_features_sql,
)
from txrisk.schema import FEATURES, RISK_SCORE

_SCORES_CTE = f"""{ARCHIVE_CTE},
scores AS (SELECT *, hour(block_timestamp)::INT AS hour FROM archive WHERE risk_score IS NOT NULL)"""

_CORRELATION_COLUMNS = (*FEATURES, RISK_SCORE)


def _density_cte(group_key: str, grid_size: int, padding_bandwidths: int) -> str:
    return f"""{_SCORES_CTE},
curves AS (
    SELECT {group_key} AS curve, count(*) AS n, stddev_samp(risk_score) * pow(n, -2e-1) AS h,
        min(risk_score) - {padding_bandwidths} * h AS low, max(risk_score) + {padding_bandwidths} * h AS high
    FROM scores GROUP BY curve HAVING min(risk_score) < max(risk_score)),
grid AS (
    SELECT curve, n, h, i::INT AS point_no, low + i * (high - low) / {grid_size - 1} AS grid_score
    FROM curves, range({grid_size}) t(i)),
densities AS (
    SELECT curve, point_no, grid_score,
        sum(exp(-pow((grid_score - risk_score) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density,
        h AS bandwidth
    FROM grid JOIN scores ON curve = {group_key} GROUP BY curve, point_no, grid_score, n, h)"""


def _bin_index_sql(expr: str) -> str:
    min_expr = f"min({expr}) OVER ()"
    max_expr = f"max({expr}) OVER ()"
    return f"if({min_expr} = {max_expr}, 0, least(floor(30 * ({expr} - {min_expr}) / ({max_expr} - {min_expr})), 29))::INT"


RISK_HISTOGRAM = f"""
WITH {_SCORES_CTE},
bounds AS (
    SELECT if(min(risk_score) = max(risk_score), 5e-1, 0) AS margin,
        min(risk_score) - margin AS low, max(risk_score) + margin AS high
    FROM scores HAVING count(*) > 0)
SELECT i::INT AS bin_no, low + i * (high - low) / 30 AS bin_start,
    if(i = 29, high, low + (i + 1) * (high - low) / 30) AS bin_end,
    (SELECT count(*) FROM scores WHERE least(floor(30 * (risk_score - low) / (high - low)), 29) = i)
        AS tx_count
FROM bounds, range(30) t(i)"""

TOP_ALERT_DISTRIBUTION = f"""
WITH {_SCORES_CTE}
SELECT i::INT AS bin_no, (10 * i)::INT AS bin_start, (10 * i + 10)::INT AS bin_end,
    count(risk_score) AS alert_count
FROM range(10) t(i) LEFT JOIN (SELECT risk_score FROM scores ORDER BY risk_score DESC LIMIT 100)
    ON (i = 0 OR risk_score >= 10 * i) AND (i = 9 OR risk_score < 10 * i + 10)
GROUP BY i"""

RISK_DENSITY = f"WITH {_density_cte('0', 200, 3)} SELECT * EXCLUDE curve FROM densities"

RISK_DENSITY_BY_HOUR = f"""
WITH {_density_cte("hour", 100, 2)} SELECT curve AS hour, * EXCLUDE curve FROM densities"""

RISK_BOX_BY_HOUR = f"""
WITH {_SCORES_CTE},
boxes AS (
    SELECT hour, quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS median,
        quantile_cont(risk_score, 0.75) AS q3
    FROM scores GROUP BY hour)
SELECT hour, count(*) AS tx_count, q1, median, q3,
    least(q1, min(risk_score) FILTER (is_inside)) AS whisker_low,
    greatest(q3, max(risk_score) FILTER (is_inside)) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM (
    SELECT *, risk_score BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
        AS is_inside
    FROM scores JOIN boxes USING (hour))
GROUP BY hour, q1, median, q3"""

VALUE_VS_RISK = f"""
WITH {_SCORES_CTE}
SELECT value_bin, risk_bin, count(*) AS tx_count, avg(value_eth) AS avg_value_eth,
    avg(risk_score) AS avg_risk
FROM (
    SELECT *, {_bin_index_sql("value_eth")} AS value_bin, {_bin_index_sql("risk_score")} AS risk_bin
    FROM scores WHERE value_eth IS NOT NULL)
GROUP BY value_bin, risk_bin"""

RISK_OVER_TIME = f"""
WITH {_SCORES_CTE}
SELECT date_trunc('hour', block_timestamp) AS hour_start, count(*) AS tx_count,
    avg(risk_score) AS avg_risk, min(risk_score) AS min_risk, max(risk_score) AS max_risk,
    count(*) FILTER (risk_score >= 95) AS high_risk_count
FROM scores WHERE block_timestamp IS NOT NULL GROUP BY hour_start"""

FEATURE_CORRELATION = f"""
WITH {LEDGER_CTE}, {features()}, {HEURISTIC_SCORED_CTE},
cells AS (
    SELECT * FROM {unpivot_features_sql("heuristic_scored", "row_no", _CORRELATION_COLUMNS)} WHERE x IS NOT NULL),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_no) GROUP BY a.feature, b.feature)
SELECT feature_a, feature_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT * FROM unnest({list(_CORRELATION_COLUMNS)}) a(feature_a), unnest({list(_CORRELATION_COLUMNS)}) b(feature_b))
LEFT JOIN pairs USING (feature_a, feature_b)"""
