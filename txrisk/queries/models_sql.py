"""DuckDB SQL equivalents of the deterministic queries in `models`."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    LABELS_CTE,
    LEDGER_CTE,
    SCALER_CTE,
    STRICT_LEDGER_CTE,
    features,
    unpivot_features_sql,
)
from txrisk.queries.scoring_sql import SCORED_LEDGER
from txrisk.schema import FEATURES


def _scaled_feature_expr(name: str) -> str:
    mean, scale = (
        f"(SELECT {stat} FROM scaler WHERE feature = '{name}')"
        for stat in ("mean", "scale")
    )
    return f"(coalesce({name}, 0) - {mean}) / {scale} AS {name}"


TRAINING_FEATURES = f"""{STRICT_LEDGER_CTE}, {features()},
training AS (
    SELECT * REPLACE (
        if(from_address_hashed IS NULL, 0, from_address_hashed_tx_count)
            AS from_address_hashed_tx_count,
        if(to_address_hashed IS NULL, 0, to_address_hashed_tx_count) AS to_address_hashed_tx_count,
        if(from_address_hashed IS NULL, 0, value_z_score) AS value_z_score,
        if(from_address_hashed IS NULL, 0, time_since_last_sender_tx) AS time_since_last_sender_tx)
    FROM features)"""

FIT_FEATURE_SCALER = f"""
WITH {TRAINING_FEATURES}
SELECT feature, list_position({list(FEATURES)}, feature)::INT AS position, avg(x) AS mean,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (SELECT feature, coalesce(x, 0) AS x FROM {unpivot_features_sql("training", "row_no")})
GROUP BY feature"""

SCALE_FEATURES = f"""
WITH {LEDGER_CTE}, {features()}, {SCALER_CTE}
SELECT transaction_hash, {", ".join(map(_scaled_feature_expr, FEATURES))} FROM features"""

CALIBRATE_OFFSET = f"""
WITH {SCORED_LEDGER},
sorted AS (
    SELECT list(-anomaly_score ORDER BY anomaly_score DESC) AS scores,
        (SELECT contamination FROM model_params) * (count(*) - 1) + 1 AS place
    FROM model_scored)
SELECT coalesce(
    scores[floor(place)::INT]
        + (place - floor(place)) * (scores[ceil(place)::INT] - scores[floor(place)::INT]),
    score_offset) AS score_offset
FROM sorted, model_params"""

FEATURE_DRIFT = f"""
WITH {LEDGER_CTE}, {features()}, {SCALER_CTE}
SELECT date_trunc('week', block_timestamp)::DATE AS week_start, feature, count(*) AS tx_count,
    avg(u) AS mean_shift, stddev_pop(u) AS spread_ratio, count(*) FILTER (abs(u) > 3) AS extreme_count
FROM (
    SELECT *, (coalesce(x, 0) - mean) / scale AS u
    FROM {unpivot_features_sql("features", "block_timestamp")} JOIN scaler USING (feature))
WHERE block_timestamp IS NOT NULL GROUP BY week_start, feature"""

# Isotonic regression via the max-min formula: the fitted value at score s is the maximum over
# a <= s of the minimum over b >= s of the illicit rate in the score interval [a, b].
CALIBRATE_RISK_SCORES = f"""
WITH {ARCHIVE_CTE}, {LABELS_CTE},
per_score AS (
    SELECT risk_score, count(*) AS tx_count, count(is_illicit) AS labelled_count,
        count(*) FILTER (is_illicit) AS illicit_count
    FROM (SELECT transaction_hash, max(risk_score) AS risk_score FROM archive GROUP BY ALL)
    LEFT JOIN labels USING (transaction_hash) WHERE risk_score IS NOT NULL GROUP BY risk_score),
running AS (
    SELECT *, sum(labelled_count) OVER (ORDER BY risk_score) AS labelled,
        sum(illicit_count) OVER (ORDER BY risk_score) AS illicit
    FROM per_score WHERE labelled_count > 0),
fits AS (
    SELECT risk_score, max(share) AS fit
    FROM (
        SELECT b.risk_score,
            min((b.illicit - a.illicit + a.illicit_count) / (b.labelled - a.labelled + a.labelled_count))
                OVER (PARTITION BY a.risk_score ORDER BY b.risk_score DESC) AS share
        FROM running a JOIN running b ON a.risk_score <= b.risk_score)
    GROUP BY risk_score)
SELECT p.*, coalesce(f.fit, (SELECT arg_min(fit, risk_score) FROM fits)) AS illicit_probability
FROM per_score p ASOF LEFT JOIN fits f ON p.risk_score >= f.risk_score"""
