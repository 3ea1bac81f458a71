"""Shared DuckDB SQL fragments for the reference queries: cleaned tables, features and scores.

The SQL is written for clarity and is not optimized for scale.
"""

from txrisk.queries.dataset import SALT
from txrisk.schema import FEATURES


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    return f"nullif(lower({trim_sql(expr)}), '')"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def salted_hash_sql(address: str, salt: str = SALT) -> str:
    return f"sha256({address} || '{salt}')"


def pooled_hash_sql(address: str) -> str:
    return salted_hash_sql(f"coalesce({normalize_text_sql(address)}, 'nan')")


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def round_two_decimals_sql(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def sample_std(expr: str, over: str = "") -> str:
    return f"""CASE WHEN count({expr}) {over} < 2 THEN NULL
        WHEN min({expr}) {over} = max({expr}) {over} THEN 0
        ELSE stddev_samp({expr}) {over} END"""


def clean_cell_sql(expr: str) -> str:
    null_tokens = "'', 'na', 'n/a', 'null', 'none', 'nan'"
    return f"CASE WHEN lower({trim_sql(expr)}) NOT IN ({null_tokens}) THEN {trim_sql(expr)} END"


def parse_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = finite_or_null_sql(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {number} END"


def parse_timestamp_sql(expr: str) -> str:
    time_pattern = r"[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?"
    local_datetime = rf"regexp_extract({expr}, '^\d{{4}}-\d\d-\d\d(?:{time_pattern})?')"
    offset_parts = rf"regexp_extract({expr}, '{time_pattern}([+-])(\d\d):?(\d\d)$', ['sign', 'hours', 'minutes'])"
    offset_minutes = f"""coalesce(try_cast({offset_parts}.sign || '1' AS INT)
        * (60 * try_cast({offset_parts}.hours AS INT) + try_cast({offset_parts}.minutes AS INT)), 0)"""
    pattern = rf"\d{{4}}-\d\d-\d\d({time_pattern}(Z| UTC|[+-]\d\d:?\d\d)?)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_cast({local_datetime} AS TIMESTAMP) - to_minutes({offset_minutes}) END"""


def typed_transactions_sql(source: str, passthrough_columns: str) -> str:
    """Return SQL that parses the seven string input columns of `source` and hashes the addresses."""
    return f"""
    SELECT {passthrough_columns}, transaction_hash, {parse_timestamp_sql("block_timestamp")} AS block_timestamp,
        {pooled_hash_sql("from_address")} AS from_address_hashed,
        {pooled_hash_sql("to_address")} AS to_address_hashed, {parse_number_sql("value")} AS value,
        {parse_number_sql("gas")} AS gas, {parse_number_sql("gas_price")} AS gas_price
    FROM {source}"""


def _ledger_cte(name: str, sender_expr: str, receiver_expr: str) -> str:
    return f"""{name} AS (
    SELECT transaction_hash, {to_utc_sql("block_timestamp")} AS block_timestamp,
        {sender_expr} AS from_address_hashed, {receiver_expr} AS to_address_hashed,
        {finite_or_null_sql("value")} AS value, {finite_or_null_sql("gas")} AS gas, {finite_or_null_sql("gas_price")} AS gas_price
    FROM chain_transactions)"""


def features(source: str = "ledger", batch: str = "0", tiebreak: str = "0") -> str:
    """Return the `features` CTE over `source`, computed independently for each value of `batch`."""
    sender_window = f"OVER (PARTITION BY {batch}, from_address_hashed)"
    return f"""features AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, {batch} AS batch,
        coalesce((value_eth - sender_mean) / nullif(sender_std, 0), 0) AS value_z_score
    FROM (
        SELECT *, gas * gas_price AS tx_fee, hour(block_timestamp)::INT AS hour,
            count(block_timestamp) {sender_window} AS from_address_hashed_tx_count,
            count(block_timestamp) OVER (PARTITION BY {batch}, to_address_hashed)
                AS to_address_hashed_tx_count,
            avg(value_eth) {sender_window} AS sender_mean,
            {sample_std("value_eth", sender_window)} AS sender_std,
            coalesce((epoch_us(block_timestamp) - lag(epoch_us(block_timestamp)) OVER (
                PARTITION BY {batch}, from_address_hashed
                ORDER BY block_timestamp, transaction_hash, {tiebreak})) / 1e6, 0)
                AS time_since_last_sender_tx
        FROM (SELECT *, value / 1e18 AS value_eth FROM {source})))"""


def unpivot_features_sql(
    source: str, id_columns: str, feature_names: tuple[str, ...] = FEATURES
) -> str:
    """Return SQL that unpivots `source` to one row per input row and feature, with the value in `x`."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS feature, {name}::DOUBLE AS x FROM {source}"
        for name in feature_names
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def _expected_depth_sql(size: str) -> str:
    return f"""CASE WHEN {size} <= 2 THEN {size} - 1
        ELSE 2 * (ln({size} - 1) + 0.5772156649::DOUBLE) - 2 * ({size} - 1) / {size} END"""


def forest_scores_cte(name: str, source: str) -> str:
    """Return CTEs that traverse each isolation tree to produce `name` with `row_no` and `anomaly_score`."""
    return f"""{name}_inputs AS MATERIALIZED (
    SELECT row_no, feature, (coalesce(x, 0) - mean) / scale AS x
    FROM {source} JOIN scaler USING (feature)),
{name}_walk AS (
    SELECT row_no, tree_id, 1 AS node_no, 0 AS depth
    FROM (SELECT DISTINCT row_no FROM {name}_inputs), model_trees
    UNION ALL
    SELECT row_no, tree_id, 2 * node_no + (x > threshold)::INT, depth + 1
    FROM {name}_walk JOIN nodes USING (tree_id, node_no) JOIN {name}_inputs USING (row_no, feature)),
{name} AS MATERIALIZED (
    SELECT row_no, pow(2, -avg((depth + {_expected_depth_sql("node_size")})::DECIMAL(28, 15))
        / (SELECT {_expected_depth_sql("sample_size")} FROM model_params)) AS anomaly_score
    FROM {name}_walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY row_no)"""


def _min_max_scale_sql(expr: str) -> str:
    min_expr, max_expr = (
        f"{agg_func}({expr}) OVER (PARTITION BY batch)" for agg_func in ("min", "max")
    )
    return f"(({expr} - {min_expr}) / ({max_expr} - {min_expr} + 1e-9))"


LEDGER_CTE = _ledger_cte(
    "ledger", pooled_hash_sql("from_address"), pooled_hash_sql("to_address")
)

# Ledger variant in which missing addresses get a null hash instead of being pooled into one wallet.
STRICT_LEDGER_CTE = _ledger_cte(
    "ledger",
    salted_hash_sql(normalize_text_sql("from_address")),
    salted_hash_sql(normalize_text_sql("to_address")),
)

DISTINCT_SENT_CTE = """sent AS (
    SELECT DISTINCT transaction_hash, from_address_hashed, block_timestamp, value / 1e18 AS value_eth
    FROM ledger)"""

EXPORT_CTE = f"""export_cells AS (
    SELECT row_id, delivery_no, memo, {clean_cell_sql("tx_hash")} AS transaction_hash,
        {clean_cell_sql("block_timestamp")} AS block_timestamp, {clean_cell_sql("from_address")} AS from_address,
        {clean_cell_sql("to_address")} AS to_address, {clean_cell_sql("value_wei")} AS value, {clean_cell_sql("gas")} AS gas,
        {clean_cell_sql("gas_price")} AS gas_price
    FROM export_rows),
export AS ({typed_transactions_sql("export_cells", "row_id, delivery_no, memo")})"""

ARCHIVE_CTE = f"""archive AS (
    SELECT transaction_hash, {to_utc_sql("block_timestamp")} AS block_timestamp,
        {normalize_text_sql("from_address_hashed")} AS from_address_hashed,
        {normalize_text_sql("to_address_hashed")} AS to_address_hashed,
        {finite_or_null_sql("value_eth")} AS value_eth, {finite_or_null_sql("risk_score")} AS risk_score
    FROM scored_archive)"""

# The archive unpivoted to one row per non-null sender or receiver of each transaction.
WALLET_SIDES_CTE = f"""{ARCHIVE_CTE},
ends AS (
    SELECT *, from_address_hashed AS wallet_hash, to_address_hashed AS other, 'sent' AS side
    FROM archive WHERE from_address_hashed IS NOT NULL
    UNION ALL
    SELECT *, to_address_hashed, from_address_hashed, 'received'
    FROM archive WHERE to_address_hashed IS NOT NULL)"""

SAVED_WATCHLIST_CTE = f"""listed AS (
    SELECT wallet_hash, coalesce(max(risky_tx_count), 0) AS risky_tx_count
    FROM (SELECT {normalize_text_sql("wallet_hash")} AS wallet_hash, risky_tx_count FROM saved_watchlist)
    WHERE wallet_hash IS NOT NULL GROUP BY wallet_hash)"""

LABELS_CTE = """labels AS (
    SELECT transaction_hash, arg_max(is_illicit, verdict_id) AS is_illicit
    FROM analyst_verdicts WHERE is_illicit IS NOT NULL GROUP BY transaction_hash)"""

RISK_LEVEL_EXPR = """CASE WHEN min(risky_tx_count) OVER () = max(risky_tx_count) OVER () THEN 'Medium'
    WHEN 3 * (risky_tx_count - min(risky_tx_count) OVER ())
        <= max(risky_tx_count) OVER () - min(risky_tx_count) OVER () THEN 'Low'
    WHEN 3 * (risky_tx_count - min(risky_tx_count) OVER ())
        <= 2 * (max(risky_tx_count) OVER () - min(risky_tx_count) OVER ()) THEN 'Medium'
    ELSE 'High' END"""

WATCHLIST_CTE = f"""{WALLET_SIDES_CTE},
risky_counts AS (
    SELECT wallet_hash, count(*) FILTER (side = 'sent') AS risky_sent_count,
        count(*) FILTER (side = 'received') AS risky_received_count, count(*) AS risky_tx_count
    FROM ends WHERE risk_score >= 95 GROUP BY wallet_hash),
watchlist AS (
    SELECT wallet_hash, risky_tx_count, {RISK_LEVEL_EXPR} AS risk_level
    FROM (SELECT * FROM risky_counts ORDER BY risky_tx_count DESC, wallet_hash LIMIT 50))"""

SCALER_CTE = "scaler AS (SELECT unnest(scaler, recursive := true) FROM model_params)"

# Both scoring CTEs depend on the `features` CTE; MODEL_SCORED_CTE also requires WITH RECURSIVE.
HEURISTIC_SCORED_CTE = f"""heuristic_scored AS (
    SELECT *, {round_two_decimals_sql("100 * " + _min_max_scale_sql("blend"))} AS risk_score
    FROM (
        SELECT *, 6e-1 * abs(value_z_score) + 4e-1 * {_min_max_scale_sql("coalesce(tx_fee, 0)")} AS blend
        FROM features))"""

MODEL_SCORED_CTE = f"""{SCALER_CTE},
nodes AS MATERIALIZED (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
{forest_scores_cte("forest", unpivot_features_sql("features", "row_no"))},
model_scored AS MATERIALIZED (
    SELECT *, {round_two_decimals_sql("100 * (1 - (raw_score - low) / coalesce(nullif(high - low, 0), 1))")}
        AS risk_score
    FROM (
        SELECT *, min(raw_score) OVER (PARTITION BY batch) AS low,
            max(raw_score) OVER (PARTITION BY batch) AS high
        FROM (
            SELECT *, -anomaly_score - (SELECT score_offset FROM model_params) AS raw_score
            FROM features JOIN forest USING (row_no))))"""
