"""DuckDB SQL equivalents of the queries in `ingest`."""

from txrisk.queries.common_sql import (
    ARCHIVE_CTE,
    EXPORT_CTE,
    LEDGER_CTE,
    clean_cell_sql,
    finite_or_null_sql,
    normalize_text_sql,
    salted_hash_sql,
    trim_sql,
    typed_transactions_sql,
    to_utc_sql,
)
from txrisk.queries.ingest import NEXT_SALT
from txrisk.schema import (
    HEADER_ALIASES,
    INPUT_COLUMNS,
    LEDGER_COLUMNS,
    NUMBER_COLUMNS,
    BLOCK_TIMESTAMP,
)

_LEDGER_COLUMNS_SQL = ", ".join(LEDGER_COLUMNS)


def _upload_column_expr(name: str) -> str:
    positions = ", ".join(
        f"list_position(names, '{header}')" for header in (name, *HEADER_ALIASES[name])
    )
    return f"{clean_cell_sql(f'cells[coalesce({positions})]')} AS {name}"


def _is_invalid_expr(name: str) -> str:
    if name not in (BLOCK_TIMESTAMP, *NUMBER_COLUMNS):
        return "false"
    return f"(c.{name} IS NOT NULL AND e.{name} IS NULL)"


def _column_quality_query(name: str) -> str:
    return f"""
SELECT c.delivery_no, '{name}' AS column_name, count(*) FILTER (c.{name} IS NULL) AS missing_count,
    count(*) FILTER ({_is_invalid_expr(name)}) AS invalid_count, count(*) AS row_count,
    count(*) FILTER ({" OR ".join(map(_is_invalid_expr, INPUT_COLUMNS))}) AS rejected_count
FROM export_cells c JOIN export e USING (row_id) GROUP BY c.delivery_no"""


_CSV_FIELD_PATTERN = """,("(?:[^"]|"")*"|[^",][^,]*|)"""

UPLOADS = f"""lines AS (
    SELECT upload_id, line_no, regexp_full_match(',' || line_text, '({_CSV_FIELD_PATTERN})*') AS is_closed,
        [CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END
            FOR c IN regexp_extract_all(',' || line_text, '{_CSV_FIELD_PATTERN}', 1)] AS cells
    FROM upload_lines WHERE {trim_sql("line_text")} <> ''),
headers AS (
    SELECT upload_id, min(line_no) AS header_no, arg_min(cells, line_no) AS names
    FROM lines GROUP BY upload_id),
upload_cells AS (
    SELECT upload_id, line_no, {", ".join(map(_upload_column_expr, INPUT_COLUMNS))}
    FROM lines JOIN headers USING (upload_id)
    WHERE line_no > header_no AND is_closed AND len(cells) <= len(names)),
uploads AS ({typed_transactions_sql("upload_cells", "upload_id, line_no")})"""

INGEST_EXPORT = (
    f"WITH {EXPORT_CTE} SELECT row_id, {_LEDGER_COLUMNS_SQL}, memo FROM export"
)

VALIDATE_EXPORT = (
    f"WITH {EXPORT_CTE} {' UNION ALL '.join(map(_column_quality_query, INPUT_COLUMNS))}"
)

LOAD_UPLOAD_FILES = f"WITH {UPLOADS} SELECT * FROM uploads"

PSEUDONYMIZE_TRANSACTIONS = f"""
SELECT transaction_hash, {to_utc_sql("block_timestamp")} AS block_timestamp,
    {salted_hash_sql(normalize_text_sql("from_address"))} AS from_address_hashed,
    {salted_hash_sql(normalize_text_sql("to_address"))} AS to_address_hashed, {finite_or_null_sql("value")} AS value,
    {finite_or_null_sql("gas")} AS gas, {finite_or_null_sql("gas_price")} AS gas_price, block_number
FROM chain_transactions"""

ROTATE_SALT = f"""
WITH {ARCHIVE_CTE},
addresses AS (
    SELECT {normalize_text_sql("from_address")} AS address FROM chain_transactions
    UNION SELECT {normalize_text_sql("to_address")} FROM chain_transactions),
known AS (
    SELECT {salted_hash_sql("address")} AS old_hash, {salted_hash_sql("address", NEXT_SALT)} AS new_hash FROM addresses)
SELECT transaction_hash, s.new_hash AS from_address_hashed, r.new_hash AS to_address_hashed,
    risk_score,
    (a.from_address_hashed IS NOT NULL AND s.new_hash IS NULL)::INT
        + (a.to_address_hashed IS NOT NULL AND r.new_hash IS NULL)::INT AS unresolved_count
FROM archive a
LEFT JOIN known s ON s.old_hash = a.from_address_hashed
LEFT JOIN known r ON r.old_hash = a.to_address_hashed"""

MERGE_EXPORT_INTO_LEDGER = f"""
WITH {LEDGER_CTE}, {EXPORT_CTE},
candidates AS (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM export)
SELECT {_LEDGER_COLUMNS_SQL}, delivery_no AS last_delivery_no,
    CASE WHEN delivery_no IS NULL THEN 'untouched'
        WHEN transaction_hash IN (SELECT transaction_hash FROM ledger) THEN 'updated'
        ELSE 'inserted' END AS status
FROM candidates WHERE transaction_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY delivery_no DESC, row_id DESC) = 1"""

AUDIT_TRANSACTION_IDS = f"""
WITH {LEDGER_CTE}, {EXPORT_CTE}
SELECT transaction_hash, count(*) - count(row_id) AS ledger_count, count(row_id) AS export_count,
    count(DISTINCT ({_LEDGER_COLUMNS_SQL})) AS version_count
FROM (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM export)
WHERE transaction_hash IS NOT NULL GROUP BY transaction_hash HAVING count(*) > 1"""

CHRONOLOGICAL_LEDGER = f"""
WITH {LEDGER_CTE}
SELECT row_number() OVER (ORDER BY block_timestamp, transaction_hash) - 1 AS position,
    transaction_hash, block_timestamp
FROM ledger"""

CHRONOLOGICAL = f"""
WITH {LEDGER_CTE} SELECT * FROM ledger ORDER BY block_timestamp, transaction_hash LIMIT 10"""

TABLE_SHAPE = """
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE chain_transactions)) AS column_count
FROM chain_transactions"""

MAP_HEADERS = """
SELECT row_id, block_timestamp, tx_hash AS transaction_hash, from_address, to_address,
    value_wei AS value, gas, gas_price
FROM export_rows"""

COERCE_TIMESTAMPS = f"WITH {EXPORT_CTE} SELECT row_id, block_timestamp FROM export"

COERCE_NUMBERS = f"WITH {EXPORT_CTE} SELECT row_id, value, gas, gas_price FROM export"

NORMALIZE_ADDRESSES = f"""
SELECT transaction_hash, coalesce({normalize_text_sql("from_address")}, 'nan') AS from_address,
    coalesce({normalize_text_sql("to_address")}, 'nan') AS to_address
FROM chain_transactions"""

HASH_ADDRESSES = f"""
WITH {LEDGER_CTE} SELECT transaction_hash, from_address_hashed, to_address_hashed FROM ledger"""

_INVALID_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {_is_invalid_expr(name)} THEN '{name}' END"
    for name in (BLOCK_TIMESTAMP, *NUMBER_COLUMNS)
)

REPROCESS_QUARANTINE = rf"""
WITH {EXPORT_CTE},
retried AS (
    SELECT e.* REPLACE (coalesce(e.block_timestamp,
            CASE WHEN regexp_full_match(c.block_timestamp, '\d\d/\d\d/\d{{4}} \d\d:\d\d(:\d\d)?')
            THEN try_strptime(c.block_timestamp, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) END) AS block_timestamp),
        {_is_invalid_expr(BLOCK_TIMESTAMP)} AS was_rejected
    FROM export_cells c JOIN export e USING (row_id)),
judged AS (
    SELECT e.*, nullif(concat_ws(',', {_INVALID_COLUMN_EXPRS}), '') AS invalid_columns
    FROM export_cells c JOIN retried e USING (row_id))
SELECT row_id,
    CASE WHEN invalid_columns IS NOT NULL THEN 'quarantined' WHEN was_rejected THEN 'recovered'
        ELSE 'accepted' END AS status,
    invalid_columns,
    {", ".join(f"CASE WHEN invalid_columns IS NULL THEN {name} END AS {name}" for name in LEDGER_COLUMNS)}
FROM judged"""

REDACT_EMBEDDED_ADDRESSES = f"""
WITH addresses AS (
    SELECT unnest([{normalize_text_sql("from_address")}, {normalize_text_sql("to_address")}]) AS address FROM chain_transactions),
known AS (SELECT DISTINCT address FROM addresses WHERE regexp_full_match(address, '0x[0-9a-f]{{40}}')),
characters AS (
    SELECT transaction_hash, unnest(each) AS symbol, generate_subscripts(each, 1) AS place
    FROM (SELECT DISTINCT transaction_hash, string_split(call_data, '') AS each FROM chain_transactions)),
spelled AS (
    SELECT *, '0x' || lower(string_agg(symbol, '') OVER (
        PARTITION BY transaction_hash ORDER BY place ROWS BETWEEN CURRENT ROW AND 39 FOLLOWING)) AS ahead
    FROM characters),
covered AS (
    SELECT *, count(address) OVER (PARTITION BY transaction_hash ORDER BY place ROWS 39 PRECEDING) AS covers
    FROM spelled LEFT JOIN known ON address = ahead),
findings AS (
    SELECT transaction_hash, string_agg(if(covers > 0, '*', symbol), '' ORDER BY place) AS redacted,
        count(address) AS occurrences,
        array_to_string(list_sort(list_distinct(list({salted_hash_sql("address")}))), ',') AS wallets
    FROM covered GROUP BY transaction_hash)
SELECT transaction_hash, coalesce(redacted, call_data) AS redacted_call_data,
    coalesce(occurrences, 0)::INT AS occurrence_count, nullif(wallets, '') AS exposed_wallets
FROM chain_transactions LEFT JOIN findings USING (transaction_hash)"""
