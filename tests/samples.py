"""Small sample tables for tests. All addresses, hashes, salts and malformed values are synthetic."""

import csv
import hashlib
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txrisk.queries.dataset import SALT
from txrisk.schema import FEATURES

_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_NODE_TYPE = pa.struct(
    {
        "node_no": pa.int32(),
        "feature": _TEXT,
        "threshold": _NUMBER,
        "node_size": pa.int32(),
    }
)
_EXPORT_COLUMNS = "tx_hash block_timestamp from_address to_address amount value_wei gas gas_price memo"

SCHEMAS = {
    "chain_transactions": {
        "transaction_hash": _TEXT,
        "block_timestamp": _TIME,
        "from_address": _TEXT,
        "to_address": _TEXT,
        "value": _NUMBER,
        "gas": _NUMBER,
        "gas_price": _NUMBER,
        "block_number": pa.int64(),
        "call_data": _TEXT,
        "indexed_at": _TIME,
    },
    "export_rows": {
        "row_id": pa.int64(),
        "delivery_no": pa.int32(),
        **dict.fromkeys(_EXPORT_COLUMNS.split(), _TEXT),
    },
    "upload_lines": {
        "upload_id": pa.int64(),
        "line_no": pa.int32(),
        "line_text": _TEXT,
    },
    "scored_archive": {
        "transaction_hash": _TEXT,
        "block_timestamp": _TIME,
        "from_address_hashed": _TEXT,
        "to_address_hashed": _TEXT,
        "value_eth": _NUMBER,
        "risk_score": _NUMBER,
    },
    "analyst_verdicts": {
        "verdict_id": pa.int64(),
        "transaction_hash": _TEXT,
        "is_illicit": pa.bool_(),
        "decided_at": _TIME,
    },
    "saved_watchlist": {"wallet_hash": _TEXT, "risky_tx_count": pa.int64()},
    "wallet_searches": {"search_id": pa.int64(), "hash_prefix": _TEXT, "side": _TEXT},
    "model_trees": {"tree_id": pa.int64(), "nodes": pa.list_(_NODE_TYPE)},
    "model_params": {
        "model_name": _TEXT,
        "sample_size": pa.int32(),
        "contamination": _NUMBER,
        "score_offset": _NUMBER,
        "scaler": pa.list_(
            pa.struct({"feature": _TEXT, "mean": _NUMBER, "scale": _NUMBER})
        ),
    },
}

START_TIME = datetime(2025, 1, 30, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def at(seconds):
    """Return the timestamp `seconds` after `START_TIME`, or None if `seconds` is None."""
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def hash_address(address, salt=SALT):
    return hashlib.sha256((address + salt).encode()).hexdigest()


def transaction_row(
    tx_hash, seconds, sender, receiver="0xb0b", eth=1.0, gas=21_000.0, gas_price=1e9
):
    """Build a row for the `chain_transactions` table."""
    wei = None if eth is None else eth * 1e18
    return (
        tx_hash,
        at(seconds),
        sender,
        receiver,
        wei,
        gas,
        gas_price,
        7,
        "0x",
        at((seconds or 0) + 5),
    )


def export_row(
    row_id, delivery_no, tx_hash, seconds, sender, receiver="0xb0b", wei="1e18"
):
    """Build a row for the `export_rows` table."""
    timestamp = None if seconds is None else at(seconds).isoformat()
    return (
        row_id,
        delivery_no,
        tx_hash,
        timestamp,
        sender,
        receiver,
        "9",
        wei,
        "21000",
        "1e9",
        "memo",
    )


def scored_row(tx_hash, seconds, sender, receiver, score, eth=1.0):
    """Build a row for the `scored_archive` table."""
    return (tx_hash, at(seconds), sender, receiver, eth, score)


def write_table(path, table_name, rows):
    """Write tuples to a Parquet file using the named table's schema and return the path."""
    schema = pa.schema(SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_dataset(directory, tables):
    """Write all nine tables. Omitted tables are empty, except the model tables, which default to a small model."""
    for name in SCHEMAS:
        write_table(
            directory / f"{name}.parquet",
            name,
            {**make_model_tables(), **tables}.get(name, []),
        )
    return str(directory)


def read_csv_rows(directory):
    """Read all CSV files in a directory and return the header and the rows as dicts."""
    header, rows = None, []
    for path in sorted(Path(directory).glob("*.csv")):
        with open(path, newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            header, rows = reader.fieldnames, rows + list(reader)
    return header, rows


def make_model_tables():
    """Build the model tables for a small forest with one two-level tree per feature."""
    scales = (3.0, 4e13, 7.0, 20.0, 20.0, 1.0, 3e4, 2e9, 5e4)
    trees = [
        (
            tree_id,
            [
                (1, feature, 0.013 * tree_id + 0.1, 16),
                (2, FEATURES[tree_id - 3], -0.21, 13 - tree_id),
                (3, None, None, 3 + tree_id),
                (4, None, None, 1 + tree_id % 2),
                (5, None, None, 12 - tree_id - tree_id % 2),
            ],
        )
        for tree_id, feature in enumerate(FEATURES)
    ]
    scaler = [(feature, 0.6 * scale, scale) for feature, scale in zip(FEATURES, scales)]
    return {"model_trees": trees, "model_params": [("tiny", 16, 0.1, -0.47, scaler)]}


def make_edge_case_tables(seed=7):
    """Build tables covering edge cases: a skewed wallet key, heavy duplication, ties and malformed values."""
    rng = random.Random(seed)
    ledger = _make_edge_case_ledger(rng)
    archive = _make_edge_case_archive(rng)
    tx_hashes = [row[0] for row in ledger + archive] + ["unknown"]
    decision_times = [
        None,
        at(-1),
        at(0),
        at(3_600),
        at(7 * SECONDS_PER_DAY),
        at(7 * SECONDS_PER_DAY + 1),
    ]
    return {
        "chain_transactions": ledger,
        "export_rows": _make_edge_case_export(rng),
        "upload_lines": _make_edge_case_uploads(),
        "scored_archive": archive,
        "analyst_verdicts": [
            (
                verdict_id,
                rng.choice(tx_hashes),
                rng.choice([True, False, None]),
                rng.choice(decision_times),
            )
            for verdict_id in range(-5, 250)
        ],
        "saved_watchlist": [
            (hash_address("0xhot").upper(), 3),
            (f"\t{hash_address('0xhot')}", 9),
            (hash_address("0xa1"), None),
            (hash_address("0xsink"), 2),
            (hash_address("nan"), 1),
            ("../odd: name%2f=é", 4),
            ("nowhere", -1),
            (" ", 5),
            (None, 5),
        ],
        "wallet_searches": [
            (1, hash_address("0xhot")[:1].upper(), " SENT "),
            (2, hash_address("0xhot"), "received"),
            (3, hash_address("0xhot") + "0", None),
            (4, f" {hash_address('0xsink')[:5]}", "sent"),
            (5, hash_address("0xsink")[:5], "sideways"),
            (6, "../", "both"),
            (7, "%", None),
            (8, ".*", None),
            (9, " ", "both"),
            (10, None, "both"),
        ],
    }


_TIME_OFFSETS_SECONDS = [
    None,
    0,
    0,
    0,
    12,
    600,
    1_200,
    1_800.25,
    3_600,
    SECONDS_PER_DAY - 1,
    SECONDS_PER_DAY,
    2 * SECONDS_PER_DAY,
    9 * SECONDS_PER_DAY,
    31 * SECONDS_PER_DAY,
]
_ADDRESSES = ["0xhot"] * 6 + [f"0xa{i}" for i in range(8)]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    0.0,
    0.0,
    -1.0,
    3.6e-10,
    0.1,
    0.2,
    0.5,
    1.0,
    1.0,
    2.0,
]


def _add_text_noise(rng, text):
    return rng.choice([text] * 8 + [text.upper(), f"\xa0{text}\t", " ", None])


def _make_edge_case_ledger(rng):
    rows = [
        transaction_row(
            f"t{i:03d}",
            rng.choice(_TIME_OFFSETS_SECONDS),
            _add_text_noise(rng, rng.choice(_ADDRESSES)),
            _add_text_noise(rng, rng.choice([*_ADDRESSES, "0xsink"])),
            rng.choice(_AMOUNTS),
            rng.choice([21_000.0, 21_000.0, 90_000.0, None, math.nan]),
            rng.choice([1e9, 2e9, 7e9, -math.inf]),
        )
        for i in range(130)
    ]
    outliers = [
        transaction_row(f"big{eth}", 60, "0xhot", eth=eth)
        for eth in (30.0, 400.0, 1e30)
    ]
    constant_amount_rows = [
        transaction_row(f"same{i}", 700 * i, "0xsame", eth=0.1) for i in range(15)
    ]
    pre_epoch_row = transaction_row("early", -56 * 365 * SECONDS_PER_DAY + 0.5, "0xa1")
    duplicates = [transaction_row("copied", 12, "0xa2", "0xa2", eth=0.3)] * 70
    return (
        rows + outliers + constant_amount_rows + [pre_epoch_row] + rows[:5] + duplicates
    )


def _make_edge_case_archive(rng):
    wallets = [*map(hash_address, _ADDRESSES), "../odd: name%2f=é"]
    scores = [
        None,
        math.nan,
        math.inf,
        -3.0,
        0.0,
        10.0,
        10.0,
        1 / 3,
        50.0,
        94.99,
        95.0,
        99.5,
    ]
    rows = [
        scored_row(
            f"s{rng.randrange(140):03d}",
            rng.choice(_TIME_OFFSETS_SECONDS),
            _add_text_noise(rng, rng.choice(wallets)),
            _add_text_noise(rng, rng.choice([*wallets, hash_address("0xsink")])),
            rng.choice([*scores, *(rng.uniform(0, 101) for _ in range(4))]),
            rng.choice(_AMOUNTS),
        )
        for _ in range(170)
    ]
    isolated_wallet_rows = [
        scored_row("lone", 5, None, "lone", 97.0),
        scored_row("self", 5, "self", "self", 140.0),
    ]
    duplicates = [
        scored_row("copied", 12, hash_address("0xhot"), hash_address("0xa3"), 20.0)
    ] * 70
    return rows + isolated_wallet_rows + rows[:8] + duplicates


def _make_edge_case_export(rng):
    tx_hashes = [f"t{i:03d}" for i in range(10)] + [f"e{i}" for i in range(40)]
    raw_timestamps = [
        "2025-01-30",
        "2025-01-30 00:00:12",
        " 2025-01-30T00:10:00.123456789Z\t",
        "2025-01-30 05:30:06+0530",
        "2025-01-29T23:00:00-03:30",
        "2025-04-01 08:00:00 UTC",
        "2025-02-30 00:00:00",
        "2025-01-30 24:00:00",
        "2025-01-30 10:00",
        "1738195200",
        "pending",
        "NULL",
        None,
    ]
    raw_amounts = [
        "1e18",
        " 2.5E+17 ",
        "0E-9",
        "-0",
        "+.5e18",
        "3.",
        "1d",
        "0x1f",
        "inf",
        "1e999",
        "n/a",
        None,
    ]
    return [
        (
            row_id,
            rng.choice([-1, 3]),
            rng.choice([*tx_hashes, " t001 ", "T001", "NA", None]),
            rng.choice(raw_timestamps),
            _add_text_noise(rng, rng.choice([*_ADDRESSES, "None", "0xnew"])),
            _add_text_noise(rng, rng.choice(_ADDRESSES)),
            "9",
            rng.choice(raw_amounts),
            rng.choice(["21000", "50000", "", "2f"]),
            rng.choice(["1e9", "3000000000"]),
            rng.choice(
                [' says "hi", twice\nover two lines ', "NA", "back\\slash", None]
            ),
        )
        for row_id in rng.sample(range(1_000), 90)
    ]


def _make_edge_case_uploads():
    data_lines = [
        f"u{n % 90},2025-01-30 00:{n % 7:02d}:00,0xa{n % 2},0xb,{n}e17,21000,1e9"
        for n in range(120)
    ]
    uploads = {
        1: ["hash,time,from,to,amount,gas,gas_price", *data_lines],
        2: [
            " ",
            '"amount",value_wei,time,timestamp,hash,hash,From,to,memo',
            '9,2e18,junk,2025-01-30,u1,other,0xa,0xb,"a, ""quoted"" memo"',
            '9,,2025-01-31,,"u""2",x,0xa,"0xB",back\\slash',
            "9,1e18",
            "",
            "9,1e18,,,u3,x,0xa,0xb,memo,one too many",
            '9,1e18,,,u4,x,0xa,0xb,"never closed',
            '9,5e18,,,,x,0xa,0xb,a 5" disk',
            '"amount",value_wei,time,timestamp,hash,hash,From,to,memo',
        ],
        3: ["gas,value"],
        4: ["nothing,known", "1,2", "1,2"],
    }
    return [
        (upload_id, 2 * position + 3, line)
        for upload_id, lines in uploads.items()
        for position, line in enumerate(lines)
    ]
