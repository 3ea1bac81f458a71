"""Small test corpora and related helpers. All texts are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.frames import make_df

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"

# Column names that the operators use themselves, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    copy count doc fields first index key numbers original owner part row slot template wanted fingerprint
    ids secrets severity is_toxic removed_lines host length piece offset id vector draw a.b Grade
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  padded\ttext \n",
    "İstanbul ÉCOLE Straße ΟΔΟΣ e\u0301 J\u030c \u0301x",
    "no\u00a0break\u2003em\u0085next\x1cfield",
    "nul\x00byte \ufeffmark \ufffd",
    "emoji 😀 and 𝒳 and 漢字かな",
    "▁marks▁ ▁",
    "it's <|endoftext|> <s> <unk> 12,345.6",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, *enumerate(texts))


def make_vectors_df(spark, matrix):
    return make_df(
        spark, VECTORS_SCHEMA, *enumerate(np.asarray(matrix, float).tolist())
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_column_by_id(data_dir, table_name, column_name):
    """Read one column of an input table into a dict keyed by the ID in the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def random_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
