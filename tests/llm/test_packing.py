"""Tests for the minimum bin slack heuristic and sequence packing. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.frames import make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_column_by_id,
    with_conflicting_columns,
)
from txrisk.errors import InvalidInputError
from txrisk.llm import queries
from txrisk.llm.bin_slack import best_subset_sum, plan_bins
from txrisk.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(texts, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, len(
                chunk := token_ids[start : start + capacity]
            ), chunk.tobytes()


def validate_and_get_sequence_sizes(packed_df, capacity):
    """Assert that sequences have no gaps or overlaps and fit within `capacity`, then return their sizes."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id] <= capacity - length
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_subset_sum_finds_largest_sum_within_capacity():
    rng = random.Random(1)
    for _ in range(200):
        items, capacity = rng.choices(range(1, 30), k=rng.randrange(9)), rng.randrange(
            60
        )
        sums = {
            sum(subset)
            for size in range(len(items) + 1)
            for subset in combinations(items, size)
        }
        selected = best_subset_sum(Counter(items), capacity)
        assert selected <= Counter(items) and sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_bin_plan_beats_first_fit_decreasing_and_stays_compact_for_large_counts():
    plan = list(plan_bins({5: 10**12, 4: 2 * 10**12, 3: 10**12, 2: 2 * 10**12}, 10))
    assert len(plan) <= 6 and sum(num_bins for _, num_bins in plan) <= 2.05 * 10**12
    patterns = [
        sorted(pattern.elements())
        for pattern, _ in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)
    ]
    assert patterns == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, random_text(1, 30_000)]
    tokenizer_path = queries.tokenizer_path(name)
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(spark, texts)),
        tokenizer_path,
        capacity=16,
    )
    assert rows(pieces_df) == list(
        reference_pieces(dict(enumerate(texts)), tokenizer_path, 16)
    )


def test_sequences_contain_every_piece_at_its_offset(spark):
    records = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(30)]
    docs = make_df(spark, DOCS_SCHEMA, *records, (None, None), (1, "x"), (1, "x"))
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, queries.tokenizer_path(queries.PACKING_TOKENIZER), 64),
        64,
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert [
        len(token_bytes) // 4 for token_bytes in sequences.values()
    ] == validate_and_get_sequence_sizes(packed_df, 64)
    assert packed_df.filter("piece = 0").count() == 33
    for sequence_id, offset, token_bytes in rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS index", "2 AS slot", "3 AS part", "4 AS `a.b`"),
        50,
    )
    sizes = validate_and_get_sequence_sizes(packed_df, 50)
    assert len(sizes) <= 1.01 * sum(sizes) / 50 and set(
        rows(packed_df, "index", "slot", "part")
    ) == {(1, 2, 3)}
    placement_columns = ("doc_id", "sequence_id", "offset")
    assert rows(pack_pieces(pieces_df.repartition(7), 50), *placement_columns) == rows(
        packed_df, *placement_columns
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(InvalidInputError):
        pack_pieces(make_df(spark, PIECES_SCHEMA, (1, 0, length)), 10)


def test_handles_empty_input(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).count() == 0


def test_query_sequence_count_is_within_one_of_lower_bound(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    packed_df = queries.sequence_packing(spark, small_dir)
    expected_pieces = reference_pieces(
        texts, queries.tokenizer_path(queries.PACKING_TOKENIZER), 2_048
    )
    assert rows(packed_df, *packed_df.columns[:5]) == [
        (*fields, zlib.crc32(token_bytes)) for *fields, token_bytes in expected_pieces
    ]
    sizes = validate_and_get_sequence_sizes(packed_df, 2_048)
    assert len(sizes) <= math.ceil(sum(sizes) / 2_048) + 1
