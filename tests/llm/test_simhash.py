"""Tests for SimHash fingerprints and their range join against brute force. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.frames import make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    reference_connected_components,
    read_column_by_id,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    unsigned = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    ).tolist()


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b a b",
        random_text(1, 66_000),
        random_text(1, 65_537),
    ]
    result = rows(find_near_duplicates(make_documents_df(spark, texts)))
    assert [fp % 2**64 for _, fp, _ in result] == list(
        map(reference_fingerprint, texts)
    )
    assert [component for _, _, component in result[:4]] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_size"),
    [(2, 2, 256), (2, 8, 6), (0, 4, 2), (3, 2, 60), (1, 16, 4)],
)
def test_range_join_preserves_connected_components_with_skewed_cells(
    spark, distance, segment_bits, cell_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(5):
        center, noisy_bits = rng.getrandbits(64), [
            63,
            62,
            1,
            0,
            *rng.sample(range(2, 62), 12),
        ]
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(8)))
            for _ in range(90)
        }
    fingerprints = [fp - 2**63 for fp in fingerprints]
    fingerprints_df = make_df(spark, "fingerprint long", *zip(fingerprints))
    actual = rows(link_fingerprints(fingerprints_df, distance, segment_bits, cell_size))
    expected = [
        (fingerprints[left], fingerprints[right])
        for left, right in brute_force_near_pairs(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark, as_if_large):
    first, second, third = (random_text(seed, 30) for seed in range(3))
    records = [
        (None, first),
        (5, first),
        (5, first),
        (9, first.upper()),
        (9, second),
        (None, third),
        (None, third),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, *records))
    components = rows(find_near_duplicates(docs_df), "doc_id", "component_id")
    assert components == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (9, 5),
        (9, 9),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "key") == [
        (None, third, "extra"),
        (5, first, "extra"),
        (9, second, "extra"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_column_by_id(small_dir, "documents", "text").items()
    }
    ids = list(fingerprints)
    components = reference_connected_components(
        ids,
        [
            (ids[left], ids[right])
            for left, right in brute_force_near_pairs(fingerprints.values(), 2)
        ],
    )
    expected = sorted(
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in ids
    )
    assert rows(queries.simhash_near_dedup(spark, small_dir)) == expected
