"""Tests for encoding, offsets and decoding against the sentencepiece library. All texts are synthetic."""

import hashlib
import random
from importlib.resources import files
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.frames import column, make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_column_by_id,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.memo import Memo
from txrisk.llm.sentence_pieces import OffsetEncoder, decode_pieces, encode_pieces

FRAGMENTS = [
    *"ab  \t\n\x00\x01Éﬁ①㈱ﷺ¨\u3000\u00a0\u200b▁😀𝒳",
    "e\u0301",
    "ｶﾞ",
    "\u1100\u1161\u11a8",
    "Ｔhe",
    "<ﬁx>",
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.SENTENCE_PIECE_MODEL)


def encode_proto_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, varint_bytes = len(payload), []
    while size > 0x7F:
        size, low_bits = divmod(size, 0x80)
        varint_bytes.append(low_bits | 0x80)
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def charsmap_field(name):
    return encode_proto_field(
        2, (files("sentencepiece") / "package_data" / f"{name}.bin").read_bytes()
    )


def assert_matches_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model)
    encoder = OffsetEncoder(model)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))).encode()
        for _ in range(1_500)
    ]
    for batch in [
        [],
        [b""],
        *batched(texts, 100),
        texts[:50],
        [b"a b ab a  b" + b" " * 40],
    ]:
        for text, (ids, offsets) in zip(batch, encoder.encode(batch), strict=True):
            expected = reference.encode_as_offset_mapping(text)
            assert (ids.tolist(), list(pairwise(offsets.tolist()))) == (
                expected["ids"],
                expected["offsets"],
            ), text


# Protobuf overrides for the model's settings. The raw bytes enable extra whitespace removal, disable
# the dummy prefix, turn it into a suffix, and mark a piece as user-defined.
MODEL_VARIANTS = {
    "as it is": b"",
    "nfkc": encode_proto_field(3, charsmap_field("nfkc")),
    "squeezed": encode_proto_field(3, charsmap_field("nmt_nfkc") + b"\x20\x01"),
    "folded without prefix": encode_proto_field(
        3, charsmap_field("nmt_nfkc_cf") + b"\x20\x01\x18\x00"
    ),
    "suffix": encode_proto_field(2, b"\xc0\x01\x01"),
    "protected symbol": encode_proto_field(3, charsmap_field("nfkc"))
    + encode_proto_field(1, encode_proto_field(1, "<ﬁx>".encode()) + b"\x18\x04"),
}


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_ids_and_byte_offsets_match_sentencepiece(path, variant):
    assert_matches_sentencepiece(Path(path).read_bytes() + MODEL_VARIANTS[variant])


# Cases: a piece spanning two words, a piece containing a newline, and the unigram model type.
@pytest.mark.parametrize(
    "change",
    [
        encode_proto_field(1, encode_proto_field(1, "▁a▁b".encode())),
        encode_proto_field(1, encode_proto_field(1, b"a\n")),
        encode_proto_field(2, b"\x18\x01"),
    ],
)
def test_falls_back_to_full_text_encoding_when_words_are_not_independent(path, change):
    model = Path(path).read_bytes()
    assert (
        OffsetEncoder(model).goes_by_word
        and not OffsetEncoder(model + change).goes_by_word
    )
    assert_matches_sentencepiece(model + change)


def test_memo_returns_all_values_when_cache_is_full():
    calls = []

    def to_bytes(strings):
        calls.append(strings.to_pylist())
        return strings.cast(pa.binary())

    memo = Memo(to_bytes, limit=2)
    assert [
        b"".join(memo.get(pa.array(list(word))).to_pylist())
        for word in ("abca", "dcbc")
    ] == [b"abca", b"dcbc"]
    assert calls == [["a", "b", "c"], ["d", "c"]]


def test_unknown_characters_keep_offsets_without_byte_fallback():
    letter_pieces = b"".join(
        encode_proto_field(1, encode_proto_field(1, letter.encode()))
        for letter in "▁ab"
    )
    assert_matches_sentencepiece(
        encode_proto_field(1, encode_proto_field(1, b"<unk>") + b"\x18\x02")
        + letter_pieces
    )


def test_offsets_and_decoding_for_edge_case_and_long_texts(spark, path):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000)]
    reference = SentencePieceProcessor(model_file=path)
    for row in decode_pieces(
        encode_pieces(make_documents_df(spark, texts), path), path
    ).collect():
        text_bytes = (row.text or "").encode()
        assert row.ids == reference.encode(row.text or "") and row.decoded == (
            reference.decode(row.ids) or ""
        )
        assert (
            b"".join(
                text_bytes[start:end]
                for start, end in zip(row.starts, row.ends, strict=True)
            )
            == text_bytes
        )


def test_single_pass_decode_matches_separate_decode(spark, path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert rows(encode_pieces(docs_df, path, decode=True)) == rows(
        decode_pieces(encode_pieces(docs_df, path), path)
    )


def test_invalid_token_ids_decode_to_null(spark, path):
    ids_df = make_df(
        spark,
        "ids array<long>",
        (None,),
        ([5, None],),
        ([-1],),
        ([32_000],),
        ([2**40],),
        ([],),
    )
    assert column(decode_pieces(ids_df, path), "decoded") == [None] * 5 + [""]


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark, path):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, *[(None, "a b")] * 2)
    )
    assert (
        rows(decode_pieces(encode_pieces(docs_df, path), path), "decoded", "fields")
        == [("a b", "extra")] * 2
    )
    assert rows(encode_pieces(docs_df.limit(0), path), "ids") == []


def test_query_matches_sentencepiece(spark, small_dir, path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference = SentencePieceProcessor(model_file=path)
    expected = []
    for doc_id, text in sorted(
        read_column_by_id(small_dir, "documents", "text").items()
    ):
        ids = reference.encode(text)
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert rows(queries.sentence_piece_round_trip(spark, small_dir)) == expected
