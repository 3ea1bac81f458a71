"""SentencePiece encoding with byte offsets into the original text, and decoding.

`piece_normalizer` normalises a text and records its alignment with the source. The model, with its own
normalisation disabled, tokenises the result, and the alignment maps piece boundaries back to source offsets.
Both operators work row by row and need no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txrisk.llm.batches import list_array, map_texts, struct_array
from txrisk.llm.columns import text_or_empty, unique_column_name
from txrisk.llm.memo import Memo
from txrisk.llm.piece_normalizer import (
    SPACE_MARK,
    Normalizer,
    is_bpe_model,
    disable_normalization,
)

_ROWS_PER_DECODED_BLOCK = 500
_MAX_CACHED_WORDS = 100_000
_WORDS_PER_CALL = 32
_CROSS_WORD_PATTERN = re.compile("[^▁]▁|\n")


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Add the token `ids` of each full text and the UTF-8 byte span of each token.

    The ids match the sentencepiece library's, with no BOS/EOS ids and no sampling. Piece `i` covers the
    byte range `[starts[i], ends[i])`. If one character produces several pieces, the last covers it and
    the others have empty spans. A null or empty text has no pieces. Duplicate rows are preserved.

    If `decode` is true, the same pass also adds `decoded` as `decode_pieces` would, avoiding a second
    round trip to the Python worker.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = OffsetEncoder(model.value)
        decoder = SentencePieceProcessor(model_proto=model.value)
        for texts in blocks:
            ids, bounds = zip(*encoder.encode(texts.cast(pa.binary()).to_pylist()))
            decoded = [
                _decode_ids(decoder, token_ids) if decode else None for token_ids in ids
            ]
            yield struct_array(
                ids=_to_list_array(ids),
                bounds=_to_list_array(bounds),
                decoded=pa.array(decoded, pa.string()),
            )

    temp_col = unique_column_name(docs, "pieces")
    schema = "ids array<int>, bounds array<int>, decoded string"
    encoded_df = docs.withColumn(
        temp_col, map_texts(F.make_valid_utf8(text_or_empty()), encode_blocks, schema)
    )
    pieces = F.col(temp_col)
    starts, ends = (
        F.slice(pieces.bounds, start, F.size(pieces.ids)) for start in (1, 2)
    )
    output_cols = {"ids": pieces.ids, "starts": starts, "ends": ends} | (
        {"decoded": pieces.decoded} if decode else {}
    )
    return encoded_df.withColumns(output_cols).drop(temp_col)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into `decoded`, which is null if the array is null or has a null or out-of-vocabulary id."""
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.value)

        def decode_row(row: pa.ListScalar) -> str | None:
            return (
                _decode_ids(decoder, row.values.to_numpy())
                if row.is_valid and not row.values.null_count
                else None
            )

        for id_lists in batches:
            for start in range(0, len(id_lists), _ROWS_PER_DECODED_BLOCK):
                yield pa.array(
                    map(decode_row, id_lists[start : start + _ROWS_PER_DECODED_BLOCK]),
                    pa.string(),
                )

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("ids").try_cast("array<int>"))
    )


class OffsetEncoder:
    """Encodes blocks of texts into token ids and source offsets using a serialised model.

    If no piece crosses a line break or word start, no merge does either, so words are encoded separately
    and cached. This requires a BPE model with byte fallback; other models encode each text in full.
    """

    def __init__(self, model: bytes):
        self._normalizer = Normalizer(model)
        self._processor = processor = SentencePieceProcessor(
            model_proto=disable_normalization(model)
        )
        vocab_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(vocab_ids)
        is_byte = processor.is_byte(vocab_ids)
        self._piece_bytes = np.where(
            is_byte, 1, [len(piece.encode()) for piece in pieces]
        ).astype(np.int32)
        self.goes_by_word = (
            any(is_byte)
            and not any(map(_CROSS_WORD_PATTERN.search, pieces))
            and is_bpe_model(model)
        )
        self._ids_of_words = Memo(self._encode_words, _MAX_CACHED_WORDS)

    def encode(
        self, sources: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and their start offsets, followed by the end offset of the last token."""
        normalized = list(map(self._normalizer.normalize, sources))
        texts = [text for text, _ in normalized]
        encoded = (
            self._encode_by_word(texts)
            if self.goes_by_word
            else map(self._processor.encode_as_numpy, texts)
        )
        for (text, source_offsets), ids in zip(normalized, encoded):
            piece_lengths = self._piece_bytes[ids]
            if self._processor.unk_id() in ids:
                piece_lengths = [
                    len(piece.encode())
                    for piece in self._processor.encode_as_pieces(text.decode())
                ]
            yield ids, source_offsets[
                np.cumulative_sum(piece_lengths, include_initial=True)
            ]

    def _encode_by_word(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words = _split_words(texts)
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, self._ids_of_words.get(words.values)
        )
        return (
            np.frombuffer(ids, np.int32)
            for ids in pc.binary_join(ids_per_text, b"").to_pylist()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Words are passed to the model in newline-delimited batches."""
        if not len(words):
            return pa.array([], pa.binary())
        batches = batched(
            words.cast(pa.binary()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids = np.concatenate(
            [
                self._processor.encode_as_numpy(b"\n".join(batch) + b"\n")
                for batch in batches
            ]
        )
        line_ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        separator_indexes = np.searchsorted(
            np.cumsum(self._piece_bytes[ids]), line_ends
        )
        token_ids = np.delete(ids, separator_indexes).astype(np.int32)
        return _slice_buffer(
            token_ids,
            token_ids.itemsize
            * np.append(0, separator_indexes - np.arange(len(words))),
            pa.binary(),
        )


def _split_words(texts: list[bytes]) -> pa.ListArray:
    """Split normalised texts before each run of space marks and on both sides of each line break."""
    byte_values = np.frombuffer(b"".join(texts), np.uint8)
    text_bounds = np.cumulative_sum(
        list(map(len, texts)), dtype=np.int64, include_initial=True
    )
    mark_offsets = np.flatnonzero(byte_values == SPACE_MARK[0])
    mark_offsets = mark_offsets[
        (byte_values[mark_offsets + 1] == SPACE_MARK[1])
        & (byte_values[mark_offsets + 2] == SPACE_MARK[2])
    ]
    newline_offsets = np.flatnonzero(byte_values == ord("\n"))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[mark_offsets] = True
    is_boundary[mark_offsets + len(SPACE_MARK)] = False
    is_boundary[np.concatenate([text_bounds, newline_offsets, newline_offsets + 1])] = (
        True
    )
    word_bounds = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_bounds, text_bounds),
        _slice_buffer(byte_values, word_bounds, pa.string()),
    )


def _slice_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return a zero-copy Arrow array of the byte ranges between consecutive `offsets`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(arrays), list(map(len, arrays)))


def _decode_ids(decoder: SentencePieceProcessor, ids: np.ndarray) -> str | None:
    if not len(ids):
        return ""
    return decoder.decode(ids) if 0 <= ids.min() and ids.max() < len(decoder) else None
