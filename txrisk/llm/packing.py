"""Pack tokenised documents into as few training sequences as possible.

`tokenize_and_chunk` splits documents into pieces, `pack_pieces` assigns each piece a sequence and offset,
and `assemble_sequences` concatenates the token ids. Bin packing is global: Spark builds a histogram of piece
lengths, `bin_slack` plans from it, and the n-th piece of each length fills the n-th slot of that length.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.errors import InvalidInputError
from txrisk.functions.text import escaped_column
from txrisk.llm.batches import map_texts
from txrisk.llm.bin_slack import plan_bins
from txrisk.llm.columns import text_or_empty, unique_column_name
from txrisk.llm.salting import with_group_index
from txrisk.llm.word_encoder import WordEncoder
from txrisk.sources.scratch import materialize, create_small_dataframe

SEQUENCE_CAPACITY = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BLOCK_BYTES = 4 << 20
_SLOTS_SCHEMA = "length long, first_index long, end_index long, uses long, first_sequence long, offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, a zero-based `piece` index, `start` within the document, `length`, and `ids` as
    little-endian uint32 bytes. Each row is treated as a document, even if its id is null or duplicated.
    A null or empty text yields one piece containing only `eos_id`.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * _TOKEN_ID_DTYPE.itemsize

    def tokenize_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(Tokenizer.from_str(tokenizer_json.value))
        for texts in blocks:
            encoded_docs = (ids + eos_bytes for ids in encoder.encode(texts))
            pieces = [
                [
                    ids[offset : offset + piece_bytes]
                    for offset in range(0, len(ids), piece_bytes)
                ]
                for ids in encoded_docs
            ]
            yield pa.array(pieces, pa.list_(pa.binary()))

    doc_pieces = map_texts(
        F.make_valid_utf8(text_or_empty()),
        tokenize_blocks,
        "array<binary>",
        _BLOCK_BYTES,
    )
    pieces = docs.select("doc_id", F.posexplode(doc_pieces).alias("piece", "ids"))
    start = F.col("piece").cast("long") * capacity
    length = (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign a zero-based `sequence_id` and an `offset` to each row with `doc_id`, `piece` and `length`.

    Every row gets its own slot, including duplicates and rows with a null id, and sequences have
    no gaps. Raises `InvalidInputError` if a length is null or not between 1 and `capacity`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InvalidInputError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    index_name = unique_column_name(pieces, "index")
    slot_name = unique_column_name(pieces, "slot")
    index, slot = F.col(index_name), F.col(slot_name)
    slots_df = create_small_dataframe(
        pieces.sparkSession, _plan_slots(histogram, capacity), _SLOTS_SCHEMA
    )
    join_condition = (
        (F.col("length") == slot.length)
        & (index >= slot.first_index)
        & (index < slot.end_index)
    )
    indexed_df = with_group_index(pieces, "length", ["doc_id", "piece"], index_name)
    assigned_df = indexed_df.join(
        F.broadcast(slots_df.select(F.struct("*").alias(slot_name))), join_condition
    )
    relative_index = index - slot.first_index
    return assigned_df.select(
        *map(escaped_column, pieces.columns),
        (slot.first_sequence + F.call_function("div", relative_index, slot.uses)).alias(
            "sequence_id"
        ),
        (slot.offset + relative_index % slot.uses * slot.length).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its pieces' `doc_ids` and `offsets` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def _plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[dict]:
    """Yield one row per packing pattern and piece length, with the range of piece indexes assigned to it."""
    next_index = dict.fromkeys(histogram, 0)
    next_sequence = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, pieces_per_bin in pattern.items():
            index_range = {
                "first_index": next_index[length],
                "end_index": next_index[length] + pieces_per_bin * num_bins,
            }
            yield {
                "length": length,
                "uses": pieces_per_bin,
                "first_sequence": next_sequence,
                "offset": offset,
                **index_range,
            }
            next_index[length] += pieces_per_bin * num_bins
            offset += pieces_per_bin * length
        next_sequence += num_bins
