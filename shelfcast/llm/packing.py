"""Pack tokenised documents into training sequences with minimal padding."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfcast.columns import column
from shelfcast.llm.packing_plan import (
    Plan,
    Slot,
    piece_lengths,
    plan_with_fewest_cuts,
    iter_slots,
)
from shelfcast.llm.texts import slice_by_bytes, sanitize_text
from shelfcast.llm.tokens import Encoder
from shelfcast.session import get_shuffle_partitions, create_small_dataframe
from shelfcast.storage import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches benefit more from repeated words, but encoding uses 15x the input size in memory.
_ENCODED_BYTES = 2 << 20
_RANK_BLOCKS_PER_TASK = 8
_SEQUENCES_PER_BATCH = 512


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


@dataclass(frozen=True)
class Packing:
    """Configuration for sequence packing.

    ``tokenizer`` is the path of a ``tokenizers`` file, needed only on the driver. ``end_id`` is
    appended to every document. Documents are split only at ``max_length``, unless the fraction of
    extra sequences over the theoretical minimum would exceed ``max_waste``. ``id_bytes`` is the
    width of a stored token id, 2 or 4, and defaults to the smallest that fits the vocabulary.
    """

    tokenizer: str = field(default_factory=default_tokenizer)
    max_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    max_waste: float = 0.02
    id_bytes: int | None = None


def pack_pieces(
    docs: DataFrame,
    config: Packing,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    reduce_ids: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tokenise full documents, split them into pieces and assign each a sequence and offset.

    Each row has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (unsigned little-endian integers), ``sequence_id`` and ``offset``. Sequences are
    numbered from 0 and have no gaps. ``reduce_ids`` optionally transforms the token ids, e.g. into
    a checksum, before they are materialized and shuffled.

    Null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id, and other columns are ignored. Pieces of equal length are interchangeable,
    and their assignment is deterministic for a given number of shuffle partitions.
    """
    texts_df = docs.select(
        column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )

    def materialize_pieces(extra_cuts: int) -> DataFrame:
        pieces = _tokenize_documents(texts_df, config, extra_cuts)
        if reduce_ids:
            pieces = pieces.withColumn("ids", reduce_ids(col("ids")))
        return materialize(pieces)

    pieces = materialize_pieces(extra_cuts=0)
    histogram = dict(pieces.groupBy("length").count().collect())
    plan, extra_cuts = plan_with_fewest_cuts(
        histogram, config.max_length, config.max_waste
    )
    return _assign_pieces_to_sequences(
        materialize_pieces(extra_cuts) if extra_cuts else pieces, plan
    )


def _tokenize_documents(docs: DataFrame, config: Packing, extra_cuts: int) -> DataFrame:
    tokenizer_json = Path(config.tokenizer).read_text(encoding="utf-8")
    max_token_id = max(
        config.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = np.dtype(f"<u{config.id_bytes or (2 if max_token_id < 1 << 16 else 4)}")
    if max_token_id > np.iinfo(id_type).max:
        raise ValueError(
            f"the id {max_token_id} does not fit in {config.id_bytes} bytes"
        )
    encoder = Encoder(tokenizer_json)
    end_id = config.end_id
    max_length = config.max_length
    piece_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    schema = StructType([docs.schema["doc_id"], *piece_fields])
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_pieces(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            ids = np.append(ids, end_id).astype(id_type)
            start = 0
            for length in piece_lengths(len(ids), max_length, extra_cuts):
                yield doc_id, start, length, len(ids), ids[
                    start : start + length
                ].tobytes()
                start += length

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _ENCODED_BYTES):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(iter_pieces(batch[rows])), row_type)
                )
        # Python workers are reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(tokenize, schema)


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces from 0 within each length, hashing frequent lengths into blocks to avoid skew."""
    spark = pieces.sparkSession
    block_rows = sum(histogram.values()) / (
        _RANK_BLOCKS_PER_TASK * get_shuffle_partitions(spark)
    )
    block_counts = (
        (length, math.ceil(count / block_rows)) for length, count in histogram.items()
    )
    block_counts_df = create_small_dataframe(
        spark, block_counts, "length bigint, blocks int"
    )
    joined = pieces.join(broadcast(block_counts_df), "length")
    bucketed = joined.withColumn("block", pmod(xxhash64("doc_id", "start"), "blocks"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    sizes = bucketed.groupBy("length", "block").count()
    offsets = sizes.select(
        "length", "block", (running_total - col("count")).alias("earlier")
    )
    window = Window.partitionBy("length", "block").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    rank = col("earlier") + row_number().over(window) - 1
    return bucketed.join(offsets, ["length", "block"]).select(
        *pieces.columns, rank.alias("rank")
    )


def _assign_pieces_to_sequences(pieces: DataFrame, plan: Plan) -> DataFrame:
    # Each length adds at most three patterns, so the sequence length bounds the slot table's size.
    schema = ", ".join(f"{name} bigint" for name in Slot._fields)
    slots_df = broadcast(
        create_small_dataframe(pieces.sparkSession, iter_slots(plan), schema)
    )
    ranked = _rank_pieces(
        pieces, {slot.length: slot.end_rank for slot in iter_slots(plan)}
    )
    matched = ranked.join(slots_df, "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return matched.select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def padded_length(num_tokens: int, max_length: int) -> int:
    """Return the sequence length after padding. Power-of-two lengths are not padded."""
    return num_tokens if num_tokens.bit_count() == 1 else max_length


def assemble_sequences(pieces: DataFrame, config: Packing) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence.

    Each row has ``sequence_id``, its pieces' ``doc_ids``, ``starts`` and ``lengths`` in order,
    ``n_tokens`` and the padded ``input_ids``. Full-length pieces skip the shuffle.
    """
    pad_id = config.pad_id
    max_length = config.max_length
    piece = struct("offset", "doc_id", "start", "length", "ids")
    is_full = col("length") == max_length
    full_length = pieces.where(is_full).select(
        "sequence_id", array(piece).alias("pieces")
    )
    grouped = (
        pieces.where(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)))
    )
    sequences = full_length.union(grouped).select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.length", lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_tokens"
        ),
        col("pieces.ids").alias("ids"),
    )

    def unpack_ids(buffers: list[bytes], length: int) -> np.ndarray:
        data = b"".join(buffers)
        ids = np.full(padded_length(length, max_length), pad_id, np.int32)
        ids[:length] = np.frombuffer(data, f"<u{len(data) // length}")
        return ids

    def build_input_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SEQUENCES_PER_BATCH):
                chunk = batch.slice(start, _SEQUENCES_PER_BATCH)
                ids = list(
                    map(
                        unpack_ids,
                        chunk["ids"].to_pylist(),
                        chunk["n_tokens"].to_pylist(),
                    )
                )
                yield chunk.drop_columns("ids").append_column(
                    "input_ids", pa.array(ids)
                )

    new_fields = StructType.fromDDL("input_ids array<int>")
    return sequences.mapInArrow(
        build_input_ids, StructType([*sequences.drop("ids").schema, *new_fields])
    )
