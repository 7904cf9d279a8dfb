"""Pack documents into fixed-length training sequences, splitting only those that exceed the capacity.

Spark counts the pieces by length, `patterns` builds a plan for the whole corpus from that histogram, and each piece
is assigned a slot by its rank among pieces of the same length. Ranks are computed over slices to avoid skew, as most
pieces may have the same length.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmart.errors import InvalidRequest
from starmart.llm.batches import Batches
from starmart.llm.frames import nest_row, unnest_row
from starmart.llm.patterns import Slots, plan_slots
from starmart.llm.tokens import Encoder, read_tokenizer
from starmart.operators.sliced import SlicedRows, row_number
from starmart.sources.folders import scratch_tables

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECES_PER_BATCH = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Only a document longer than `capacity` is split: its first
    piece holds the remainder and the others are full. A null or empty text yields only the end id. Every row is
    encoded, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def to_record_batch(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*pieces, strict=True))), schema=_PIECE_SCHEMA
        )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_definition)
        pieces = []
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.ids(batch["text"]), strict=True
            ):
                ids_with_eos = np.append(ids, np.uint32(end_id)).astype(
                    "<u4", copy=False
                )
                boundaries = [
                    0,
                    *range(len(ids) % capacity + 1, len(ids_with_eos) + 1, capacity),
                ]
                for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            stop - start,
                            ids_with_eos[start:stop].tobytes(),
                        )
                    )
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield to_record_batch(pieces)
                    pieces = []
        if pieces:
            yield to_record_batch(pieces)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048, depth: int = 3) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0 and filled without gaps. Existing columns with those two names are replaced and all
    others are preserved. Duplicate rows each get their own slot, and pieces of the same length are assigned in hash
    order, so the result is deterministic. Empty input produces empty output. Raises InvalidRequest if a length is
    null, below 1 or above `capacity`.
    """
    spark = pieces.sparkSession
    with scratch_tables(spark) as materialize_scratch:
        nested = nest_row(pieces, col("length").cast("bigint"))
        nested = materialize_scratch(
            nested.withColumns(
                {"draw": xxhash64("row"), "serial": monotonically_increasing_id()}
            )
        )
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(nested.groupBy(valid_length).count().collect())
        if None in histogram:
            raise InvalidRequest(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        ranked = (
            SlicedRows.cut(nested, ["length"], ["draw", "serial"])
            .with_columns(rank=row_number())
            .rows
        )

    # The plan's size is bounded by the capacity: each length and each pattern adds a few ranges of sequences.
    plan = np.array(plan_slots(histogram, capacity, depth), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots = spark.createDataFrame(pa.table(list(plan.T), Slots._fields))
    with_slots = ranked.join(broadcast(slots), "length").withColumn(
        "place", expr("rank - 1 - first_rank")
    )
    return unnest_row(
        with_slots.where("place >= 0 and place < pieces"),
        sequence_id=expr("first_sequence + place div per_sequence"),
        offset=expr("offset + place % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the packed output of `tokenize_into_pieces` into one row per sequence.

    Each row has the concatenated `ids`, plus the `doc_ids` and `offsets` needed for attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("parts.doc_id as doc_ids"),
            expr("parts.offset as offsets"),
        )
    )
