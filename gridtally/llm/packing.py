"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Only the histogram of piece lengths is collected to the driver, where ``packing_plan`` turns it into patterns. A
range-partitioned sort numbers the pieces by length, and each piece's row number determines its sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    make_list_array,
    map_texts,
    concat_ranges,
    make_struct_array,
)
from gridtally.llm.byte_bpe import Encoder, require_byte_level
from gridtally.llm.packing_plan import Pattern, plan_sequences
from gridtally.llm.tables import materialize, deduplicate_by_key
from gridtally.llm.vocabulary import Vocabulary
from gridtally.operators.ordering import sort_rows

PIECE_KEYS = ["doc_id", "piece"]

# For longer sequences, lengths are binned in multi-token steps because the pattern count is quadratic in this value.
_PLANNED_LENGTHS = 2048


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise and split documents, returning one row per piece: ``doc_id, piece, start, length`` and packed ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. A document longer than
    ``capacity`` tokens is split into full-length pieces, with the remainder as the first piece. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    require_byte_level(vocabulary)

    def init_worker():
        encoder = Encoder(vocabulary)
        return lambda texts: _split_token_ids(encoder.encode(texts), capacity, end_id)

    pieces = map_texts(
        "text",
        init_worker,
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
    )
    split_docs = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", pieces.alias("pieces")
    )
    return split_docs.select("doc_id", F.inline("pieces"))


def _split_token_ids(token_ids: Ragged, capacity: int, end_id: int) -> pa.Array:
    doc_lengths = token_ids.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(0, piece_counts)
    stops = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(stops, capacity)
    packed_ids = Ragged(
        np.insert(token_ids.values, token_ids.bounds[1:], end_id),
        lengths_to_bounds(lengths),
    ).to_binary()
    pieces = make_struct_array(
        piece=piece_indices.astype(np.int32),
        start=stops - lengths,
        length=lengths,
        ids=packed_ids,
    )
    return make_list_array(pieces, lengths_to_bounds(piece_counts))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns, both contiguous from 0.

    ``doc_id`` and ``piece`` identify a piece, as in the output of ``split_into_pieces``, and break ties between equal
    lengths. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other columns are preserved. Empty
    input produces no sequences. Raises ``DataError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    bin_width = -(-capacity // _PLANNED_LENGTHS)
    binned_length = F.least(
        F.ceil(F.col("length") / bin_width), F.lit(capacity // bin_width)
    )
    binned = pieces.select(
        *PIECE_KEYS,
        "length",
        F.when(F.col("length").between(1, capacity), binned_length).alias("size"),
    )

    counts = dict(binned.groupBy("size").count().collect())
    if None in counts:
        raise DataError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    histogram = np.zeros(capacity // bin_width + 1, np.int64)
    histogram[list(counts)] = list(counts.values())

    numbered = sort_rows(binned, ["size", *PIECE_KEYS], "number")
    assigned = numbered.withColumn(
        "sequence_id",
        _assign_sequence_id(F.col("number") - 1, plan_sequences(histogram)),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return pieces.join(
        assigned.select(*PIECE_KEYS, "sequence_id", offset.alias("offset")), PIECE_KEYS
    )


def _assign_sequence_id(row_number: Column, plan: list[Pattern]) -> Column:
    """Map row numbers to sequence ids. Each pattern slot takes a run of pieces of its length, one per repeat."""
    repeats, slot_counts = (
        np.array([(count, len(lengths)) for lengths, count in plan], np.int64)
        .reshape(-1, 2)
        .T
    )
    length_order = np.argsort(
        [length for lengths, _ in plan for length in lengths], kind="stable"
    )
    first_sequence_ids = np.repeat(lengths_to_bounds(repeats)[:-1], slot_counts)[
        length_order
    ]
    run_starts = lengths_to_bounds(np.repeat(repeats, slot_counts)[length_order])

    def lookup_sequence_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_numbers = batch.to_numpy()
            run_indices = np.searchsorted(run_starts, row_numbers, "right") - 1
            yield pa.array(
                first_sequence_ids[run_indices] + row_numbers - run_starts[run_indices]
            )

    return F.arrow_udf(lookup_sequence_ids, "bigint")(row_number)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, ``length``, and the ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
