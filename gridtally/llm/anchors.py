"""Shard a corpus's byte windows so that identical ones are co-located, and filter out those that cannot match.

A window's anchor is the smallest hash among its substrings of about half its length (a minimiser). It depends only
on the window's bytes, and adjacent windows usually share it, so a run of them is shuffled as one record. A window
can only occur in another document if its anchor does. Hash collisions cause false positives, never false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    concat_ranges,
    iter_chunk_slices,
)
from gridtally.llm.parcels import (
    BUFFER_BYTES,
    SHUFFLE_BLOCK_SCHEMA,
    Batches,
    ShuffleRouter,
    buffer_records,
    make_records,
    unpack_records,
)
from gridtally.llm.tables import Materializer

# A span is a range plus its document id. Plain ranges are stored where the id is a separate column.
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")])
RANGE_DTYPE = np.dtype([("start", "<i4"), ("stop", "<i4")])

_RUN_DTYPE = np.dtype([("anchor", "<i8"), *SPAN_DTYPE.descr])
# The upper 32 bits of an anchor are its bucket, so only the lower 32 bits need to be shuffled.
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), *SPAN_DTYPE.descr])
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("documents", "<u4")])

# Texts are hashed in chunks of this many bytes, small enough to fit in the CPU cache.
_TEXT_CHUNK_BYTES = 1 << 16

# Maximum number of anchors treated as hot keys, which caps their list at 8 MB. Any other anchor accounts for less
# than a millionth of all occurrences and needs no skew handling.
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class TextChunks:
    """Document chunks containing at least one window each, with their document ids and byte offsets."""

    texts: Ragged
    doc_ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Sharding:
    """Assigns windows of ``window`` bytes, and documents, to the shuffle buckets of ``routing``."""

    window: int
    routing: ShuffleRouter

    @property
    def reach(self) -> int:
        """The number of candidate substrings for a window's anchor."""
        return self.window - self.window // 16 * 8 + 1

    def anchor_of(self, hashes: np.ndarray) -> np.ndarray:
        mixed = (mix64(hashes) >> np.uint64(1)).astype(np.int64)
        return (mixed >> 32) % self.routing.buckets << 32 | mixed & 0xFFFFFFFF

    def to_anchors(
        self, kind: str, records: np.ndarray, anchors: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into shuffle blocks partitioned by anchor."""
        return self.routing.pack(kind, records, anchors >> 32)

    def to_documents(self, kind: str, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into shuffle blocks partitioned by document id."""
        hashes = mix64(records["doc_id"].astype(np.uint64))
        return self.routing.pack(
            kind, records, hashes % np.uint64(self.routing.buckets)
        )

    def stretches(self, batch: pa.RecordBatch) -> Iterator[TextChunks]:
        """Yield text chunks covering the ranges in the ``windows`` column, or all windows if it is absent."""
        texts = Ragged.from_binary(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        if "windows" in batch.column_names:
            window_ranges = Ragged.from_binary(batch["windows"], RANGE_DTYPE)
            rows = window_ranges.owners()
            starts = window_ranges.values["start"]
            stops = window_ranges.values["stop"]
        else:
            rows = np.arange(len(texts))
            starts = np.zeros(len(texts), int)
            stops = texts.lengths - self.window + 1
        range_indices, starts, stops = split_ranges(starts, stops, _TEXT_CHUNK_BYTES)
        rows = rows[range_indices]
        lengths = stops - starts + self.window - 1
        for chunk_slice in iter_chunk_slices(
            lengths_to_bounds(lengths), _TEXT_CHUNK_BYTES
        ):
            byte_ranges = zip(
                (texts.bounds[rows[chunk_slice]] + starts[chunk_slice]).tolist(),
                lengths[chunk_slice].tolist(),
            )
            data = np.concatenate(
                [
                    texts.values[offset : offset + length]
                    for offset, length in byte_ranges
                ]
            )
            yield TextChunks(
                Ragged(data, lengths_to_bounds(lengths[chunk_slice])),
                doc_ids[rows[chunk_slice]],
                starts[chunk_slice],
            )

    def runs(self, chunks: TextChunks) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs of consecutive windows that share an anchor, and each run's offset in the chunks' bytes."""
        hashes = self._minimisers(chunks.texts.values)
        chunk_starts = chunks.texts.bounds[:-1]
        window_stops = chunks.texts.bounds[1:] - self.window + 1
        is_boundary = np.append(run_start_mask(hashes), True)
        is_boundary[chunk_starts] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_indices = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
        valid_runs = np.flatnonzero(boundaries[:-1] < window_stops[chunk_indices])
        chunk_indices = chunk_indices[valid_runs]
        starts = boundaries[valid_runs]
        stops = boundaries[valid_runs + 1]
        anchors = self.anchor_of(hashes[starts])
        shifts = (chunks.offsets - chunk_starts)[chunk_indices]
        doc_ids = chunks.doc_ids[chunk_indices]
        return (
            make_records(
                _RUN_DTYPE,
                anchor=anchors,
                doc_id=doc_ids,
                start=starts + shifts,
                stop=stops + shifts,
            ),
            starts,
        )

    def _minimisers(self, data: np.ndarray) -> np.ndarray:
        width = self.window - self.reach + 1
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        hashes = np.zeros(len(data) - width + 1, np.uint64)
        for offset in range(0, width, 8):
            hashes += words[offset : offset + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        covered = 1
        while step := min(covered, self.reach - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_size``.

    Returns each part's source range index, start and stop. Empty ranges produce no parts.
    """
    part_counts = np.maximum(-((starts - stops) // max_size), 0)
    range_indices = np.repeat(np.arange(len(part_counts)), part_counts)
    part_starts = starts[range_indices] + concat_ranges(0, part_counts) * max_size
    return (
        range_indices,
        part_starts,
        np.minimum(part_starts + max_size, stops[range_indices]),
    )


def merge_spans_by_document(spans: np.ndarray, output_col: str) -> pa.Table:
    """Return one row per document, with its overlapping and adjacent spans merged into sorted ranges."""
    doc_ids, rows = np.unique(spans["doc_id"], return_inverse=True)
    starts = np.sort(rows << 32 | spans["start"])
    stops = np.sort(rows << 32 | spans["stop"])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > stops[:-1]
    starts = starts[is_range_start]
    stops = stops[np.roll(is_range_start, -1)]
    merged = make_records(
        RANGE_DTYPE, start=starts & 0xFFFFFFFF, stop=stops & 0xFFFFFFFF
    )
    bounds = np.searchsorted(starts >> 32, np.arange(len(doc_ids) + 1))
    return pa.table({"doc_id": doc_ids, output_col: Ragged(merged, bounds).to_binary()})


def map_documents_to_blocks(
    documents: DataFrame, map_fn: Callable[[Batches], Batches]
) -> DataFrame:
    """Apply ``map_fn`` to each partition's documents, sorted by id, to produce shuffle blocks.

    A record's destination depends on the other records in its buffer. A retried task must therefore fill identical
    buffers, or a record could be missed both by buckets that read the first attempt and by those that read the
    second. The sort is needed because row order after a shuffle is not deterministic.
    """
    return documents.sortWithinPartitions("doc_id").mapInArrow(
        map_fn, SHUFFLE_BLOCK_SCHEMA
    )


def find_shared_windows(
    texts: DataFrame, sharding: Sharding, hot_threshold: int, materialize: Materializer
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's ``windows`` whose anchor also occurs in another document, and the hot anchors.

    An anchor is hot if it occurs in more than ``hot_threshold`` documents.
    """

    def emit_occurrences(batches: Batches) -> Batches:
        runs = (
            sharding.runs(chunks)[0]
            for batch in batches
            for chunks in sharding.stretches(batch)
        )
        for buffer in buffer_records(runs, BUFFER_BYTES):
            yield from _emit_anchor_occurrences(buffer, sharding)

    blocks_by_bucket = sharding.routing.relay(
        map_documents_to_blocks(texts, emit_occurrences)
    ).groupBy("bucket")
    classified_schema = f"{SHUFFLE_BLOCK_SCHEMA}, anchor bigint, documents bigint"
    classified = materialize(
        blocks_by_bucket.applyInArrow(
            lambda bucket: _classify_anchors(bucket, sharding, hot_threshold),
            classified_schema,
        )
    )
    hot_anchors = (
        classified.filter(F.isnotnull("anchor"))
        .orderBy(F.desc("documents"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    shared_by_bucket = sharding.routing.relay(
        classified.filter(F.isnull("anchor"))
    ).groupBy("bucket")
    windows = shared_by_bucket.applyInArrow(
        lambda bucket: merge_spans_by_document(
            unpack_records(bucket, "shared", SPAN_DTYPE), "windows"
        ),
        "doc_id bigint, windows binary",
    )
    return (
        materialize(windows),
        hot_anchors.select("anchor").toArrow()["anchor"].to_numpy(),
    )


def _emit_anchor_occurrences(
    runs: np.ndarray, sharding: Sharding
) -> list[pa.RecordBatch]:
    """Build a buffer's shuffle blocks, pre-aggregating anchors shared by its documents to avoid bucket skew."""
    runs = runs.take(np.argsort(runs["anchor"], kind="stable"))
    is_group_start = run_start_mask(runs["anchor"])
    group_ids = np.cumsum(is_group_start) - 1
    doc_counts = np.bincount(group_ids[is_group_start | run_start_mask(runs["doc_id"])])
    is_shared = (doc_counts > 1)[group_ids]
    unshared_runs = runs.compress(~is_shared)
    shared_anchors = runs["anchor"][is_group_start][doc_counts > 1]
    return [
        sharding.to_anchors(
            "sighting", unshared_runs.astype(_OCCURRENCE_DTYPE), unshared_runs["anchor"]
        ),
        sharding.to_anchors(
            "tally",
            make_records(
                _ANCHOR_COUNT_DTYPE,
                anchor=shared_anchors,
                documents=doc_counts[doc_counts > 1],
            ),
            shared_anchors,
        ),
        sharding.to_documents("shared", _to_spans(runs.compress(is_shared))),
    ]


def _classify_anchors(
    bucket: pa.Table, sharding: Sharding, hot_threshold: int
) -> pa.Table:
    occurrences = unpack_records(bucket, "sighting", _OCCURRENCE_DTYPE)
    partial_counts = unpack_records(bucket, "tally", _ANCHOR_COUNT_DTYPE)
    encoded = pa.array(
        np.concatenate([occurrences["anchor"], partial_counts["anchor"]])
    ).dictionary_encode()
    anchors = encoded.dictionary.to_numpy()
    group_ids = encoded.indices.to_numpy()
    # Within a shuffle block, a document's occurrences of an anchor are contiguous. A document that spans several
    # buffers may be counted more than once, which only adds false positives.
    is_first_occurrence = run_start_mask(occurrences["anchor"]) | run_start_mask(
        occurrences["doc_id"]
    )
    doc_counts = np.bincount(
        group_ids,
        np.concatenate([is_first_occurrence, partial_counts["documents"]]),
        len(anchors),
    ).astype(np.int64)
    shared_spans = _to_spans(
        occurrences.compress(doc_counts[group_ids[: len(occurrences)]] > 1)
    )
    shared_blocks = sharding.to_documents(
        "shared",
        np.concatenate([shared_spans, unpack_records(bucket, "shared", SPAN_DTYPE)]),
    )
    hot_anchors = bucket["bucket"][0].as_py() << 32 | anchors[
        doc_counts > hot_threshold
    ].astype(np.int64)
    tables = pa.table(shared_blocks), pa.table(
        {"anchor": hot_anchors, "documents": doc_counts[doc_counts > hot_threshold]}
    )
    return pa.concat_tables(tables, promote_options="default")


def _to_spans(records: np.ndarray) -> np.ndarray:
    return make_records(
        SPAN_DTYPE, **{name: records[name] for name in SPAN_DTYPE.names}
    )
