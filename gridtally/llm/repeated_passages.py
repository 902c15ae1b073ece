"""Exact substring deduplication across documents, based on merging Burrows-Wheeler transforms.

1. ``anchors`` filters out the windows that cannot occur in another document.
2. The remaining windows are shuffled as fragments (runs of windows sharing an anchor), so that equal windows land in
   the same bucket. Fragments are deduplicated map-side, and those with a hot anchor are split into single windows.
3. Each bucket splits its fragments into shards, transforms each shard and merges the transforms (``bwt``). In every
   interval of equal windows, all but those with the smallest ``doc_id`` are marked as repeats.
4. The repeated spans are joined back to their documents and removed.

Hashes are used only for partitioning; window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import get_parallelism
from gridtally.llm.anchors import (
    RANGE_DTYPE,
    SPAN_DTYPE,
    Sharding,
    TextChunks,
    merge_spans_by_document,
    map_documents_to_blocks,
    find_shared_windows,
    split_ranges,
)
from gridtally.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    lengths_to_bounds,
    run_start_mask,
    hash_rows,
    make_list_array,
    iter_chunk_slices,
    make_struct_array,
)
from gridtally.llm.bwt import find_repeated_intervals
from gridtally.llm.parcels import (
    BUFFER_BYTES,
    SHUFFLE_BLOCK_SCHEMA,
    Batches,
    ShuffleRouter,
    buffer_records,
    make_records,
    unpack_records,
)
from gridtally.llm.tables import (
    materialize,
    deduplicate_by_key,
    scratch_tables,
    with_struct_fields,
)

# A byte span to remove, with the ``origin`` of the fragment in which it was found.
_REPEAT_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("origin", "<i4")])
# A fragment at ``start`` that duplicates the one at ``origin`` in the same document, and so inherits its repeats.
_DUPLICATE_REF_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("origin", "<i4")]
)

# Maximum fragment bytes per BWT merge, exceeded only when a single anchor has more.
_MERGE_BYTES = 1 << 17


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    bucket_bytes: int = 4 << 20,
    crowd: int = 10_000,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges, and the ``kept`` bytes. Substrings
    are matched against the original input and never cross document boundaries; repeats confined to one document are
    kept. With ``whole_characters`` the spans are widened so that ``kept`` is valid UTF-8. Among identical texts the
    first is left intact. Null, empty and short texts have nothing removed, and long texts are searched in full. Rows
    with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are ignored unless
    listed in ``carry``, in which case they are passed through unchanged.

    ``bucket_bytes`` is the amount of input text per bucket, ``crowd`` the document count above which an anchor is
    considered hot and split, and ``fan_out`` the maximum number of shuffle destinations per task. These only tune
    task sizes and do not affect the result.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be between 16 and 4096")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = deduplicate_by_key(docs, "doc_id", "text", *carry).withColumn(
        "text", text_bytes
    )
    texts = documents.select("doc_id", "text")
    num_partitions = get_parallelism(docs.sparkSession)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    router = ShuffleRouter(max(num_partitions, total_bytes // bucket_bytes), fan_out)
    sharding = Sharding(min_bytes, router)

    with scratch_tables(docs.sparkSession) as materializer:
        windows, hot_anchors = find_shared_windows(texts, sharding, crowd, materializer)
        emit_fragments = partial(
            _emit_fragments, sharding=sharding, crowded=hot_anchors
        )
        fragments = router.relay(
            map_documents_to_blocks(texts.join(windows, "doc_id"), emit_fragments)
        )
        by_anchor = fragments.repartition(num_partitions, "bucket").groupBy("bucket")
        repeat_blocks = router.relay(
            by_anchor.applyInArrow(
                lambda bucket: _find_repeats_in_bucket(bucket, sharding),
                SHUFFLE_BLOCK_SCHEMA,
            )
        )
        repeats = materialize(
            repeat_blocks.groupBy("bucket").applyInArrow(
                _merge_repeats, "doc_id bigint, repeats binary"
            )
        )

    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, ranges in batches:
            for rows, chunk in Ragged.from_binary(batch).chunks(CHUNK_BYTES):
                yield _remove_spans(
                    chunk,
                    Ragged.from_binary(ranges[rows], RANGE_DTYPE),
                    whole_characters,
                )

    result_type = "struct<n_bytes: bigint, spans: array<struct<start: bigint, stop: bigint>>, kept: binary>"
    result_col = F.arrow_udf(remove_repeats, result_type).asNondeterministic()(
        "text", "repeats"
    )
    return with_struct_fields(
        documents.join(repeats, "doc_id", "left"), result_col
    ).drop("text", "repeats")


def _fragment_dtype(sharding: Sharding) -> np.dtype:
    """Return the fragment dtype. ``text`` is zero-padded to 64-bit words; ``origin`` is the start before any split."""
    num_words = -(-(sharding.window + sharding.reach - 1) // 8)
    position_fields = [("start", "<i4"), ("origin", "<i4"), ("length", "<i8")]
    return np.dtype(
        [
            ("anchor", "<i8"),
            ("doc_id", "<i8"),
            *position_fields,
            ("text", "<u8", num_words),
        ]
    )


def _emit_fragments(
    batches: Batches, sharding: Sharding, crowded: np.ndarray
) -> Batches:
    fragment_arrays = (
        _build_fragments(chunks, sharding)
        for batch in batches
        for chunks in sharding.stretches(batch)
    )
    for buffer in buffer_records(fragment_arrays, BUFFER_BYTES):
        earliest, is_group_start, repeats = _deduplicate_fragments(buffer)
        fragments = earliest.compress(is_group_start)
        duplicates = earliest.compress(~is_group_start)
        origins = fragments["origin"][np.cumsum(is_group_start)[~is_group_start] - 1]
        duplicate_refs = make_records(
            _DUPLICATE_REF_DTYPE,
            doc_id=duplicates["doc_id"],
            start=duplicates["start"],
            origin=origins,
        )
        yield sharding.to_documents("repeat", repeats)
        yield sharding.to_documents("echo", duplicate_refs)

        is_hot = np.isin(fragments["anchor"], crowded)
        regular = fragments.compress(~is_hot)
        hot = fragments.compress(is_hot)
        yield sharding.to_anchors("fragment", regular, regular["anchor"])
        batch_size = BUFFER_BYTES // hot.itemsize // sharding.reach + 1
        for offset in range(0, len(hot), batch_size):
            windows, _, repeats = _deduplicate_fragments(
                _split_into_windows(hot[offset : offset + batch_size], sharding)
            )
            yield sharding.to_documents("repeat", repeats)
            yield sharding.to_anchors("fragment", windows, windows["anchor"])


def _build_fragments(chunks: TextChunks, sharding: Sharding) -> np.ndarray:
    runs, positions = sharding.runs(chunks)
    run_indices, starts, stops = split_ranges(
        runs["start"], runs["stop"], sharding.reach
    )
    fragments = make_records(
        _fragment_dtype(sharding),
        anchor=runs["anchor"][run_indices],
        doc_id=runs["doc_id"][run_indices],
        start=starts,
        origin=starts,
        length=stops - starts + sharding.window - 1,
    )
    return _fill_text(
        fragments,
        chunks.texts.values,
        starts + (positions - runs["start"])[run_indices],
    )


def _split_into_windows(fragments: np.ndarray, sharding: Sharding) -> np.ndarray:
    """Return one fragment per window, with an anchor derived from the hash of all its bytes."""
    fragment_indices, offsets, _ = split_ranges(
        np.zeros(len(fragments), int), fragments["length"] - sharding.window + 1, 1
    )
    windows = fragments.take(fragment_indices)
    data = _padded_bytes(fragments)
    windows["start"] += offsets
    windows["length"] = sharding.window
    _fill_text(windows, data.ravel(), fragment_indices * data.shape[1] + offsets)
    windows["anchor"] = sharding.anchor_of(hash_rows(windows["text"]))
    return windows


def _fill_text(
    fragments: np.ndarray, data: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    width = fragments.dtype["text"].itemsize
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        positions
    ]
    fragments["text"] = (rows * _non_padding_mask(fragments)).view("<u8")
    return fragments


def _padded_bytes(fragments: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fragments["text"]).view(np.uint8)


def _non_padding_mask(fragments: np.ndarray) -> np.ndarray:
    return (
        np.arange(fragments.dtype["text"].itemsize, dtype=np.int16)
        < fragments["length"].astype(np.int16)[:, None]
    )


def _deduplicate_fragments(
    fragments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal fragments and keep those with the smallest ``doc_id``; the rest are full repeats and need no search.

    Returns the kept fragments with equal ones adjacent, a mask of the first in each group, and the repeat records.
    """
    hashes = hash_rows(fragments["text"]) + fragments["length"].astype(np.uint64)
    fragments = fragments.take(np.argsort(hashes, kind="stable"))
    is_group_start = run_start_mask(fragments["length"]) | run_start_mask(
        fragments["anchor"]
    )
    is_group_start[1:] |= (fragments["text"][1:] != fragments["text"][:-1]).any(axis=1)
    group_ids = np.cumsum(is_group_start) - 1
    is_repeat = (
        fragments["doc_id"]
        > np.minimum.reduceat(fragments["doc_id"], np.flatnonzero(is_group_start))[
            group_ids
        ]
    )
    repeated = fragments.compress(is_repeat)
    return (
        fragments.compress(~is_repeat),
        run_start_mask(group_ids[~is_repeat]),
        _make_repeat_records(repeated, 0, repeated["length"]),
    )


def _make_repeat_records(
    fragments: np.ndarray, starts: np.ndarray | int, stops: np.ndarray
) -> np.ndarray:
    doc_ids = fragments["doc_id"]
    base = fragments["start"]
    origins = fragments["origin"]
    return make_records(
        _REPEAT_DTYPE,
        doc_id=doc_ids,
        start=base + starts,
        stop=base + stops,
        origin=origins,
    )


def _find_repeats_in_bucket(bucket: pa.Table, sharding: Sharding) -> pa.Table:
    earliest, is_group_start, full_repeats = _deduplicate_fragments(
        unpack_records(bucket, "fragment", _fragment_dtype(sharding))
    )
    starts, stops = _find_repeated_extents(
        earliest.compress(is_group_start), sharding.window
    )
    group_ids = np.cumsum(is_group_start) - 1
    matched = np.flatnonzero(stops[group_ids])
    window_repeats = _make_repeat_records(
        earliest.take(matched), starts[group_ids[matched]], stops[group_ids[matched]]
    )
    repeats = np.concatenate(
        [window_repeats, full_repeats, unpack_records(bucket, "repeat", _REPEAT_DTYPE)]
    )
    duplicate_refs = unpack_records(bucket, "echo", _DUPLICATE_REF_DTYPE)
    return pa.Table.from_batches(
        [
            sharding.to_documents("repeat", repeats),
            sharding.to_documents("echo", duplicate_refs),
        ]
    )


def _find_repeated_extents(
    fragments: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each fragment's repeated bytes, with a stop of 0 if there are none.

    All windows of a fragment overlap one another, so the repeated ones always cover a single range.
    """
    starts = fragments["length"].copy()
    stops = np.zeros(len(fragments), np.int64)
    by_anchor = np.argsort(fragments["anchor"])
    # After deduplication an anchor may have only one fragment left. Skip it, as it has nothing to match.
    is_group_start = run_start_mask(fragments["anchor"][by_anchor])
    by_anchor = by_anchor[~(is_group_start & np.roll(is_group_start, -1))]
    anchor_bounds = np.append(
        np.flatnonzero(run_start_mask(fragments["anchor"][by_anchor])), len(by_anchor)
    )
    for anchor_slice in iter_chunk_slices(
        lengths_to_bounds(fragments["length"][by_anchor])[anchor_bounds], _MERGE_BYTES
    ):
        indices = by_anchor[
            anchor_bounds[anchor_slice.start] : anchor_bounds[anchor_slice.stop]
        ]
        indices = indices[np.argsort(fragments["doc_id"][indices])]
        chunk = fragments.take(indices)
        strings = Ragged(
            _padded_bytes(chunk)[_non_padding_mask(chunk)],
            lengths_to_bounds(chunk["length"]),
        )
        string_ids, offsets, intervals = find_repeated_intervals(strings, window_size)
        doc_ids = chunk["doc_id"][string_ids]
        is_repeat = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, intervals),
            np.diff(intervals, append=len(string_ids)),
        )
        np.minimum.at(starts, indices[string_ids[is_repeat]], offsets[is_repeat])
        np.maximum.at(
            stops, indices[string_ids[is_repeat]], offsets[is_repeat] + window_size
        )
    return starts, stops


def _merge_repeats(bucket: pa.Table) -> pa.Table:
    repeats = unpack_records(bucket, "repeat", _REPEAT_DTYPE)
    duplicate_refs = unpack_records(bucket, "echo", _DUPLICATE_REF_DTYPE)
    pairs = pd.DataFrame(repeats).merge(
        pd.DataFrame(duplicate_refs), on=["doc_id", "origin"], suffixes=("", "_of_echo")
    )
    shifts = pairs["start_of_echo"] - pairs["origin"]
    inherited_repeats = make_records(
        _REPEAT_DTYPE,
        doc_id=pairs["doc_id"],
        start=pairs["start"] + shifts,
        stop=pairs["stop"] + shifts,
    )
    return merge_spans_by_document(
        np.concatenate([repeats, inherited_repeats]), "repeats"
    )


def _remove_spans(texts: Ragged, repeats: Ragged, whole_characters: bool) -> pa.Array:
    doc_offsets = texts.bounds[repeats.owners()]
    edges = np.stack(
        [doc_offsets + repeats.values["start"], doc_offsets + repeats.values["stop"]],
        axis=1,
    )
    if whole_characters:
        is_continuation = np.append((texts.values & 0xC0) == 0x80, False)
        is_continuation[texts.bounds] = False
        while is_continuation[edges].any():
            edges += is_continuation[edges] * np.array([-1, 1])
        is_span_start = run_start_mask(doc_offsets)
        is_span_start[1:] |= edges[1:, 0] > edges[:-1, 1]
        edges = np.stack(
            [edges[is_span_start, 0], edges[np.roll(is_span_start, -1), 1]], axis=1
        )
        doc_offsets = doc_offsets[is_span_start]

    run_lengths = np.diff(edges.ravel(), prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_bounds = np.searchsorted(edges[:, 0], texts.bounds)
    cleaned_texts = Ragged(
        texts.values[keep_mask],
        texts.bounds - lengths_to_bounds(run_lengths[1::2])[span_bounds],
    )
    spans = make_list_array(
        make_struct_array(
            start=edges[:, 0] - doc_offsets, stop=edges[:, 1] - doc_offsets
        ),
        span_bounds,
    )
    return make_struct_array(
        n_bytes=texts.lengths, spans=spans, kept=cleaned_texts.to_binary()
    )
