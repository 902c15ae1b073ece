"""Shuffle many small fixed-size records as a few compressed binary blocks, one row per task buffer and destination."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import get_parallelism
from gridtally.llm.arrays import Ragged, as_list, run_start_mask

SHUFFLE_BLOCK_SCHEMA = "bucket bigint, kind string, record_bytes int, records binary"

BUFFER_BYTES = 12 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to ``buckets`` buckets, splitting each buffer into at most ``fan_out`` blocks.

    The bucket count grows with the corpus while the buffer size is fixed, so blocks sent directly would shrink to one
    record each. With more than ``fan_out`` buckets, a block goes to an intermediate relay for a range of buckets,
    which repacks the records from many upstream tasks. Each hop costs one shuffle and multiplies the number of
    reachable buckets by ``fan_out``.
    """

    buckets: int
    fan_out: int

    @property
    def spans(self) -> list[int]:
        """Number of buckets that share a destination at each hop. Always 1 for the last hop."""
        num_hops = next(hops for hops in count(1) if self.fan_out**hops >= self.buckets)
        radix = min(ceil(self.buckets ** (1 / num_hops)), self.fan_out)
        return [radix**hop for hop in reversed(range(num_hops))]

    def pack(
        self, kind: str, records: np.ndarray, buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into shuffle blocks for the first hop."""
        return _pack_blocks(kind, records, buckets, self.spans[0])

    def relay(self, blocks: DataFrame) -> DataFrame:
        """Route blocks through the intermediate hops, after which ``bucket`` holds each block's final bucket.

        Each relay is spread over several tasks by salting on the source partition id. Salting on content would not
        be deterministic if an upstream task were retried.
        """
        num_partitions = get_parallelism(blocks.sparkSession)
        for span, next_span in pairwise(self.spans):
            salt = F.spark_partition_id() % ceil(num_partitions * span / self.buckets)
            shuffled = blocks.repartition(
                num_partitions, "bucket", salt
            ).sortWithinPartitions("kind", "bucket")
            blocks = shuffled.mapInArrow(
                partial(_forward_blocks, span=next_span), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks


def _pack_blocks(
    kind: str, records: np.ndarray, buckets: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one block per non-empty range of ``span`` buckets. Records sent to a relay are tagged with their bucket."""
    record_bytes = records.itemsize
    destinations = buckets // span
    if span > 1:
        records = make_records(
            _bucketed_record_dtype(record_bytes),
            bucket=buckets,
            record=records.view(f"V{record_bytes}"),
        )
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    starts = np.flatnonzero(run_start_mask(destinations[order]))
    payloads = Ragged(
        records.take(order).view(np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    return pa.record_batch(
        {
            "bucket": destinations[order[starts]].astype(np.int64),
            "kind": pa.repeat(kind, len(starts)),
            "record_bytes": np.full(len(starts), record_bytes, np.int32),
            "records": pa.array(
                map(zstandard.ZstdCompressor(level=1).compress, payloads), pa.binary()
            ),
        }
    )


def _forward_blocks(batches: Batches, span: int) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress
    columns = ("bucket", "kind", "record_bytes", "records")
    blocks = (
        block
        for batch in batches
        for block in zip(*(as_list(batch[column]) for column in columns))
    )
    for (_, kind, record_bytes), group in groupby(blocks, itemgetter(0, 1, 2)):
        payloads = (
            np.frombuffer(decompress(records), np.uint8) for *_, records in group
        )
        for buffer in buffer_records(payloads, BUFFER_BYTES):
            bucketed_records = buffer.view(_bucketed_record_dtype(record_bytes))
            yield _pack_blocks(
                kind, bucketed_records["record"], bucketed_records["bucket"], span
            )


def _bucketed_record_dtype(record_bytes: int) -> np.dtype:
    return np.dtype([("bucket", "<u4"), ("record", f"V{record_bytes}")])


def unpack_records(blocks: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Decompress and return all records of the given ``kind``."""
    payloads = as_list(blocks["records"].filter(pc.equal(blocks["kind"], kind)))
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, payloads)), dtype
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from equal-length field arrays. Omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def buffer_records(
    chunks: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate record arrays into buffers of about ``target_bytes`` bytes."""
    pending, pending_bytes = [], 0
    for chunk in chunks:
        pending.append(chunk)
        pending_bytes += chunk.nbytes
        if pending_bytes >= target_bytes:
            buffer = np.concatenate(pending)
            pending = []
            pending_bytes = 0
            yield buffer
    if pending_bytes:
        yield np.concatenate(pending)
