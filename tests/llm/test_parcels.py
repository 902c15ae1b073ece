"""Tests that records are routed to their buckets in shuffle blocks that stay large regardless of bucket count."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gridtally.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRouter, unpack_records


@pytest.mark.parametrize(
    "buckets, hops", [(1, 1), (8192, 1), (8193, 2), (25_000_000, 2), (8192**2 + 1, 3)]
)
def test_blocks_per_buffer_never_exceed_fan_out(buckets, hops):
    router = ShuffleRouter(buckets, 8192)
    records = np.arange(100_000)
    blocks = router.pack(
        "number", records, np.random.default_rng(1).integers(buckets, size=len(records))
    )
    assert len(blocks) <= 8192 and len(router.spans) == hops


@pytest.mark.parametrize("fan_out", [100, 10, 5])
def test_routes_every_record_to_its_bucket_exactly_once(spark, fan_out):
    router = ShuffleRouter(97, fan_out)
    records_by_kind = {
        "wide": np.arange(5000, dtype=np.int64),
        "narrow": np.arange(300, dtype=np.int16),
    }
    buffers = [
        (kind, buffer)
        for kind, records in records_by_kind.items()
        for buffer in (*np.split(records, 4), records[:0])
    ]
    input_blocks = pa.Table.from_batches(
        router.pack(kind, buffer, buffer % 97) for kind, buffer in buffers
    )
    routed_blocks = router.relay(
        spark.createDataFrame(input_blocks.combine_chunks(), SHUFFLE_BLOCK_SCHEMA)
    ).toArrow()
    for bucket in range(97):
        bucket_blocks = routed_blocks.filter(pc.field("bucket") == bucket)
        for kind, records in records_by_kind.items():
            assert np.array_equal(
                np.sort(unpack_records(bucket_blocks, kind, records.dtype)),
                records[bucket::97],
            )
