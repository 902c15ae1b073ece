"""Approximate nearest neighbour search by Euclidean distance, with a fixed number of comparisons per point.

Points are sorted along several Z-order curves, each with a random rotation and shift, and each ordering is split
into equal-sized blocks. Points are compared only within a block. Neighbours separated on one curve usually share
a block on another, and block sizes stay balanced even when points are clustered or duplicated.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table, register_pickle_by_value
from gridtally.operators.joins import salted_join
from gridtally.operators.ordering import preview_rows, sort_rows

register_pickle_by_value(__name__)

_BITS_PER_AXIS = 24


def find_nearest_neighbours(
    df: DataFrame,
    key_col: str,
    coordinate_cols: Sequence[str],
    num_neighbours: int,
    curves: int = 10,
    block_size: int = 400,
) -> DataFrame:
    """Return each row's approximate nearest neighbours as ``key_col, rank, peer, distance``, excluding the row itself.

    ``key_col`` must be unique and ``coordinate_cols`` finite. Ties go to the smaller key. Distances are always exact,
    and the search is exact for up to ``block_size`` rows. A row is compared with at most ``curves * block_size`` others.
    """
    items_df = checkpoint_to_table(
        df.select(
            F.col(key_col).alias("key"),
            F.array(*coordinate_cols).cast("array<double>").alias("point"),
        )
    )
    # Among rows with identical coordinates, only the first few can be neighbours, and all share one search result.
    num_candidates = num_neighbours + 1
    points_df = checkpoint_to_table(
        preview_rows(items_df, ["point"], ["key"], num_candidates, "copy")
    )
    num_points, low, high = points_df.agg(
        F.count("*"), F.min(F.array_min("point")), F.max(F.array_max("point"))
    ).first()
    num_blocks = -(-num_points // max(block_size, 2 * num_candidates))

    add_z_order_keys = partial(_compute_z_order_keys, low=low, high=high, curves=curves)
    z_order_df = points_df.mapInArrow(
        add_z_order_keys, f"{points_df.schema.toDDL()}, curve bigint, place binary"
    )
    numbered_df = sort_rows(z_order_df, ["curve", "place", "key"], "number")
    block_id = F.expr(
        f"cast(number - 1 AS decimal(19)) * {num_blocks} div {max(num_points, 1)}"
    )
    key_type = points_df.schema["key"].dataType.simpleString()
    candidates_df = (
        numbered_df.select("key", "point", block_id.alias("block"))
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_nearest_in_block(block, num_candidates),
            f"key {key_type}, peer {key_type}, distance double",
        )
    )
    closest = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "peer"))), 1, num_candidates
    ).alias("closest")
    closest_by_point_df = (
        candidates_df.groupBy("key")
        .agg(closest)
        .join(points_df.filter("copy = 1"), "key")
        .select("point", "closest")
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["peer"] != F.col("key")),
        1,
        num_neighbours,
    )
    ranked_df = salted_join(items_df, closest_by_point_df, ["point"]).select(
        "key", F.posexplode(neighbours)
    )
    return ranked_df.selectExpr(
        f"key AS `{key_col}`", "pos + 1 AS rank", "col.peer", "col.distance"
    )


def _compute_z_order_keys(
    batches: Iterator[pa.RecordBatch], low: float, high: float, curves: int
) -> Iterator[pa.RecordBatch]:
    """Add each point's Z-order key per curve as ``place``: its coordinate bits interleaved, most significant first."""
    for batch in batches:
        points = _to_matrix(batch["point"])
        num_dims = points.shape[1]
        # Scale to within 0.25 of the origin so that points stay inside the unit cube after rotating and shifting.
        normalized = (points - (low + high) / 2) / (
            2 * np.sqrt(num_dims) * ((high - low) or 1)
        )
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
            quantized = (
                (normalized @ rotation + rng.uniform(0.26, 0.74, num_dims))
                * 2**_BITS_PER_AXIS
            ).astype(np.int32)
            bits = (
                quantized[:, None, :]
                >> np.arange(_BITS_PER_AXIS, dtype=np.int32)[::-1, None]
                & 1
            )
            z_order_keys = pa.array(
                map(bytes, np.packbits(bits.reshape(len(points), -1), axis=1)),
                pa.binary(),
            )
            yield batch.append_column(
                "curve", pa.repeat(curve, len(batch))
            ).append_column("place", z_order_keys)


def _find_nearest_in_block(block: pa.Table, num_candidates: int) -> pa.Table:
    """Return the ``num_candidates`` nearest rows in the block for each row, counting the row itself as a candidate."""
    block = block.sort_by("key")
    distances = np.sqrt(
        sum(np.subtract.outer(axis, axis) ** 2 for axis in _to_matrix(block["point"]).T)
    )
    peer_indices = np.argsort(distances, axis=1, kind="stable")[:, :num_candidates]
    row_indices = np.repeat(np.arange(len(block)), peer_indices.shape[1])
    peer_indices = peer_indices.ravel()
    keys = block["key"]
    return pa.table(
        {
            "key": keys.take(row_indices),
            "peer": keys.take(peer_indices),
            "distance": distances[row_indices, peer_indices],
        }
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)
