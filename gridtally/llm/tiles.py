"""Split the pairwise comparisons within a group into tiles, so that task size is bounded regardless of group size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.tables import Materializer
from gridtally.operators.joins import salted_join

TILE_KEYS = ["row_slab", "column_slab"]


def assign_to_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    slab_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Replicate each member to the tiles of its group that need it, identified by the ``TILE_KEYS`` columns.

    ``active`` members must be compared with every other member; two passive members need not be compared. A group
    with at most ``slab_size`` members of each kind is a single tile. Larger groups are hash-partitioned into slabs,
    and every required pair is compared in exactly one tile.
    """
    group_cols = list(group_cols)
    active_slabs, passive_slabs = (
        F.ceil(F.count_if(condition) / slab_size).cast("int")
        for condition in (F.col("active"), ~F.col("active"))
    )
    slab_counts = active_slabs.alias("active_slabs"), passive_slabs.alias(
        "passive_slabs"
    )
    group_sizes = members.groupBy(*group_cols).agg(
        *slab_counts, F.count("*").alias("records")
    )
    large_groups = materializer(
        group_sizes.filter("active_slabs > 1 OR passive_slabs > 1")
    )
    if large_groups.isEmpty():
        return members.withColumns({name: F.lit(0) for name in ["slab", *TILE_KEYS]})

    num_active_slabs, num_passive_slabs = (
        F.greatest(name, F.lit(1)) for name in ("active_slabs", "passive_slabs")
    )
    slab, is_active = F.col("slab"), F.col("active")
    # An active slab goes to every tile in its row, and to its column in the rows of lower-numbered active slabs.
    row_tiles = F.transform(
        _index_range(
            F.when(is_active, F.greatest(num_active_slabs, num_passive_slabs))
        ),
        lambda other: _tile_struct(slab, other),
    )
    column_tiles = F.transform(
        _index_range(F.when(is_active, slab).otherwise(num_active_slabs)),
        lambda other: _tile_struct(other, slab),
    )
    return (
        salted_join(
            members,
            large_groups.drop("records"),
            group_cols,
            "left",
            sizes=large_groups,
            spread_by=id_col,
        )
        .withColumn(
            "slab",
            F.pmod(
                F.hash(id_col),
                F.when(is_active, num_active_slabs).otherwise(num_passive_slabs),
            ),
        )
        .select(*members.columns, "slab", F.inline(F.concat(row_tiles, column_tiles)))
    )


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _tile_struct(*slabs: Column) -> Column:
    return F.struct(*(slab.alias(name) for slab, name in zip(slabs, TILE_KEYS)))


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the indices of a tile's row members and column members, and whether the rows also need a self-join."""
    row_slab, column_slab = (tile[name][0].as_py() for name in TILE_KEYS)
    is_row = tile["active"].to_numpy() & (tile["slab"].to_numpy() == row_slab)
    return np.flatnonzero(is_row), np.flatnonzero(~is_row), row_slab == column_slab
