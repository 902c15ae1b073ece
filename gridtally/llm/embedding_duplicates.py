"""Near-duplicate embedding detection with an exact subspace pigeonhole join. See ``subspaces`` for the geometry.

Identical vectors are deduplicated first. Each block is range-joined on a grid whose cell count grows with the table,
and oversized cells are split into tiles. Only quantized codes (one byte per coordinate) are shuffled to the cells.
Full vectors are joined in only for the tile members that have a candidate in that tile. Each task verifies its
candidates immediately and emits only a count and one edge per vector, so a cluster of n vectors never produces n
squared rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.execution import get_parallelism
from gridtally.llm.arrays import Ragged
from gridtally.llm.components import UnionFind, connected_components
from gridtally.llm.subspaces import (
    BLOCK_SIZE,
    BlockJoin,
    Grid,
    Pairs,
    code_distance_budget,
    pairwise_cosine_similarity,
    encode,
)
from gridtally.llm.tables import (
    Materializer,
    with_file_limit,
    materialize,
    deduplicate_by_key,
    scratch_tables,
)
from gridtally.llm.tiles import TILE_KEYS, assign_to_tiles, get_tile_sides
from gridtally.operators.joins import salted_join

_CELL_KEYS = ["dimensions", "block", "cell"]
_LINK_SCHEMA = "node long, root long, links long"
_VECTOR_BATCH_SIZE = 2048
_VECTORS_PER_FILE = 100_000

# Maximum number of coordinates, summed over all distinct vector lengths, whose moments are collected to the driver.
_MAX_COORDINATES = 100_000


def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, cell_size: int = 16_384
) -> DataFrame:
    """Link exactly the pairs of vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (its number of near duplicates), ``component_id`` (the smallest id
    in its connected component) and a ``kept`` flag. An ``embedding`` that is null, empty, zero or has a null or
    non-finite component is never linked, nor are vectors of different lengths. Rows with a null ``vec_id`` are
    dropped, the rest are deduplicated by ``vec_id``, and other columns are ignored. A task holds at most about four
    times ``cell_size`` vectors, so lower it for high-dimensional embeddings; it does not affect the result.
    """
    vectors = deduplicate_by_key(embeddings, "vec_id", "embedding")
    with scratch_tables(embeddings.sparkSession) as materializer:
        encoded = materializer(
            vectors.mapInArrow(
                _encode_rows, "vec_id long, digest binary, dimensions int, code binary"
            )
        )
        compact_materializer = with_file_limit(
            materializer, encoded.count() // _VECTORS_PER_FILE
        )
        valid = encoded.filter(F.isnotnull("digest"))
        invalid = encoded.filter(F.isnull("digest"))
        by_digest = valid.groupBy("digest", "dimensions", "code")
        distinct = compact_materializer(
            by_digest.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        edges = _link_distinct_vectors(
            distinct.drop("digest"), vectors, threshold, cell_size, materializer
        )

        components = connected_components(
            edges.select("node", "root"), compact_materializer
        )
        digest_results = (
            distinct.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(components, "node", "left")
            .selectExpr(
                "digest",
                "nvl(links, 0) + copies - 1 AS n_links",
                "nvl(component, node) AS component_id",
            )
        )
        sizes = distinct.select("digest", F.col("copies").alias("records"))
        linked = salted_join(
            valid.select("vec_id", "digest"),
            digest_results,
            ["digest"],
            sizes=sizes,
            spread_by="vec_id",
        )
        singletons = invalid.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result = materialize(linked.drop("digest").unionByName(singletons))
        return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each vector's quantized code and a digest of its exact components. Both are null for invalid vectors."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).fill_null(0).cast(pa.int32())
        for dimensions, rows in _iter_batches_by_dimension(
            [batch.append_column("dimensions", lengths)]
        ):
            vectors = _to_matrix(rows["embedding"])
            is_valid = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            vectors = vectors[is_valid]
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            digests = pa.array(map(xxhash.xxh3_128_digest, vectors), pa.binary())
            codes = pa.array(
                map(bytes, encode(vectors)) if len(vectors) else [], pa.binary()
            )
            columns = [
                rows["vec_id"],
                digests.take(indices),
                _constant_array(dimensions, len(rows)),
                codes.take(indices),
            ]
            yield pa.record_batch(columns, ["vec_id", "digest", "dimensions", "code"])


def _link_distinct_vectors(
    distinct: DataFrame,
    vectors: DataFrame,
    threshold: float,
    cell_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Return one row per linked ``node`` and tile, with its count of ``links`` and its ``root`` in that tile."""

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartition(
            get_parallelism(df.sparkSession), *_CELL_KEYS, *TILE_KEYS
        ).groupBy(*_CELL_KEYS, *TILE_KEYS)

    assign_cells = partial(
        _assign_cells, grids=_fit_grids(distinct, cell_size), threshold=threshold
    )
    assigned = distinct.mapInArrow(
        assign_cells,
        f"{distinct.schema.toDDL()}, block int, cell bigint, active boolean",
    )
    tiles = assign_to_tiles(assigned, _CELL_KEYS, "node", 2 * cell_size, materializer)
    candidates = group_by_tile(tiles).applyInArrow(
        lambda tile: _filter_tile_candidates(tile, threshold), tiles.schema.toNullable()
    )
    with_vectors = materializer(candidates).join(
        vectors.withColumnRenamed("vec_id", "node"), "node"
    )
    return materializer(
        group_by_tile(with_vectors).applyInArrow(
            lambda tile: _link_tile(tile, threshold), _LINK_SCHEMA
        )
    )


def _fit_grids(distinct: DataFrame, cell_size: int) -> dict[int, list[Grid]]:
    """Fit one grid per vector length and block, using the mean and standard deviation of the codes."""
    moments = (
        distinct.select("dimensions", "code")
        .mapInArrow(
            _compute_moments,
            "dimensions long, coordinate long, codes long, sums long, squares long",
        )
        .groupBy("dimensions", "coordinate")
        .sum("codes", "sums", "squares")
        .take(_MAX_COORDINATES + 1)
    )
    if len(moments) > _MAX_COORDINATES:
        raise DataError("the vectors have too many different lengths to be embeddings")
    grids: dict[int, list[Grid]] = {}
    for block in np.array(sorted(moments), np.float64).reshape(-1, BLOCK_SIZE, 5):
        dimensions, _, counts, sums, squares = block.T
        std_devs = np.sqrt(np.maximum(squares / counts - (sums / counts) ** 2, 0))
        grids.setdefault(int(dimensions[0]), []).append(
            Grid.balanced(counts[0] / cell_size, sums / counts, std_devs)
        )
    return grids


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for dimensions, rows in _iter_batches_by_dimension(batches):
        codes = _codes(rows["code"]).astype(np.int64)
        keys = {
            "dimensions": np.full(codes.shape[1], dimensions),
            "coordinate": np.arange(codes.shape[1]),
        }
        totals = {
            name: (codes**power).sum(axis=0)
            for power, name in enumerate(["codes", "sums", "squares"])
        }
        yield pa.record_batch(keys | totals)


def _assign_cells(
    batches: Iterator[pa.RecordBatch], grids: dict[int, list[Grid]], threshold: float
) -> Iterator[pa.RecordBatch]:
    for dimensions, rows in _iter_batches_by_dimension(batches):
        codes = _codes(rows["code"])
        budget = code_distance_budget(threshold)
        for block, grid in enumerate(grids[dimensions]):
            row_indices, cells, is_primary = grid.visits(
                codes[:, block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE], budget
            )
            assigned = rows.take(row_indices).append_column(
                "block", _constant_array(block, len(cells))
            )
            yield assigned.append_column("cell", pa.array(cells)).append_column(
                "active", pa.array(is_primary)
            )


def _candidates(tile: pa.Table, threshold: float) -> Iterator[Pairs]:
    rows, other_rows, needs_self_join = get_tile_sides(tile)
    join = BlockJoin(_codes(tile["code"]), tile["block"][0].as_py(), threshold)
    return chain(
        join.candidates(rows, other_rows),
        join.candidates(rows) if needs_self_join else (),
    )


def _filter_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Filter a tile to the candidate rows, whose full vectors are needed for verification."""
    is_candidate = np.zeros(len(tile), bool)
    for rows, columns, _ in _candidates(tile, threshold):
        is_candidate[rows] = is_candidate[columns] = True
    return tile.filter(is_candidate)


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked vector's link count and component root in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_matrix(tile["embedding"])
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for rows, columns, is_candidate in _candidates(tile, threshold):
        linked_rows, linked_columns = np.nonzero(
            is_candidate
            & (pairwise_cosine_similarity(vectors[rows], vectors[columns]) >= threshold)
        )
        left = rows[linked_rows]
        right = columns[linked_columns]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_batches_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            for offset in range(0, len(rows), _VECTOR_BATCH_SIZE):
                yield length, rows.slice(offset, _VECTOR_BATCH_SIZE)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null components become NaN."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def _codes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_binary(packed, np.int8).values.reshape(len(packed), -1)


def _constant_array(value: int, count: int) -> pa.Array:
    return pa.repeat(pa.scalar(value, pa.int32()), count)
