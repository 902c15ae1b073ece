"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents with identical shingles are deduplicated first. Every member of an LSH bucket is then verified against the
bucket's smallest id (the anchor), which links a duplicate group of any size with one comparison per member. Members
left outside their bucket's largest cluster are compared with the rest of the bucket in tiles, so the anchor shortcut
never misses an edge between two clusters; those candidate pairs are never shuffled. An edge is only added if its exact
similarity meets the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import get_parallelism
from gridtally.llm.arrays import (
    Ragged,
    hash_rows,
    make_list_array,
    map_texts,
    mix64,
    make_struct_array,
)
from gridtally.llm.components import UnionFind, connected_components
from gridtally.llm.probminhash import (
    SimilarityUpperBounds,
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from gridtally.llm.tables import (
    Materializer,
    with_file_limit,
    materialize,
    deduplicate_by_key,
    scratch_tables,
    with_struct_fields,
)
from gridtally.llm.tiles import TILE_KEYS, assign_to_tiles, get_tile_sides
from gridtally.operators.joins import salted_join

_PAIR_SCHEMA = "anchor bigint, doc_id bigint"

# Maximum number of pairs that one task joins with a single document's shingles.
_PAIRS_PER_TASK = 2_000

# Tables downstream of the sketches are much smaller than the texts, so write one file per this many documents.
_DOCUMENTS_PER_FILE = 20_000


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate detection settings. With the defaults, banding misses 7 in 100,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers: four standard deviations below the mean for a pair at the threshold."""
        return self.registers * self.threshold - 4 * sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )

    def is_reached_by(self, values: np.ndarray | float) -> np.ndarray | bool:
        """Return whether ``values`` meet or exceed the threshold, allowing for floating-point error."""
        return values >= self.threshold - 1e-12


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = 512
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` (the smallest id in its connected component) and ``kept``.

    Full texts are compared, ignoring case and whitespace. A text shorter than one shingle matches only its duplicates,
    and a null or blank text matches nothing. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and other columns are ignored. ``tile_side`` only affects task size.
    """
    texts = deduplicate_by_key(docs, "doc_id", "text")
    sketch_type = "struct<digest: binary, sketch: binary, buckets: array<bigint>>"
    sketch = map_texts(
        "text", lambda: partial(_compute_sketches, similarity=similarity), sketch_type
    )
    with scratch_tables(docs.sparkSession) as materializer:
        sketches = materializer(with_struct_fields(texts, sketch).drop("text"))
        materializer = with_file_limit(
            materializer, sketches.count() // _DOCUMENTS_PER_FILE
        )
        non_blank = sketches.filter(F.isnotnull("digest"))
        digest_groups = materializer(
            non_blank.groupBy("digest").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("records")
            )
        )
        distinct_sketches = non_blank.join(
            digest_groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
        )
        components = _link_distinct_texts(
            texts, distinct_sketches, similarity, tile_side, materializer
        )

        class_id = F.coalesce("component", "node").alias("class_id")
        clusters = digest_groups.join(components, "node", "left").select(
            "digest", class_id
        )
        members = salted_join(
            non_blank, clusters, ["digest"], sizes=digest_groups, spread_by="doc_id"
        ).select("doc_id", "class_id")
        blank_docs = sketches.filter(F.isnull("digest")).select(
            "doc_id", F.col("doc_id").alias("class_id")
        )
        return materialize(members.union(blank_docs)).withColumn(
            "kept", F.col("doc_id") == F.col("class_id")
        )


def _compute_sketches(texts: Ragged, similarity: Similarity) -> pa.Array:
    """Compute each text's weighted-shingle digest, sketch (one byte per register) and LSH bucket for each band."""
    shingles = compute_shingles(texts, similarity.shingle_words)
    signature = mix64(
        compute_signatures(shingles, similarity.registers)
        + np.arange(similarity.registers, dtype=np.uint64)
    )
    buckets = hash_rows(signature.reshape(len(texts), similarity.bands, -1)).view(
        np.int64
    )
    row_bounds = np.arange(len(texts) + 1)
    return make_struct_array(
        digest=pa.array(
            [xxhash.xxh3_128_digest(row) if len(row) else None for row in shingles],
            pa.binary(),
        ),
        sketch=Ragged(
            signature.astype(np.uint8).ravel(), row_bounds * similarity.registers
        ).to_binary(),
        buckets=make_list_array(buckets.ravel(), row_bounds * similarity.bands),
    )


def _link_distinct_texts(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    tile_side: int,
    materializer: Materializer,
) -> DataFrame:
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("records")
    )
    buckets = materializer(bucket_sizes.filter("records > 1"))
    members = salted_join(
        doc_buckets,
        buckets.drop("records"),
        ["bucket"],
        sizes=buckets,
        spread_by="doc_id",
    )
    members = materializer(members.filter("doc_id != anchor"))

    candidate_ids = members.select(
        F.explode(F.array("doc_id", "anchor")).alias("doc_id")
    ).distinct()
    shingles_col = map_texts(
        "text",
        lambda: lambda chunk: compute_shingles(
            chunk, similarity.shingle_words
        ).to_binary(),
        "binary",
    )
    shingles = materializer(
        texts.join(materializer(candidate_ids), "doc_id", "left_semi").select(
            "doc_id", shingles_col.alias("shingles")
        )
    )

    edges = _verify_pairs(
        members.select("anchor", "doc_id"), shingles, similarity, materializer
    )
    components = connected_components(edges, materializer)
    mixed_bucket_members = _find_multi_class_buckets(members, components, materializer)
    if mixed_bucket_members is None:
        return components
    mixed_bucket_members = materializer(
        mixed_bucket_members.join(sketches.drop("digest"), "doc_id")
    )
    tiles = assign_to_tiles(
        mixed_bucket_members, ["bucket"], "doc_id", tile_side, materializer
    )
    extra_edges = materializer(
        tiles.groupBy("bucket", *TILE_KEYS)
        .applyInArrow(
            lambda tile: _filter_tile_candidates(tile, similarity),
            tiles.schema.toNullable(),
        )
        .join(shingles, "doc_id")
        .groupBy("bucket", *TILE_KEYS)
        .applyInArrow(lambda tile: _link_classes(tile, similarity), _PAIR_SCHEMA)
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges), materializer)
    )


def _find_multi_class_buckets(
    members: DataFrame, components: DataFrame, materializer: Materializer
) -> DataFrame | None:
    """Return the members of multi-cluster buckets, or None. Members outside the largest cluster are ``active``."""
    labeled_members = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    mixed_buckets = materializer(
        labeled_members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class_id")).alias("largest"),
            F.sum("count").alias("records"),
        )
        .filter("largest.count < records")
    )
    if mixed_buckets.isEmpty():
        return None
    joined = salted_join(
        labeled_members,
        mixed_buckets.drop("records"),
        ["bucket"],
        sizes=mixed_buckets,
        spread_by="doc_id",
    )
    return joined.select(
        *labeled_members.columns, F.expr("class_id != largest.class_id AS active")
    )


def _iter_candidate_matches(
    tile: pa.Table, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each active member with the members of other clusters whose sketches are similar enough to verify.

    A pair that shares several buckets is only yielded for the first of them.
    """
    rows, other_rows, compare_within_rows = get_tile_sides(tile)
    cluster_ids = tile["class_id"].to_numpy()
    sketches = Ragged.from_binary(tile["sketch"]).values.reshape(len(tile), -1)
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    earlier_buckets = buckets[:, : np.argmax(buckets[0] == tile["bucket"][0].as_py())]
    for i, row in enumerate(rows):
        candidates = (
            np.append(other_rows, rows[:i]) if compare_within_rows else other_rows
        )
        candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        candidates = candidates[
            (sketches[candidates] == sketches[row]).sum(axis=1)
            >= similarity.least_agreement
        ]
        if len(candidates):
            yield row, candidates


def _filter_tile_candidates(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Filter a tile to the rows in a candidate pair, whose shingles need to be fetched."""
    needs_shingles = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidate_matches(tile, similarity):
        needs_shingles[row] = needs_shingles[candidates] = True
    return tile.filter(needs_shingles)


def _link_classes(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Link each cluster to the smallest cluster id connected to it in the tile, skipping already merged pairs."""
    shingles = Ragged.from_binary(tile["shingles"], np.uint64)
    encoded_shingles = Ragged(
        pa.array(shingles.values).dictionary_encode().indices.to_numpy(),
        shingles.bounds,
    )
    upper_bounds = SimilarityUpperBounds(encoded_shingles)
    cluster_ids, labels = np.unique(tile["class_id"].to_numpy(), return_inverse=True)
    union_find = UnionFind(len(cluster_ids))
    for row, candidates in _iter_candidate_matches(tile, similarity):
        candidates = candidates[
            union_find.roots[labels[candidates]] != union_find.roots[labels[row]]
        ]
        for candidate in candidates[
            similarity.is_reached_by(upper_bounds.between(row, candidates))
        ]:
            is_disjoint = (
                union_find.roots[labels[candidate]] != union_find.roots[labels[row]]
            )
            if is_disjoint and similarity.is_reached_by(
                probability_jaccard(shingles[row], shingles[candidate])
            ):
                union_find.link(labels[[row]], labels[[candidate]])
    roots = cluster_ids[union_find.roots]
    return pa.table({"anchor": roots, "doc_id": cluster_ids}).filter(
        roots != cluster_ids
    )


def _verify_pairs(
    pairs: DataFrame,
    shingles: DataFrame,
    similarity: Similarity,
    materializer: Materializer,
) -> DataFrame:
    """Return the distinct pairs whose exact similarity meets the threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                Ragged.from_binary(batch[column], np.uint64)
                for column in ("anchor_shingles", "shingles")
            )
            scores = np.fromiter(map(probability_jaccard, left, right), float)
            yield batch.select(["anchor", "doc_id"]).filter(
                similarity.is_reached_by(scores)
            )

    pairs = materializer(pairs.distinct())
    anchor_shingles = shingles.toDF("anchor", "anchor_shingles")
    with_anchor_shingles = salted_join(
        pairs,
        anchor_shingles,
        ["anchor"],
        spread_by="doc_id",
        rows_per_task=_PAIRS_PER_TASK,
    )
    with_both_shingles = with_anchor_shingles.repartition(
        get_parallelism(pairs.sparkSession), "doc_id"
    ).join(shingles, "doc_id")
    return materializer(
        with_both_shingles.mapInArrow(filter_similar_pairs, _PAIR_SCHEMA)
    )
