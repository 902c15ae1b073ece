"""Operators that map source labels to categories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.functions.base import map_values
from gridtally.operators.aggregate import sum_by_key
from gridtally.taxonomy import OTHER

# Lookups with up to this many labels are inlined in the query plan; larger ones are joined.
MAX_INLINE_LABELS = 128

# Each category becomes a row in every period and a column in wide tables, so cardinality must stay low.
MAX_CATEGORIES = 500


@dataclass(frozen=True)
class Lookup:
    """A many-to-one mapping from labels to categories. ``entries`` is set only if the table is small."""

    table: DataFrame
    categories: tuple[str, ...]
    entries: Mapping[str, str] | None

    @classmethod
    def from_table(
        cls, labels_df: DataFrame, max_inline_labels: int = MAX_INLINE_LABELS
    ) -> "Lookup":
        """Build a lookup from ``label`` and ``category`` columns. Raise ``DataError`` on duplicate labels."""
        table = labels_df.select("label", "category")
        rows = table.take(max_inline_labels + 1)
        entries = dict(rows) if len(rows) <= max_inline_labels else None
        if entries is None or len(entries) < len(rows):
            if duplicate := table.groupBy("label").count().filter("count > 1").head():
                raise DataError(
                    f"the lookup lists the label {duplicate.label!r} more than once"
                )
            rows = table.select("category").distinct().take(MAX_CATEGORIES + 1)
        categories = sorted({row.category for row in rows})
        if len(categories) > MAX_CATEGORIES:
            raise DataError(f"a lookup may have at most {MAX_CATEGORIES} categories")
        return cls(table, tuple(categories), entries)


def classify_strict(df: DataFrame, lookup: Lookup, label_col: str) -> DataFrame:
    """Add the ``category`` for each row's label and drop rows whose label is not in the lookup."""
    if lookup.entries is None:
        return df.join(lookup.table.withColumnRenamed("label", label_col), label_col)
    matched_df = df.filter(F.col(label_col).isin(list(lookup.entries)))
    return matched_df.withColumn("category", map_values(label_col, lookup.entries))


def classify_with_default(
    df: DataFrame, lookup: Lookup, label_col: str, default: str | None = OTHER
) -> DataFrame:
    """Add the ``category`` for each row's label, using ``default`` for null and unmatched labels."""
    if lookup.entries is None:
        classified_df = df.join(
            lookup.table.withColumnRenamed("label", label_col), label_col, "left"
        )
    else:
        classified_df = df.withColumn("category", map_values(label_col, lookup.entries))
    return classified_df.withColumn("category", F.coalesce("category", F.lit(default)))


def merge_categories(
    df: DataFrame, lookup: Lookup, label_col: str, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum series whose labels map to the same ``category``, e.g. wood and waste. Unmatched series are dropped."""
    return sum_by_key(
        classify_strict(df, lookup, label_col), [*keys, "category"], value_col
    )


def resolve_names(catalogs_df: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Look up each target name in each row's ``entries``, an array of ``(id, name)`` in catalog order.

    Uses the first case-insensitive substring match, even if a later entry is a closer match.
    ``targets`` maps each name to the fallback id used when a catalog is null or empty. ``resolved_by`` is
    ``catalog``, ``fallback``, or ``none`` when a non-empty catalog has no match.
    """
    has_entries = F.array_size("entries") > 0

    def find_first_match(target: str, fallback_id: str) -> Column:
        matches = F.transform(
            "entries", lambda entry: F.lower(entry["name"]).contains(target.lower())
        )
        position = (F.nullifzero(F.array_position(matches, True)) - 1).cast("int")
        return F.struct(
            F.lit(target).alias("target"),
            F.lit(fallback_id).alias("fallback_id"),
            position.alias("position"),
        )

    matches_df = catalogs_df.select(
        "*",
        F.inline(F.array(*[find_first_match(*target) for target in targets.items()])),
    )
    entry = F.get("entries", "position")
    resolved_by = (
        F.when(F.isnotnull("position"), "catalog")
        .when(has_entries, "none")
        .otherwise("fallback")
    )
    return matches_df.withColumns(
        {
            "resolved_by": resolved_by,
            "product_id": F.when(has_entries, entry["id"]).otherwise(
                F.col("fallback_id")
            ),
            "product_name": entry["name"],
        }
    ).drop("entries", "fallback_id")
