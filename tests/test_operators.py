"""Unit tests for DataFrame operators, covering edge cases such as nulls, ties and duplicates."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridtally.errors import DataError, SchemaError
from gridtally.operators import (
    aggregate,
    classify,
    columns,
    filters,
    ordering,
    reshape,
    shares,
    timeseries,
    versions,
)
from gridtally.operators.joins import salted_join
from gridtally.operators.neighbours import find_nearest_neighbours
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import spark_settings


def month(year: int, month_number: int = 1) -> dt.date:
    return dt.date(year, month_number, 1)


def test_normalize_headers_keeps_first_duplicate_column(table):
    normalized = columns.normalize_headers(
        table("` Value ` int, `a.b` int, `value` int", (1, 2, 3)), lower=True
    )
    assert normalized.first().asDict() == {"value": 1, "a.b": 2}


def test_selects_columns_by_position_existence_and_pattern(table):
    wide_df = table("year int, coal_elec int, gdp int, net_elec int", (1, 2, 3, 4))
    assert columns.select_by_position(
        wide_df, {"last": 3, "first": 0}
    ).first().asDict() == {"last": 4, "first": 1}
    assert columns.select_existing(wide_df, ["gdp", "absent", "year"]).columns == [
        "gdp",
        "year",
    ]
    assert columns.select_by_pattern(wide_df, "elec", keep=["year"]).columns == [
        "year",
        "coal_elec",
        "net_elec",
    ]
    renames = {"coal_elec": "Coal", "gas_elec": "Gas"}
    assert columns.rename_series(wide_df, renames).columns == [
        "year",
        "Coal",
        "gdp",
        "net_elec",
    ]
    assert columns.rename_series(wide_df, renames, keep=["year"]).columns == [
        "year",
        "Coal",
    ]


def test_coalesce_columns_uses_old_column_only_when_new_is_null_or_missing(table):
    df = table("new string, old string", ("junk", "1"), (None, "2"))
    assert collect_rows(columns.coalesce_columns(df, ["new", "old"], "mw")) == [
        ("junk",),
        ("2",),
    ]
    assert collect_rows(
        columns.coalesce_columns(df.drop("new"), ["new", "old"], "mw")
    ) == [("1",), ("2",)]
    with pytest.raises(SchemaError, match="none of the columns"):
        columns.coalesce_columns(df, ["other"], "mw")


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(table):
    first = table("a int, b int", (1, 2))
    second = table("c int, a int", (3, 1))
    assert_same_rows(
        columns.union_batches(first, second, first),
        [(1, 2, None), (1, None, 3), (1, 2, None)],
    )


def test_label_filters_keep_nulls_and_flag_filters_drop_them(table):
    df = table(
        "label string, flag boolean",
        ("Grand Total", True),
        ("subtotal", False),
        ("Tide", False),
        (None, None),
    )

    def collect_labels(filtered_df) -> list:
        return [row.label for row in filtered_df.collect()]

    assert collect_labels(filters.exclude_totals(df, "label")) == [
        "subtotal",
        "Tide",
        None,
    ]
    assert collect_labels(filters.exclude_totals(df, "label", ignore_case=True)) == [
        "Tide",
        None,
    ]
    assert collect_labels(filters.exclude_labels(df, "label", ["tide"])) == [
        "Grand Total",
        "subtotal",
        "Tide",
        None,
    ]
    assert collect_labels(
        filters.exclude_labels(df, "label", ["tide"], ignore_case=True)
    ) == ["Grand Total", "subtotal", None]
    assert collect_labels(filters.drop_sentinel(df, "label", "Tide")) == [
        "Grand Total",
        "subtotal",
        None,
    ]
    assert collect_labels(filters.filter_leaf_series(df, "flag")) == [
        "subtotal",
        "Tide",
    ]


def test_drop_empty_rows_drops_only_rows_with_all_measures_missing(table):
    wide_df = table(
        "year int, a double, b double",
        (1, None, math.nan),
        (2, 0.0, None),
        (3, math.inf, None),
    )
    assert collect_rows(
        columns.fill_missing(filters.drop_empty_rows(wide_df, "ab"), "ab")
    ) == [(2, 0.0, 0.0)]


def test_filter_snapshot_month_excludes_years_missing_that_month(table):
    periods = table(
        "period string",
        ("2019-12",),
        ("2020-11",),
        ("2021-12",),
        ("2022-12",),
        ("21-12",),
        ("2020x-12",),
    )
    assert collect_rows(
        filters.filter_snapshot_month(periods, 12, 2019, 2021).select("year")
    ) == [(2019,), (2021,)]


def test_sum_by_key_drops_null_keys_and_treats_null_values_as_zero(table):
    df = table(
        "key string, v double",
        ("a", 1.0),
        ("a", None),
        ("a", 1.0),
        ("b", None),
        (None, 5.0),
    )
    assert_same_rows(aggregate.sum_by_key(df, ["key"], "v"), [("a", 2.0), ("b", 0.0)])


def test_get_last_non_null_skips_nulls_and_breaks_ties_by_largest_value(table):
    df = table(
        "key string, at int, v double",
        ("a", 11, 9.0),
        ("a", 12, 2.0),
        ("a", 12, 3.0),
        ("a", 13, None),
    )
    assert collect_rows(aggregate.get_last_non_null(df, ["key"], "at", "v")) == [
        ("a", 3.0)
    ]


def test_pivot_sum_adds_duplicates_and_pivot_unique_flags_them(table):
    df = table(
        "year int, fuel string, v double",
        (1, "A", 2.0),
        (1, "A", 2.0),
        (1, "B", 5.0),
        (2, "A", None),
    )
    names = {"A": "a", "B": "b"}
    summed = reshape.add_row_total(
        reshape.pivot_sum(df, ["year"], "fuel", "v", names), names.values()
    )
    assert_same_rows(summed, [(1, 4.0, 5.0, 9.0), (2, 0.0, None, 0.0)])
    unique = reshape.pivot_unique(df, ["year"], "fuel", "v", names)
    assert_same_rows(unique, [(1, None, 5.0, True), (2, None, None, False)])


def test_unpivot_years_preserves_nulls(table):
    wide_df = table(
        "fuel string, `2011` double, `2012` double, `2014` double",
        ("Wind", 1.0, 2.0, None),
    )
    long_df = reshape.unpivot_years(wide_df, ["fuel"], range(2012, 2025), "gwh")
    assert_same_rows(long_df, [("Wind", 2012, 2.0), ("Wind", 2014, None)])


def test_densify_zero_fills_unreported_categories_and_leaves_gaps_null(table):
    df = table(
        "area string, year int, category string, v double",
        ("x", 1, "A", 4.0),
        ("x", 2, "B", 0.0),
    )
    dense_df = reshape.densify_all_categories(df, "area", "year", "v", ["A", "B", "C"])
    assert_same_rows(
        shares.add_share_of_total(dense_df, ["area", "year"], "v").drop("area"),
        [(1, "A", 4.0, 1.0), (1, "B", None, None), (1, "C", 0.0, 0.0)]
        + [(2, "A", None, None), (2, "B", 0.0, None), (2, "C", 0.0, None)],
    )
    assert (
        reshape.densify_reported_categories(df, "area", "year", ["A", "B", "C"])
        .filter("category = 'C'")
        .isEmpty()
    )


@pytest.mark.parametrize("inline_labels", [0, 100], ids=["joined", "inlined"])
def test_joined_and_inlined_lookups_classify_identically(table, inline_labels):
    labels = table("label string, category string", ("NG", "Gas"), ("OOG", "Gas"))
    lookup = classify.Lookup.from_table(labels, inline_labels)
    codes = table("code string", ("NG",), ("OOG",), ("ng",), (None,))
    assert lookup.categories == ("Gas",) and (lookup.entries is None) == (
        inline_labels == 0
    )
    matched = [("NG", "Gas"), ("OOG", "Gas")]
    assert_same_rows(classify.classify_strict(codes, lookup, "code"), matched)
    assert_same_rows(
        classify.classify_with_default(codes, lookup, "code"),
        [*matched, ("ng", "Other"), (None, "Other")],
    )
    with pytest.raises(DataError, match="more than once"):
        classify.Lookup.from_table(labels.union(labels), inline_labels)


def test_resample_sum_pads_each_series_to_entity_year_range(table):
    df = table(
        "area string, fuel string, month date, v double",
        ("x", "gas", month(2020), 1.0),
        ("x", "gas", month(2020, 2), 2.0),
        ("x", "gas", month(2022), None),
        ("x", "oil", month(2021), 5.0),
        ("y", "oil", month(1990), 7.0),
        ("y", "oil", month(1990), 7.0),
    )
    annual_totals = {"gas": (3.0, 0.0, 0.0), "oil": (0.0, 5.0, 0.0)}
    expected = [
        ("x", fuel, 2020 + i, total, 0)
        for fuel, totals in annual_totals.items()
        for i, total in enumerate(totals)
    ]
    assert_same_rows(
        timeseries.resample_sum(df, "area", "fuel", "v"),
        [*expected, ("y", "oil", 1990, 14.0, 1)],
    )


def test_as_of_join_matches_latest_quote_at_or_before_period(table):
    df = table(
        "key string, at int, v int",
        ("a", 1, 10),
        ("a", 2, 20),
        ("a", 4, 40),
        ("b", 9, 90),
    )
    quotes = table(
        "key string, at int, price int", ("a", 2, 7), ("a", 3, 8), ("a", 5, 9)
    )
    assert_same_rows(
        timeseries.as_of_join(df, quotes, ["key"], "at"),
        [("a", 2, 20, 7), ("a", 4, 40, 8)],
    )


def test_scd2_history_spans_gaps_and_opens_new_version_when_value_reverts(table):
    df = table(
        "unit int, at int, mw int", (1, 1, None), (1, 5, None), (1, 6, 3), (1, 7, None)
    )
    history = versions.build_scd2_history(df, ["unit"], "at", ["mw"])
    assert_same_rows(
        history, [(1, 1, 6, None, 2), (1, 6, 7, 3, 1), (1, 7, None, None, 1)]
    )


def test_newest_edition_drops_rows_found_only_in_older_editions(table):
    df = table(
        "area string, fuel string, edition int",
        ("x", "A", 1),
        ("x", "B", 1),
        ("x", "A", 2),
        ("x", "A", 2),
    )
    assert collect_rows(versions.newest_edition(df, "area", ["fuel"], ["edition"])) == [
        ("x", "A", 2)
    ]


def test_global_row_number_is_contiguous_and_spreads_ties_across_partitions(spark):
    df = spark.range(9000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 500, nullif(id % 997, 3)) AS v"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ordering.sort_rows(df, [F.desc_nulls_last("v")])
    values = sorted(
        (row.v for row in df.collect()),
        key=lambda value: math.inf if value is None else -value,
    )
    assert_same_rows(numbered, enumerate(values, start=1))
    assert (
        max(Counter(collect_rows(numbered.select(F.input_file_name()))).values()) < 2500
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, how):
    skewed_df = spark.range(9000, numPartitions=1).selectExpr(
        "if(id < 3000, 0, nullif(id % 500, 7)) AS key"
    )
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS fact")
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, shuffle_conf):
        joined = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_task=50)
        partition_sizes = Counter(collect_rows(joined.select(F.spark_partition_id())))
        assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("rows_per_task", [10, 10_000], ids=["sorted", "windowed"])
def test_rank_entities_matches_window_rank_for_large_and_small_groups(
    spark, rows_per_task
):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "least(id % 7, 3) AS year", "least(id % 101, 60) AS v"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = ordering.rank_entities(df, ["year"], F.col("v"), rows_per_task)
    window = Window.partitionBy("year")
    assert_same_rows(
        ranked,
        df.select(
            "*", F.rank().over(window.orderBy(F.desc("v"))), F.count("*").over(window)
        ),
    )


@pytest.mark.parametrize("count", [1, 3, 2500])
def test_nearest_neighbours_match_brute_force_with_duplicates_and_constant_features(
    table, count
):
    rng = random.Random(count)
    samples = [
        (rng.gauss(rng.choice([0, 9]), 1), rng.choice([0.0, 0.0, rng.random()]), 1.0)
        for _ in range(count)
    ]
    points = np.array(
        [
            (0.5, 0.0, 1.0) if key % 3 == 0 else point
            for key, point in enumerate(samples)
        ]
    )
    df = table(
        "id int, x double, y double, z double",
        *[(key, *point) for key, point in enumerate(points.tolist())],
    )

    expected = []
    for key, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        peers = [
            peer
            for peer in np.argsort(distances, kind="stable")[:5].tolist()
            if peer != key
        ][:4]
        expected += [
            (key, rank, peer, float(distances[peer]))
            for rank, peer in enumerate(peers, start=1)
        ]
    assert_same_rows(find_nearest_neighbours(df, "id", ["x", "y", "z"], 4), expected)
