"""Tests for model-fitting and approximate jobs against brute-force references and their documented guarantees."""

import bisect
import datetime as dt
import itertools
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.jobs import consumption, countries, fleet
from gridtally.jobs.sql_fragments import INVENTORY_ROWS
from gridtally.models import clusters, gap_filling
from gridtally.operators.classify import Lookup
from gridtally.operators.neighbours import find_nearest_neighbours
from gridtally.plans.fleet import estimate_distinct_plants, estimate_size_quantiles
from gridtally.taxonomy import COUNTRY_SOURCES, GENERATION_CODES
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import utc_day, read_rows, records, write_feeds
from tests.support.sql import run_sql


def read_country_mixes(data_dir: str) -> dict[tuple[str, int], np.ndarray]:
    """Return the generation shares for each (country, year) with a positive total, sorted by key."""
    amounts = {
        (row["country"], row["year"]): np.array(
            [max(by_hand.number(row[name]) or 0, 0) for name in COUNTRY_SOURCES]
        )
        for row in read_rows(data_dir, "country_energy")
    }
    return {
        key: amounts[key] / amounts[key].sum()
        for key in sorted(amounts)
        if amounts[key].sum() > 0
    }


def make_monthly_series(values: dict[tuple[int, int], float]) -> list[dict]:
    rows = [
        (f"{year}-{month:02d}", str(value)) for (year, month), value in values.items()
    ]
    return records("period value", *rows, area="A", msn="CLTCBUS")


@pytest.mark.parametrize("job", ["generation_balancing"])
def test_balancing_matches_twenty_iterations_of_proportional_fitting(data_dir, result):
    tables, targets = defaultdict(Counter), Counter()
    for row in read_rows(data_dir, "monthly_generation", sectorid="99"):
        month, value = (
            by_hand.month(row["period"]),
            by_hand.number(row["generation"]) or 0,
        )
        if month and value > 0 and row["fueltypeid"] == "ALL":
            targets[row["location"], month] = max(
                targets[row["location"], month], value
            )
        elif month and value > 0 and row["fueltypeid"] in GENERATION_CODES:
            tables[row["location"], month.year][
                month, GENERATION_CODES[row["fueltypeid"]]
            ] += value

    def sum_by_axis(cells: dict, axis: int) -> Counter:
        totals = Counter()
        for key, value in cells.items():
            totals[key[axis]] += value
        return totals

    expected = []
    for (location, _), table in tables.items():
        cells = reported = {
            key: value for key, value in table.items() if (location, key[0]) in targets
        }
        total, mix = sum(
            targets[location, month] for month in sum_by_axis(cells, 0)
        ), sum_by_axis(cells, 1)
        for _ in range(20):
            scales = {
                name: mix[name] / mix.total() * total / amount
                for name, amount in sum_by_axis(cells, 1).items()
            }
            cells = {key: value * scales[key[1]] for key, value in cells.items()}
            by_month = sum_by_axis(cells, 0)
            cells = {
                key: value * targets[location, key[0]] / by_month[key[0]]
                for key, value in cells.items()
            }
        expected += [
            (location, *key, reported[key], value) for key, value in cells.items()
        ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["consumption_gap_filling"])
def test_gap_filling_matches_newtons_method_fit(data_dir, result):
    expected = []
    for series, months in by_hand.get_valid_months(data_dir).items():
        observed = {month: value for month, value in months.items() if value > 0}
        years = Counter(month.year for month in observed)
        if 12 not in years.values():
            continue
        calendar = [dt.date(year, month, 1) for year in years for month in range(1, 13)]
        design = np.array(
            [
                [day.year == year for year in years]
                + [day.month == month for month in range(2, 13)]
                for day in calendar
            ]
        )
        observed_design = design[[month in observed for month in calendar]].astype(
            float
        )
        values = np.array([observed[month] for month in calendar if month in observed])
        coefs = np.linalg.lstsq(observed_design, np.log(values))[0]
        step = np.inf
        while np.abs(step).max() > 1e-11:
            fitted = np.exp(observed_design @ coefs)
            step = np.linalg.solve(
                observed_design.T * fitted @ observed_design,
                observed_design.T @ (values - fitted),
            )
            coefs += np.clip(step, -1, 1)
        estimates = zip(calendar, np.exp(design @ coefs).tolist())
        expected += [
            (*series, month, observed.get(month, value), month not in observed)
            for month, value in estimates
        ]
    assert_same_rows(result, expected)


def test_unconverged_seasonality_fit_is_reported(spark):
    values = {(2020, month): month for month in range(1, 13)} | {
        (2021, 1): 900,
        (2021, 2): 3,
    }
    national_df = spark.createDataFrame(make_monthly_series(values))
    unconverged_fit = gap_filling.fit_seasonality(national_df, max_sweeps=2)
    assert collect_rows(gap_filling.get_unconverged_series(unconverged_fit)) == [
        ("A", "CLTCBUS")
    ]
    assert gap_filling.get_unconverged_series(
        gap_filling.fit_seasonality(national_df)
    ).isEmpty()


@pytest.mark.parametrize("job", ["unit_size_quantiles"])
def test_quantiles_are_within_rank_error_bound(data_dir, result):
    query = f"SELECT period, category, list_sort(list(capacity_mw)) FROM {INVENTORY_ROWS} WHERE capacity_mw NOT NULL"
    groups = {
        (period, name): sizes
        for period, name, sizes in collect_rows(
            run_sql(f"{query} GROUP BY ALL", data_dir)
        )
    }
    assert sorted(row[:3] for row in collect_rows(result)) == sorted(
        (*key, len(sizes)) for key, sizes in groups.items()
    )
    for period, category, count, *estimates in collect_rows(result):
        sizes = groups[period, category]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect.bisect_left(sizes, estimate) + 1,
                bisect.bisect_right(sizes, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("job", ["distinct_plants_estimate"])
def test_distinct_counts_are_exact_within_sketch_capacity(data_dir, result):
    exact_query = f"""
        SELECT ['year_category', 'year', 'category', 'all'][grouping(year, category) + 1], year, category,
               count(*), count(DISTINCT plantid), count(DISTINCT entityid)
        FROM {INVENTORY_ROWS} GROUP BY CUBE (year, category) HAVING count(*) > 0
    """
    assert_same_rows(result, run_sql(exact_query, data_dir))


def test_sketches_are_accurate_on_large_groups_and_ignore_duplicates(spark):
    inventory = spark.range(300_000, numPartitions=5).selectExpr(
        "id AS plantid",
        "id div 6 AS entityid",
        "'2020-12' AS period",
        "'' AS technology",
        "string(id) AS net_summer_capacity",
    )
    empty_lookup = Lookup.from_table(
        spark.createDataFrame([], "label string, category string")
    )
    original, duplicated = (
        estimate_distinct_plants(df, empty_lookup).filter("level = 'all'").first()
        for df in (inventory, inventory.union(inventory).repartition(7))
    )
    assert (original.plants, original.operators) == (
        duplicated.plants,
        duplicated.operators,
    )
    assert (original.plants, original.operators) == pytest.approx(
        (300_000, 50_000), rel=0.03
    )
    quantiles = estimate_size_quantiles(inventory, empty_lookup).first()[3:]
    assert quantiles == pytest.approx((30_000, 150_000, 270_000, 297_000), abs=1500)


@pytest.mark.parametrize("job", ["similar_mix_countries"])
def test_similar_countries_match_exact_nearest_neighbours(data_dir, result):
    latest_mixes = {
        country: mix for (country, _), mix in read_country_mixes(data_dir).items()
    }
    neighbours = defaultdict(list)
    for country, rank, peer, distance in sorted(collect_rows(result)):
        assert rank == len(neighbours[country]) + 1
        assert distance == pytest.approx(
            math.dist(latest_mixes[country], latest_mixes[peer]), abs=1e-12
        )
        neighbours[country].append((distance, peer))
    for country, mix in latest_mixes.items():
        nearest = sorted(
            math.dist(mix, other)
            for peer, other in latest_mixes.items()
            if peer != country
        )[:5]
        assert neighbours[country] == sorted(set(neighbours[country]))
        assert [
            distance for distance, peer in neighbours[country] if peer != country
        ] == pytest.approx(nearest, abs=1e-12)


@pytest.mark.parametrize("job", ["mix_clusters"])
def test_clusters_converge_and_are_no_worse_than_grouping_by_largest_source(
    data_dir, result
):
    mixes = {
        key: mix for key, mix in read_country_mixes(data_dir).items() if key[1] >= 1985
    }
    rows = sorted(collect_rows(result))
    assert [row[:2] for row in rows] == list(mixes)
    if not rows:
        return
    points = np.array(list(mixes.values()))
    labels = np.array([row[2] for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98

    largest = points.argmax(axis=1)
    groups = np.where(
        np.isin(largest, [source for source, _ in Counter(largest).most_common(5)]),
        largest,
        -1,
    )
    members = [points[groups == group] for group in set(groups)]
    assert (assigned_distances**2).sum() <= sum(
        group.var(axis=0).sum() * len(group) for group in members
    )


def test_clustering_is_independent_of_partitioning_and_has_no_empty_clusters(spark):
    # All points share the same largest feature, so only one initial centroid can be seeded from it.
    points = spark.range(400).selectExpr(
        "id", "2D + sin(id) / 4 AS x", "cos(id * id) AS y"
    )
    single_partition, multi_partition = (
        clusters.cluster_points(points.repartition(n), ["x", "y"], 4) for n in (1, 7)
    )
    assert_same_rows(single_partition, multi_partition)
    assert single_partition.select("cluster").distinct().count() == 4
    assert (
        clusters.cluster_points(
            points.selectExpr("1D AS x", "id % 2 AS y"), ["x", "y"], 4
        )
        .distinct()
        .count()
        == 2
    )


def test_cluster_centroids_and_sizes_are_stored(spark, odd_dir, out_dir):
    assignments = countries.mix_clusters(spark, odd_dir, out_dir, types=3)
    centroids = spark.read.parquet(f"{out_dir}/mix_clusters/clusters")
    assert_same_rows(
        centroids.select("cluster", "size"), assignments.groupBy("cluster").count()
    )
    assert [sum(row[2:]) for row in centroids.collect()] == pytest.approx([1, 1, 1])


def logistic(
    years: np.ndarray, ceiling: np.ndarray, rate: np.ndarray, midpoint: np.ndarray
) -> np.ndarray:
    return ceiling / (1 + np.exp(-rate * (years - midpoint)))


@pytest.mark.parametrize("job", ["adoption_curves"])
def test_adoption_curves_fit_at_least_as_well_as_grid_search(data_dir, result):
    observed = defaultdict(list)
    for (country, year), mix in read_country_mixes(data_dir).items():
        if year >= 2000:
            observed[country].append((year, mix[5] + mix[6]))
    eligible = {
        country
        for country, points in observed.items()
        if len(points) >= 10 and any(s for _, s in points)
    }
    assert sorted(result["country"].to_pylist()) == sorted(eligible)

    grid = np.array(
        list(
            itertools.product(
                np.arange(1, 21) / 20, np.arange(1, 11) / 10, range(2000, 2051, 2)
            )
        )
    )
    for country, count, ceiling, rate, midpoint, sse in collect_rows(result):
        years, shares = np.array(observed[country]).T
        assert (
            count == len(years)
            and 0.01 <= ceiling <= 1
            and 0.05 <= rate <= 1
            and 2000 <= midpoint <= 2050
        )
        assert sse == pytest.approx(
            ((logistic(years, ceiling, rate, midpoint) - shares) ** 2).sum(), abs=1e-12
        )
        assert (
            sse
            <= ((logistic(years, *grid.T[:, :, None]) - shares) ** 2).sum(axis=1).min()
            + 1e-12
        )


def test_adoption_curves_recover_parameters_between_grid_points(spark, tmp_path):
    shares = {
        year: float(logistic(year, 0.63, 0.27, 2016.6)) for year in range(2000, 2026)
    }
    rows = [(year, share, 1 - share) for year, share in shares.items()]
    input_dir = write_feeds(
        tmp_path,
        country_energy=records(
            "year wind_electricity coal_electricity", *rows, country="A"
        ),
    )
    assert countries.adoption_curves(spark, input_dir).first()[2:5] == pytest.approx(
        (0.63, 0.27, 2016.6), abs=1e-3
    )


@pytest.mark.parametrize("job", ["consumption_forecast"])
def test_forecast_covers_eligible_series_and_beats_seasonal_naive_baseline(
    data_dir, result
):
    expected = [
        (
            *series,
            dt.date(2024, month, 1),
            months.get(dt.date(2024, month, 1)),
            months.get(dt.date(2023, month, 1)),
        )
        for series, months in by_hand.get_valid_months(data_dir).items()
        if sum(2019 <= month.year <= 2023 for month in months) >= 24
        for month in range(1, 13)
    ]
    assert_same_rows(result.drop_columns("forecast"), expected)
    assert all(map(math.isfinite, result["forecast"].to_pylist()))
    scored = [
        row[3:]
        for row in collect_rows(result)
        if (row[4] or 0) > 0 and row[5] is not None
    ]
    if len(scored) >= 200:
        error, naive_error = (
            statistics.median(abs(row[index] / row[1] - 1) for row in scored)
            for index in (0, 2)
        )
        assert error < naive_error


def test_forecast_follows_trend_and_seasonality_and_ignores_outliers_and_holdout(
    spark, tmp_path
):
    values = {
        (year, month): 100 + 2 * (year - 2019) + month
        for year in range(2019, 2024)
        for month in range(1, 13)
    }
    input_dir = write_feeds(
        tmp_path,
        national_consumption=make_monthly_series(
            values | {(2023, 3): 9000, (2024, 1): 5}
        ),
    )
    forecasts = (
        consumption.consumption_forecast(spark, input_dir, f"{tmp_path}/out")
        .orderBy("month")
        .collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        [110 + month for month in range(1, 13)]
    )
    errors = spark.read.parquet(f"{tmp_path}/out/consumption_forecast/errors")
    assert_same_rows(errors, [(1, (111 - 5) / 5, (109 - 5) / 5)])


@pytest.mark.parametrize("job", ["technology_classifier"])
def test_classifier_covers_all_units_and_meets_per_source_majority_baseline(
    data_dir, result
):
    latest_units_query = f"""
        SELECT plantid, unitid, listed, plantid % 5 = 0, energy_source_code FROM {INVENTORY_ROWS}
        QUALIFY row_number() OVER (PARTITION BY plantid, unitid ORDER BY period DESC, fetched_at DESC) = 1
    """
    units = collect_rows(run_sql(latest_units_query, data_dir))
    assert_same_rows(
        result.drop_columns("predicted_category"), [unit[:4] for unit in units]
    )

    label_counts = defaultdict(Counter)
    for *_, label, held_out, source in units:
        if label and not held_out:
            label_counts[source][label] += 1
    assert set(result["predicted_category"].to_pylist()) <= {
        name for counts in label_counts.values() for name in counts
    }
    majority_labels = {
        source: counts.most_common(1)[0][0] for source, counts in label_counts.items()
    }
    baseline = [
        majority_labels.get(source) == label
        for *_, label, held_out, source in units
        if label and held_out
    ]
    if len(baseline) >= 100:
        num_correct = sum(
            label == predicted
            for *_, label, held_out, predicted in collect_rows(result)
            if held_out
        )
        assert num_correct >= sum(baseline)


def test_saved_model_classifies_unseen_units(spark, tmp_path):
    def make_inventory(*rows: tuple) -> list[dict]:
        columns = "plantid technology energy_source_code prime_mover_code"
        return records(
            columns, *rows, unitid="1", period="2020-12", fetched_at=utc_day(0)
        )

    hydro = [(5 * n + 1, "Conventional Hydroelectric", "WAT", "HY") for n in range(9)]
    pumped_storage = [
        (5 * n + 2, "Hydroelectric Pumped Storage", "WAT", "PS") for n in range(5)
    ]
    train_dir = write_feeds(
        tmp_path / "a",
        plant_inventory=make_inventory(
            *hydro, *pumped_storage, (5, "Nuclear", "NUC", "ST")
        ),
    )
    fleet.technology_classifier(spark, train_dir, str(tmp_path))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/technology_classifier/accuracy")
    ) == [(1, 0.0)]

    unlabelled = make_inventory(
        (1, None, "WAT", "PS"),
        (2, None, "WAT", None),
        (3, None, "new", "PS"),
        (4, None, None, None),
    )
    model_path = f"{tmp_path}/technology_classifier/model"
    predictions = fleet.technology_classifier(
        spark, write_feeds(tmp_path / "b", plant_inventory=unlabelled), model=model_path
    )
    sorted_df = predictions.orderBy("plantid").select(F.col("predicted_category"))
    assert [category for (category,) in sorted_df.collect()] == [
        "Pumped Storage",
        "Hydro",
        "Pumped Storage",
        "Hydro",
    ]


def test_nearest_neighbour_recall_is_at_least_90_percent_on_uniform_mixes(spark):
    points = np.random.default_rng(0).dirichlet(np.ones(9), 20_000)
    feature_cols = [f"axis{i}" for i in range(9)]
    df = spark.createDataFrame(
        [(key, *point) for key, point in enumerate(points.tolist())],
        ["key", *feature_cols],
    )
    neighbours = find_nearest_neighbours(df, "key", feature_cols, 5).toPandas()
    assert len(neighbours) == 5 * len(points)
    kth_distances = np.sort(
        np.linalg.norm(points[:200, None] - points, axis=2), axis=1
    )[:, 5]
    sample = neighbours[neighbours.key < 200]
    assert np.mean(sample.distance <= kth_distances[sample.key] + 1e-9) >= 0.9


def test_clustering_raises_when_not_converged(table):
    points = table(
        "a double, b double", *np.random.default_rng(0).random((60, 2)).tolist()
    )
    with pytest.raises(DataError, match="not settled"):
        clusters.cluster_points(points, ["a", "b"], 4, max_passes=1)


def test_older_history_affects_forecast(spark, tmp_path):
    def make_constant_series(area: str, years: range, value: str) -> list[dict]:
        periods = [(f"{year}-{month:02d}",) for year in years for month in range(1, 13)]
        return records("period", *periods, area=area, msn="M", value=value)

    rows = make_constant_series("A", range(2019, 2024), "10") + make_constant_series(
        "B", range(2019, 2024), "10"
    )
    input_dir = write_feeds(
        tmp_path,
        national_consumption=rows + make_constant_series("B", range(2010, 2019), "5"),
    )
    forecasts = dict(
        collect_rows(
            consumption.consumption_forecast(spark, input_dir).select(
                "area", "forecast"
            )
        )
    )
    assert forecasts["A"] == pytest.approx(10) and abs(forecasts["B"] - 10) > 0.1
