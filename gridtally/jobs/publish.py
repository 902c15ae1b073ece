"""One run for all the core analyses, which can be stopped and started again."""

import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally.execution import (
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
    sharing_scope,
)
from gridtally.jobs import (
    capacity,
    consumption,
    countries,
    fossil,
    generation,
    prices,
    reports,
)
from gridtally.sinks.store import RESULT, Store
from gridtally.sources import feeds
from gridtally.sources.feeds import Entities, Feed, get_feed_fingerprint, read_feeds

logger = logging.getLogger(__name__)

Analysis = Callable[..., DataFrame]

# The core analyses and the feeds that each of them reads.
ANALYSES: dict[Analysis, tuple[Feed, ...]] = {
    generation.generation_shares: (feeds.MONTHLY_GENERATION,),
    generation.generation_totals: (feeds.MONTHLY_GENERATION,),
    capacity.capacity_shares: (feeds.PLANT_INVENTORY,),
    capacity.capacity_totals: (feeds.PLANT_INVENTORY,),
    capacity.capacity_shares_last_observed: (feeds.MONTHLY_CAPACITY,),
    reports.historical_shares: (feeds.CSV_FILES,),
    countries.world_generation_shares: (feeds.COUNTRY_ENERGY,),
    countries.world_generation_totals: (feeds.COUNTRY_ENERGY,),
    reports.latest_generation_mix: (feeds.CSV_FILES,),
    capacity.world_capacity_shares: (feeds.CAPACITY_BREAKDOWN,),
    capacity.world_capacity_totals: (feeds.CAPACITY_BREAKDOWN,),
    consumption.monthly_fossil_consumption: (feeds.NATIONAL_CONSUMPTION,),
    fossil.world_fossil_consumption: (feeds.WORLD_CONSUMPTION, feeds.API_RESPONSES),
    fossil.world_vs_national_consumption: (
        feeds.WORLD_CONSUMPTION,
        feeds.NATIONAL_CONSUMPTION,
    ),
    prices.energy_price_parity: (feeds.PRICE_WORKBOOKS,),
    reports.in_state_generation: (feeds.CSV_FILES,),
    reports.imported_generation: (feeds.CSV_FILES,),
    reports.combined_generation: (feeds.CSV_FILES,),
}

# Analyses that reduce a feed in the same way, so that the second can use the intermediate tables of the first.
_ANALYSIS_PAIRS = (
    (consumption.monthly_fossil_consumption, fossil.world_vs_national_consumption),
    (generation.generation_shares, generation.generation_totals),
    (capacity.capacity_shares, capacity.capacity_totals),
    (capacity.world_capacity_shares, capacity.world_capacity_totals),
)


def publish_all_analyses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    analyses: Sequence[str] | None = None,
    at_once: int = 6,
    entities: Entities = None,
) -> DataFrame:
    """Run the core analyses, or those named in ``analyses``, each into its own folder; return their row counts.

    All inputs are checked for their columns before anything is written. An analysis enters the ``manifest``
    only once its output is complete and has been read back. A later run skips it unless its inputs, the choice of
    ``entities`` or its stored rows have changed. Up to ``at_once`` analyses run side by side. Two that reduce a
    feed in the same way take turns and do that work once. Each analysis or pair frees its scratch tables when done.
    """
    chosen = _select_analyses(analyses)
    inputs = {feed.name: feed for analysis in chosen for feed in ANALYSES[analysis]}
    read_feeds(spark, data_dir, *inputs.values())
    inputs[feeds.FUEL_LABELS.name] = feeds.FUEL_LABELS
    fingerprints = {
        name: get_feed_fingerprint(spark, data_dir, feed)
        for name, feed in inputs.items()
    }

    out_dir = out_dir or create_scratch_dir(spark)
    store = Store(spark, out_dir, "publish_all_analyses")

    def publish(analysis: Analysis) -> int:
        name = analysis.__name__
        read = {
            feed.name: fingerprints[feed.name]
            for feed in (*ANALYSES[analysis], feeds.FUEL_LABELS)
        }
        read["entities"] = None if entities is None else sorted(entities)
        entry = store.note(f"manifest/{name}")
        finished = entry.read()
        if (
            finished
            and finished["inputs"] == read
            and finished["row_count"] == _count_stored_rows(spark, out_dir, name)
        ):
            logger.info("%s is up to date", name)
            return finished["row_count"]
        entry.withdraw()
        row_count = analysis(spark, data_dir, out_dir, entities=entities).count()
        entry.post({"inputs": read, "row_count": row_count})
        return row_count

    def publish_in_turn(group: Sequence[Analysis]) -> dict[Analysis, int]:
        with sharing_scope(spark) if len(group) > 1 else scratch_scope(spark):
            return dict(
                zip(
                    group,
                    run_concurrently(
                        *[partial(publish, analysis) for analysis in group], at_once=1
                    ),
                )
            )

    runs = [partial(publish_in_turn, group) for group in _group_analyses(chosen)]
    published = ChainMap(*run_concurrently(*runs, at_once=at_once))
    row_counts = [published[analysis] for analysis in chosen]
    summary = pa.table(
        {
            "analysis": [analysis.__name__ for analysis in chosen],
            "row_count": row_counts,
        }
    )
    return store.publish(
        spark.createDataFrame(summary, "analysis string, row_count bigint").coalesce(1)
    )


def _select_analyses(names: Sequence[str] | None) -> list[Analysis]:
    by_name = {analysis.__name__: analysis for analysis in ANALYSES}
    if unknown := sorted(set(names or ()) - set(by_name)):
        raise ValueError(f"unknown analyses {unknown}; choose from {list(by_name)}")
    return [
        analysis for name, analysis in by_name.items() if names is None or name in names
    ]


def _group_analyses(chosen: Sequence[Analysis]) -> list[Sequence[Analysis]]:
    """The pairs of which both analyses are chosen, and each other analysis by itself."""
    pairs = [pair for pair in _ANALYSIS_PAIRS if set(pair) <= set(chosen)]
    return pairs + [
        (analysis,)
        for analysis in chosen
        if not any(analysis in pair for pair in pairs)
    ]


def _count_stored_rows(spark: SparkSession, out_dir: str, analysis: str) -> int | None:
    store = Store(spark, out_dir, analysis)
    return (
        store.read(RESULT, StructType()).count() if store.is_complete(RESULT) else None
    )
