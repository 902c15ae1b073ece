"""Predict a unit's fuel category from its energy source, prime mover and size.

The features are a few categorical codes, so the model is a rule table: the majority category for each feature
combination, at several backoff levels. Each unit uses the most specific matching rule. Training only counts rows,
so it is exact, needs one pass over the units, and does not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.operators.aggregate import count_by_key
from gridtally.operators.classify import Lookup, classify_with_default
from gridtally.operators.filters import filter_valid_months
from gridtally.operators.joins import salted_join
from gridtally.operators.versions import get_latest_rows
from gridtally.plans.capacity import with_capacity
from gridtally.plans.fleet import UNIT_KEY

RULES_SCHEMA = "level int, condition string, category string, support bigint"

# Hold out every fifth plant with all its units. Units of one plant are similar, so splitting them would cause leakage.
_HOLDOUT_MODULUS = 5

_FEATURES = ["energy_source_code", "prime_mover_code", "size_band"]

# Features used at each rule level, from the most specific to a catch-all rule.
_BACKOFF_LEVELS = [
    _FEATURES,
    _FEATURES[:2],
    ["energy_source_code"],
    ["prime_mover_code"],
    [],
]

# A multi-feature rule must lead the runner-up by this many standard deviations, to avoid fitting noise.
_MIN_MARGIN = 2.0


def build_unit_features(inventory: DataFrame, technology_lookup: Lookup) -> DataFrame:
    """Return each unit's features and ``known_category`` from its latest row, with a ``held_out`` flag."""
    attributes = ["technology", "energy_source_code", "prime_mover_code", "capacity_mw"]
    rows = with_capacity(filter_valid_months(inventory)).select(
        *UNIT_KEY, "month", "fetched_at", *attributes
    )
    units = classify_with_default(
        get_latest_rows(rows, UNIT_KEY, ["month", "fetched_at"]),
        technology_lookup,
        "technology",
        None,
    )
    return units.select(
        *UNIT_KEY,
        F.col("category").alias("known_category"),
        (F.col("plantid") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        "energy_source_code",
        "prime_mover_code",
        F.floor(F.log(4.0, "capacity_mw")).alias("size_band"),
    )


def learn_rules(units: DataFrame) -> DataFrame:
    """Learn classification rules from the labelled units, excluding the holdout set."""
    training = units.filter("known_category IS NOT NULL AND NOT held_out")
    votes = (
        _explode_conditions(count_by_key(training, [*_FEATURES, "known_category"]))
        .groupBy("level", "condition", "known_category")
        .agg(F.sum("records").alias("votes"))
    )
    ranked_categories = F.sort_array(
        F.collect_list(
            F.struct((-F.col("votes")).alias("order"), "known_category", "votes")
        )
    )
    rules = votes.groupBy("level", "condition").agg(
        ranked_categories[0]["known_category"].alias("category"),
        ranked_categories[0]["votes"].alias("support"),
        F.zeroifnull(F.get(ranked_categories, 1)["votes"]).alias("runner_up"),
    )
    is_coarse = F.col("level").isin(
        [level for level, features in enumerate(_BACKOFF_LEVELS) if len(features) < 2]
    )
    is_significant = F.expr(
        f"support - runner_up >= {_MIN_MARGIN} * sqrt(support + runner_up)"
    )
    return rules.filter(is_coarse | is_significant).drop("runner_up")


def predict(units: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each unit's ``predicted_category``. Rules are matched once per feature combination, not per unit."""
    matches = _explode_conditions(count_by_key(units, _FEATURES)).join(
        rules, ["level", "condition"], "left"
    )
    most_specific = F.min_by(
        "category", F.when(F.isnotnull("category"), F.col("level"))
    ).alias("predicted_category")
    lookup = checkpoint_to_table(
        matches.groupBy(_encode_condition(_FEATURES).alias("features"), "records").agg(
            most_specific
        )
    )
    predictions = salted_join(
        units.withColumn("features", _encode_condition(_FEATURES)),
        lookup,
        ["features"],
        sizes=lookup,
    )
    return predictions.select(
        *UNIT_KEY, "known_category", "held_out", "predicted_category"
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled holdout units and the prediction accuracy on them."""
    is_correct = (
        F.col("predicted_category").eqNullSafe(F.col("known_category")).cast("int")
    )
    holdout = predictions.filter("held_out AND known_category IS NOT NULL")
    return holdout.agg(F.count("*").alias("units"), F.avg(is_correct).alias("accuracy"))


def _explode_conditions(combinations: DataFrame) -> DataFrame:
    return combinations.select(
        "*",
        F.posexplode(F.array(*map(_encode_condition, _BACKOFF_LEVELS))).alias(
            "level", "condition"
        ),
    )


def _encode_condition(features: list[str]) -> Column:
    """Encode the feature values as JSON, which is readable in the stored model and serves as a null-safe join key."""
    return F.to_json(F.struct(*features), {"ignoreNullFields": "false"})
