"""Predict the vertical of unrouted time entries from the verticals of similar entries."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.clock import time_literal
from loadstead.operators import nested_means
from loadstead.operators.joins import salted_lookup_join
from loadstead.operators.routing import Routes
from loadstead.schemas import LANDED_AT
from loadstead.sources.raw import read_current_entries, read_routes
from loadstead.sources.staging import materialize
from loadstead.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "vertical_model"
PREDICTIONS_TABLE = "vertical_predictions"
ACCURACY_TABLE = "vertical_model_accuracy"
TABLES = (MODEL_TABLE, PREDICTIONS_TABLE, ACCURACY_TABLE)

# Routed entries that land at or after this time are held out for model evaluation.
HOLDOUT_FROM = datetime(2024, 6, 1)

INPUTS = ("board", "company_identifier", "member_identifier", "ticket_id")

# Grouping hierarchy, from coarsest to finest. `party` is the client, or the member for internal time.
LEVELS = ("board", "party", "ticket_id")
PRIOR_ROWS = 3.0


def _with_features(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "party", F.coalesce("company_identifier", "member_identifier")
    )


def fit_model(train_df: DataFrame, routes: Routes) -> DataFrame:
    """Count training entries by vertical for each board, party and ticket."""
    vertical_indicators = {
        value: F.col(routes.column) == value for value in routes.table_by_value
    }
    return nested_means.fit(_with_features(train_df), LEVELS, vertical_indicators)


def _top_vertical(weights: Column) -> Column:
    """Return the highest-weighted `vertical` and its negated weight as `cost`. Ties go to the smallest map key."""

    def to_sort_key(entry: Column) -> Column:
        return F.struct((-entry.value).alias("cost"), entry.key.alias("vertical"))

    return F.array_min(F.transform(F.map_entries(weights), to_sort_key))


def predict(entries: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_vertical`, `confidence` and `baseline_vertical` (the board's most frequent vertical).

    Each distinct feature combination is scored once and joined back to the entries.
    """
    features_df = _with_features(entries)
    group_stats = nested_means.with_group_stats(
        features_df.select(*LEVELS).distinct(), model, LEVELS
    ).filter("group_0 is not null")
    probabilities = F.transform_values(
        "group_0.sums",
        lambda vertical, _: nested_means.estimate(vertical, LEVELS, PRIOR_ROWS),
    )
    scored_df = group_stats.withColumn("best", _top_vertical(probabilities)).select(
        *LEVELS,
        F.col("best.vertical").alias("predicted_vertical"),
        (-F.col("best.cost")).alias("confidence"),
        _top_vertical(F.coalesce("group_1.sums", "group_0.sums")).vertical.alias(
            "baseline_vertical"
        ),
    )
    return salted_lookup_join(features_df, scored_df, LEVELS, "inner").drop("party")


def train_and_predict(
    entries: DataFrame,
    routes: Routes,
    target: Warehouse,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Write the model, its predictions for non-training entries, and its holdout accuracy; return the predictions."""
    entries = materialize(
        entries.select("time_entry_id", LANDED_AT, routes.column, *INPUTS), "entries"
    )
    is_training = routes.is_routed() & (F.col(LANDED_AT) < time_literal(holdout_from))
    model = target.replace(MODEL_TABLE, fit_model(entries.filter(is_training), routes))
    scored_df = predict(entries.filter(~is_training), model).select(
        "time_entry_id",
        F.when(routes.is_routed(), "holdout").otherwise("unrouted").alias("entry_set"),
        "predicted_vertical",
        "confidence",
        "baseline_vertical",
        routes.column,
    )
    predictions = target.replace(PREDICTIONS_TABLE, scored_df)
    metrics = predictions.filter("entry_set = 'holdout'").agg(
        F.count("*").alias("holdout_entries"),
        F.avg((F.col("predicted_vertical") == F.col(routes.column)).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline_vertical") == F.col(routes.column)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    log.info(
        "vertical model: %s", target.replace(ACCURACY_TABLE, metrics).first().asDict()
    )
    return predictions.drop("baseline_vertical", routes.column)


def unrouted_vertical_prediction(
    spark: SparkSession,
    source: str,
    target: Warehouse | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Predict the most likely vertical for unrouted entries, plus holdout entries for evaluation."""
    target = target or Warehouse.scratch(spark, MODEL_TABLE)
    return train_and_predict(
        read_current_entries(spark, source),
        read_routes(spark, source),
        target,
        holdout_from,
    )
