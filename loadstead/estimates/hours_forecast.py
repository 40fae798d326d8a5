"""Forecast a project's final hours from the overruns of similar closed projects."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import AMOUNT, read_quantity
from loadstead.operators import nested_means
from loadstead.operators.extracts import earlier_extracts, latest_extract
from loadstead.operators.versions import deduplicate_by_key
from loadstead.schemas import PROJECT_SCORECARDS
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import materialize
from loadstead.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "hours_model"
FORECASTS_TABLE = "hours_forecasts"
ERROR_TABLE = "hours_model_error"
TABLES = (MODEL_TABLE, FORECASTS_TABLE, ERROR_TABLE)

# Grouping hierarchy, from coarsest to finest.
LEVELS = ("project_type", "first_or_recert")
PRIOR_ROWS = 1.0

# Actual-to-estimate ratios beyond this factor in either direction are likely data entry errors and are clipped.
MAX_OVERRUN = 5.0


def _parse_positive_amount(col_name: str) -> Column:
    amount = read_quantity(col_name)
    return F.when(amount > 0, amount).cast(AMOUNT).alias(col_name)


def _log_ratio(numerator: str, denominator: str) -> Column:
    return F.log(numerator) - F.log(denominator)


def labelled_scorecards(extracts: DataFrame) -> DataFrame:
    """Return current scorecards that have an estimate, with their dataset split in `scorecard_set`.

    Scorecards closed before the latest extract are "training", those closed in it are "holdout", and the rest are "open".
    """
    is_closed = F.col("project_status").eqNullSafe("Closed")
    current_scorecards = deduplicate_by_key(latest_extract(extracts), ["id"]).select(
        "id",
        *LEVELS,
        is_closed.alias("is_closed"),
        _parse_positive_amount("estimated_hours"),
        _parse_positive_amount("actual_hours")
    )
    previously_closed = (
        earlier_extracts(extracts)
        .filter(is_closed)
        .selectExpr("id", "true as was_closed")
        .distinct()
    )
    split = (
        F.when(~F.col("is_closed"), "open")
        .when(F.col("was_closed"), "training")
        .otherwise("holdout")
    )
    return (
        current_scorecards.filter(
            "estimated_hours is not null and (actual_hours is not null or not is_closed)"
        )
        .join(previously_closed, "id", "left")
        .select(
            "id",
            split.alias("scorecard_set"),
            *LEVELS,
            "estimated_hours",
            "actual_hours"
        )
    )


def fit_model(train_df: DataFrame) -> DataFrame:
    """Fit the mean clipped log ratio of actual to estimated hours for each project group."""
    bound = math.log(MAX_OVERRUN)
    overrun = F.greatest(
        F.least(_log_ratio("actual_hours", "estimated_hours"), F.lit(bound)),
        F.lit(-bound),
    )
    return nested_means.fit(train_df, LEVELS, {"overrun": overrun})


def predict(scorecards: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_hours`, falling back to the original estimate if the model had no training data."""
    overrun_factor = F.exp(nested_means.estimate("overrun", LEVELS, PRIOR_ROWS))
    predicted_hours = (F.col("estimated_hours").cast("double") * overrun_factor).alias(
        "predicted_hours"
    )
    return nested_means.with_group_stats(scorecards, model, LEVELS).select(
        *scorecards.columns, predicted_hours
    )


def train_and_forecast(extracts: DataFrame, target: Warehouse) -> DataFrame:
    """Write the model, its forecasts for holdout and open scorecards, and its holdout error; return the forecasts."""
    scorecards = materialize(labelled_scorecards(extracts), "scorecards")
    model = target.replace(
        MODEL_TABLE, fit_model(scorecards.filter("scorecard_set = 'training'"))
    )
    forecasts = target.replace(
        FORECASTS_TABLE,
        predict(scorecards.filter("scorecard_set != 'training'"), model),
    )
    metrics = forecasts.filter("scorecard_set = 'holdout'").agg(
        F.count("*").alias("holdout_scorecards"),
        F.avg(F.abs(_log_ratio("predicted_hours", "actual_hours"))).alias(
            "model_log_error"
        ),
        F.avg(F.abs(_log_ratio("estimated_hours", "actual_hours"))).alias(
            "estimate_log_error"
        ),
    )
    log.info("hours model: %s", target.replace(ERROR_TABLE, metrics).first().asDict())
    return forecasts.select("id", "scorecard_set", "estimated_hours", "predicted_hours")


def project_hours_forecast(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Forecast final hours for open projects, and for newly closed projects as a holdout set."""
    target = target or Warehouse.scratch(spark, MODEL_TABLE)
    return train_and_forecast(read_raw(spark, source, PROJECT_SCORECARDS), target)
