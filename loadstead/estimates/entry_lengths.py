"""Quantiles and outlier detection for time entry durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import AMOUNT, read_quantity
from loadstead.operators.joins import salted_lookup_join
from loadstead.operators.ordering import with_rank
from loadstead.sources.raw import read_current_entries, read_routes
from loadstead.sources.staging import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the entry count divided by this value.
QUANTILE_ACCURACY = 2000

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Standard deviation floor: a deviation of about 20% is normal even when all entries have the same hours.
MIN_STDDEV = 0.2
# Prior strength: with this many entries, a member's own history has the same weight as the population prior.
PRIOR_ENTRIES = 10
# Minimum absolute z-score for an entry to be flagged as an outlier.
OUTLIER_THRESHOLD = 3.0


def approx_hours_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of entry hours per vertical table and work type."""
    routes = read_routes(spark, source)
    quantiles = F.percentile_approx(
        "hours", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_current_entries(spark, source)
        .filter(routes.is_routed())
        .withColumn("hours", read_quantity("hours"))
        .groupBy(routes.destination(), "worktype")
        .agg(
            F.count("hours").alias("entry_count"),
            *[
                quantiles[index].cast(AMOUNT).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
        .filter("entry_count > 0")
    )


def score_entries(entries: DataFrame) -> DataFrame:
    """Compute `expected_hours` and `score` (an absolute z-score) for each entry with positive hours.

    Durations are compared on a log scale. They are standardised by the work type's median and IQR, then by the
    mean and standard deviation of the member's residuals. Residuals are clipped when computing member statistics,
    so that a single extreme entry cannot mask itself by skewing the member's baseline.
    """
    entry_hours = entries.select(
        "time_entry_id",
        "member_id",
        "worktype",
        "date",
        read_quantity("hours").alias("hours"),
    )
    valid_entries = (
        materialize(entry_hours, "bookings")
        .filter("hours > 0")
        .withColumn("length", F.log("hours"))
    )

    # An exact percentile holds each distinct value in memory. Rounding leaves fewer than 2,000 distinct log durations.
    quartiles = F.percentile(F.rint(100 * F.col("length")) / 100, [0.25, 0.5, 0.75])
    worktype_stats = valid_entries.groupBy("worktype").agg(
        quartiles[1].alias("norm"),
        F.greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, F.lit(MIN_STDDEV)).alias(
            "spread"
        ),
    )
    deviations = salted_lookup_join(
        valid_entries, materialize(worktype_stats, "norms"), ["worktype"]
    ).withColumn("deviation", F.expr("(length - norm) / spread"))

    clipped = F.greatest(
        F.least("deviation", F.lit(OUTLIER_THRESHOLD)), F.lit(-OUTLIER_THRESHOLD)
    )
    weight = F.count("*") + PRIOR_ENTRIES
    mean = F.sum(clipped) / weight
    member_stats = (
        deviations.filter("member_id is not null")
        .groupBy("member_id")
        .agg(
            mean.alias("habit"),
            F.sqrt((F.sum(clipped**2) + PRIOR_ENTRIES) / weight - mean**2).alias(
                "leeway"
            ),
        )
    )
    return (
        salted_lookup_join(
            deviations, member_stats, ["member_id"], probed=valid_entries
        )
        .fillna({"habit": 0.0, "leeway": 1.0})
        .selectExpr(
            "time_entry_id",
            "member_id",
            "worktype",
            "date",
            f"cast(hours as {AMOUNT}) as hours",
            "round(exp(norm + habit * spread), 2) as expected_hours",
            "if(deviation > habit, 'unusually_long', 'unusually_short') as reason",
            "round(abs(deviation - habit) / leeway, 4) as score",
        )
    )


def unusual_time_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return entries whose duration is an outlier for their member and work type, ranked by descending score."""
    outliers = score_entries(read_current_entries(spark, source)).filter(
        F.col("score") >= OUTLIER_THRESHOLD
    )
    return with_rank(outliers, [F.desc("score"), "time_entry_id"], "review_rank")
