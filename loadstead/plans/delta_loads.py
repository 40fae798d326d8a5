"""Delta loads for the staff list, project time and project scorecards.

Each source delivers full extracts, and each target keeps every distinct row it has ever received. The functions
below load all extracts of a source into an empty target and return the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.fingerprint import nullsafe_fingerprint, plain_fingerprint
from loadstead.operators.extracts import extract_at
from loadstead.operators.frames import collect_small, create_small_df
from loadstead.operators.joins import salted_lookup_join
from loadstead.plans.append_loads import MultisetLoad, DeltaLoad
from loadstead.plans.personal_data import STAFF_DATA
from loadstead.schemas import (
    EXTRACTED_AT,
    INSERT_DATE,
    MEMBER_LIST,
    PROJECT_SCORECARDS,
    PROJECT_TIME,
)
from loadstead.sources.database import session_database
from loadstead.sources.raw import read_raw
from loadstead.sources.store import Store

MEMBER_LOAD = DeltaLoad(table="memberlist", key="memberlist_sha", personal=STAFF_DATA)
PROJECT_TIME_LOAD = DeltaLoad(table="project_time_data", key="project_time_data_sha")
SCORECARD_LOAD = DeltaLoad(
    table="project_scorecard_report", key="project_scorecard_sha"
)

MEMBER_NULLSAFE_LOAD = DeltaLoad(
    table="memberlist_distinct",
    key="row_sha",
    fingerprint=nullsafe_fingerprint,
    keep_repeats=False,
    personal=STAFF_DATA,
)
PROJECT_TIME_STABLE_LOAD = MultisetLoad(
    table="project_time_lines", ignored=("refresh_date_time",)
)


def member_list_delta_load(spark: SparkSession, source: str) -> DataFrame:
    """Load every version of each staff row, with the timestamp of the run that first loaded it."""
    return MEMBER_LOAD.load_afresh(read_raw(spark, source, MEMBER_LIST)).read(
        MEMBER_LOAD.table
    )


def project_time_delta_load(spark: SparkSession, source: str) -> DataFrame:
    """Load every project time row, keeping its duplicates from the first extract that contains it."""
    return PROJECT_TIME_LOAD.load_afresh(read_raw(spark, source, PROJECT_TIME)).read(
        PROJECT_TIME_LOAD.table
    )


def scorecard_delta_load(spark: SparkSession, source: str) -> DataFrame:
    """Load every version of each project scorecard, with the timestamp of the run that first loaded it."""
    return SCORECARD_LOAD.load_afresh(read_raw(spark, source, PROJECT_SCORECARDS)).read(
        SCORECARD_LOAD.table
    )


def project_time_stable_delta_load(spark: SparkSession, source: str) -> DataFrame:
    """Load project time without `refresh_date_time`, keeping each row's maximum number of copies in any one extract."""
    load = PROJECT_TIME_STABLE_LOAD
    return load.load_afresh(read_raw(spark, source, PROJECT_TIME)).read(load.table)


def member_nullsafe_delta_load(spark: SparkSession, source: str) -> DataFrame:
    """Load deduplicated staff rows. `missed_by_plain` flags those that the plain fingerprint would have skipped."""
    load = MEMBER_NULLSAFE_LOAD
    loaded_df = load.load_afresh(read_raw(spark, source, MEMBER_LIST)).read(load.table)
    keyed_df = loaded_df.withColumn("plain", plain_fingerprint(MEMBER_LIST.columns))
    ranges_df = keyed_df.groupBy("plain").agg(
        F.min(INSERT_DATE).alias("first_seen"), F.max(INSERT_DATE).alias("last_seen")
    )
    collisions_df = ranges_df.filter("first_seen < last_seen")
    is_missed = F.coalesce(F.col(INSERT_DATE) > F.col("first_seen"), F.lit(False))
    return salted_lookup_join(keyed_df, collisions_df, ["plain"]).select(
        load.key, *MEMBER_LIST.columns, INSERT_DATE, is_missed.alias("missed_by_plain")
    )


def run_each_extract(load: DeltaLoad, extracts: DataFrame, target: Store) -> DataFrame:
    """Load the extracts sequentially and return row and fingerprint counts for each run."""
    load.create_target(extracts, target)
    previous_count = target.read(load.table).count()
    run_metrics = []
    for run_time, source_count in sorted(
        collect_small(extracts.groupBy(EXTRACTED_AT).count(), "extracts")
    ):
        load.run(extract_at(extracts, run_time), target, run_time)
        target_count, fingerprint_count = (
            target.read(load.table)
            .agg(F.count("*"), F.count_distinct(load.key))
            .first()
        )
        run_metrics.append(
            (
                run_time,
                source_count,
                target_count - previous_count,
                target_count,
                fingerprint_count,
            )
        )
        previous_count = target_count
    return create_small_df(
        target.spark,
        run_metrics,
        f"""{INSERT_DATE} timestamp_ntz, source_rows bigint, appended_rows bigint, target_rows bigint,
        target_fingerprints bigint""",
    )


def database_delta_append(spark: SparkSession, source: str) -> DataFrame:
    """Delta-load the staff list into the session's database and return one row of counts per run."""
    with session_database(spark) as database:
        return run_each_extract(
            MEMBER_LOAD, read_raw(spark, source, MEMBER_LIST), database
        )
