"""Data quality checks on the raw tables: column profiling, referential integrity, schema drift and feed file audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead import schemas
from loadstead.functions.columns import quoted
from loadstead.functions.fingerprint import DELIMITER
from loadstead.operators.frames import create_small_df, union_by_name
from loadstead.operators.json_records import get_field_types
from loadstead.plans.feed import with_rejection_reason
from loadstead.schemas import EXTRACTED_AT, RawTable
from loadstead.sources.raw import read_raw

PROFILED_TABLES = (*schemas.DELTA_SOURCES, schemas.TIMESHEET_ENTRIES)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for each column of the given tables, with all values cast to string.

    Values are pre-aggregated before the shuffle and each distinct value is checked once, so a table needs only one
    scan regardless of its column count.
    """
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = [
            f"{len(columns) + i}, cast({quoted(name)} as string)"
            for i, name in enumerate(df.columns)
        ]
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) as (number, value)"
            )
        )
        columns += [
            (len(columns) + i, table_name, name) for i, name in enumerate(df.columns)
        ]

    value, count = F.col("value"), F.col("count")
    profile_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", count)).alias("blank_count"),
            F.sum(F.when(value.contains(DELIMITER), count)).alias("delimiter_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    columns_df = create_small_df(
        profile_df.sparkSession,
        columns,
        "number int, source_table string, column_name string",
    )
    count_columns = [name for name in profile_df.columns if name.endswith("_count")]
    return (
        columns_df.join(profile_df, "number", "left")
        .drop("number")
        .fillna(0, count_columns)
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, blanks, fingerprint delimiters, cardinality and length per mapped column, for target sizing."""
    tables = {
        table.name: read_raw(spark, source, table).select(*table.columns)
        for table in PROFILED_TABLES
    }
    return profile_columns(tables)


def find_orphaned_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Count orphaned child rows per `missing_id`. Both inputs must contain only the join key columns, id first."""
    join_keys = child_df.columns
    key_counts_df = (
        child_df.filter(F.col(join_keys[0]).isNotNull()).groupBy(*join_keys).count()
    )
    orphans_df = key_counts_df.join(
        parent_df.toDF(*join_keys).distinct(), join_keys, "left_anti"
    )
    return orphans_df.groupBy(F.col(join_keys[0]).alias("missing_id")).agg(
        F.sum("count").alias("row_count")
    )


def broken_references(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys with no parent record, such as those of questions that the ACE report silently drops."""

    def read_table(table: RawTable) -> DataFrame:
        return read_raw(spark, source, table)

    entries_df = read_table(schemas.TIMESHEET_ENTRIES)
    scorecards_df = read_table(schemas.PROJECT_SCORECARDS)
    project_key = ("project_id", EXTRACTED_AT)
    config_key = ("config_id", "config_type", EXTRACTED_AT)
    relationships = {
        "entry_member": (
            entries_df.select("member_id"),
            read_table(schemas.MEMBER_LIST).select("member_recid"),
        ),
        "entry_ticket": (
            entries_df.select("ticket_id"),
            scorecards_df.select("ticket_id"),
        ),
        "time_project": (
            read_table(schemas.PROJECT_TIME).select(*project_key),
            scorecards_df.select(*project_key),
        ),
        "question_config": (
            read_table(schemas.CONFIGURATION_QUESTIONS).select(*config_key),
            read_table(schemas.CONFIGURATIONS).select(*config_key),
        ),
    }
    return union_by_name(
        find_orphaned_keys(*dfs).select(F.lit(name).alias("link_name"), "*")
        for name, dfs in relationships.items()
    )


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report line counts and arrival times per feed field and JSON type, flagging mapped and mixed-type fields."""
    field_stats_df = (
        get_field_types(
            read_raw(spark, source, schemas.TIMESHEET_FEED), "payload", ["arrived_at"]
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("field_name")
    )
    return field_stats_df.withColumns(
        {
            "is_mapped": F.col("field_name").isin(schemas.TIMESHEET_ENTRIES.columns),
            "is_mixed": type_count > 1,
        }
    )


def feed_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the accepted, duplicate and invalid lines in each feed file, for reporting back to the sender.

    `verdict` is "unusable" or "resent" if the file has no accepted lines, otherwise "damaged" or "clean".
    """
    file_stats_df = (
        with_rejection_reason(read_raw(spark, source, schemas.TIMESHEET_FEED))
        .groupBy("file_name")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.expr("count_if(reason is null)").alias("accepted_lines"),
            F.expr("count_if(reason = 'repeat')").alias("repeated_lines"),
            F.expr("count_if(reason != 'repeat')").alias("unusable_lines"),
        )
    )
    file_status = (
        F.when(F.expr("accepted_lines + repeated_lines = 0"), "unusable")
        .when(F.col("accepted_lines") == 0, "resent")
        .when(F.col("unusable_lines") > 0, "damaged")
        .otherwise("clean")
    )
    return file_stats_df.withColumn("verdict", file_status)
