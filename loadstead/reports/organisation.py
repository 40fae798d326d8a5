"""Reports on the current reporting hierarchy, team hours and approver coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import folded, amount_or_zero, read_quantity
from loadstead.operators.extracts import latest_extract
from loadstead.operators.hierarchy import resolve_chains, roll_up_totals
from loadstead.operators.joins import salted_lookup_join
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import MEMBER_LIST
from loadstead.sources.raw import read_current_entries, read_raw


def build_reporting_lines(members_df: DataFrame) -> DataFrame:
    """Return each login as `node` and its manager as `parent`, null unless `reports_to` matches another member."""
    nodes_df = (
        members_df.filter("member_identifier != ''")
        .groupBy(F.col("member_identifier").alias("node"))
        .agg(F.max("reports_to").alias("reports_to"))
    )
    parent_lookup_df = nodes_df.selectExpr("node as reports_to", "node as parent")
    edges_df = salted_lookup_join(
        nodes_df, parent_lookup_df, ["reports_to"], probed=members_df
    )
    return edges_df.selectExpr("node", "nullif(parent, node) as parent")


def _read_current_reporting_lines(spark: SparkSession, source: str) -> DataFrame:
    return build_reporting_lines(latest_extract(read_raw(spark, source, MEMBER_LIST)))


def member_reporting_chain(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each member's top-level manager and depth, flagging members in or below a reporting cycle."""
    chains_df = resolve_chains(_read_current_reporting_lines(spark, source))
    return chains_df.withColumnsRenamed(
        {
            "node": "member_identifier",
            "parent": "manager_identifier",
            "top": "top_identifier",
        }
    )


def manager_team_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return each member's own hours, team size and team hours.

    A team includes the member and all of their direct and indirect reports.
    """
    hours_df = (
        read_current_entries(spark, source)
        .groupBy(F.col("member_identifier").alias("node"))
        .agg(F.sum(read_quantity("hours")).alias("hours"))
    )
    members_df = (
        _read_current_reporting_lines(spark, source)
        .join(hours_df, "node", "left")
        .select(
            "node",
            "parent",
            amount_or_zero("hours").alias("own_hours"),
            F.lit(1).cast("bigint").alias("headcount"),
        )
    )
    teams_df = roll_up_totals(
        members_df, {"team_size": "headcount", "team_hours": "own_hours"}
    )
    return teams_df.selectExpr(
        "node as member_identifier", "own_hours", "team_size", "team_hours"
    )


def approver_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find active members who may lack a valid time or expense approver, one row per `member_recid` and approval type.

    `problem` is "missing", "self" (the member's own login), "unknown" (not in the member list), "inactive" (all records
    with that login are inactive) or "unknown_state" (none is active and at least one flag cannot be parsed). If a member
    has conflicting active rows, the one that sorts highest by login and approvers is used.
    """
    state = F.when(folded("inactive") == "false", "active").when(
        folded("inactive") == "true", "inactive"
    )
    members_df = latest_extract(read_raw(spark, source, MEMBER_LIST)).withColumn(
        "state", state
    )
    order_columns = ["member_identifier", "time_approver", "exp_approver"]
    active_members_df = get_latest_rows(
        members_df.filter("state = 'active'"), ["member_recid"], order_columns
    )
    assignments_df = active_members_df.withColumnsRenamed(
        {"time_approver": "time", "exp_approver": "expenses"}
    ).unpivot(
        ["member_recid", "member_identifier"],
        ["time", "expenses"],
        "approval_of",
        "approver",
    )
    approvers_df = members_df.groupBy(F.col("member_identifier").alias("approver")).agg(
        F.expr("bool_or(state <=> 'active') as is_active"),
        F.expr("bool_or(state is null) as is_unreadable"),
    )
    problem = (
        F.when(F.expr("coalesce(approver, '') = ''"), "missing")
        .when(F.expr("approver = member_identifier"), "self")
        .when(F.col("is_active").isNull(), "unknown")
        .when(~F.col("is_active") & F.col("is_unreadable"), "unknown_state")
        .when(~F.col("is_active"), "inactive")
    )
    classified_df = salted_lookup_join(
        assignments_df, approvers_df, ["approver"]
    ).select(*assignments_df.columns, problem.alias("problem"))
    return classified_df.filter("problem is not null")
