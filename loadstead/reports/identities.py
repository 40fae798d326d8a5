"""Entity resolution: identify the names and records that refer to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.names import normal_name
from loadstead.functions.text import folded
from loadstead.operators.components import connected_components
from loadstead.operators.frames import union_by_name
from loadstead.operators.fuzzy import find_closest_owners
from loadstead.operators.joins import salted_lookup_join
from loadstead.schemas import MEMBER_LIST, PROJECT_TIME
from loadstead.session import run_concurrently
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import materialize


def member_name_matching(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy match project time names to members, ignoring case and word order and allowing a one-character typo.

    `member_recid` is populated only if exactly one member is the closest match.
    """
    input_names_df = (
        read_raw(spark, source, PROJECT_TIME).select("member_name").dropna().distinct()
    )
    members_df = read_raw(spark, source, MEMBER_LIST).selectExpr(
        "member_recid", "concat_ws(' ', first_name, last_name) as name"
    )
    normalized_dfs = [
        input_names_df.withColumn("form", normal_name("member_name")),
        members_df.distinct()
        .select(normal_name("name").alias("form"), F.col("member_recid").alias("owner"))
        .distinct(),
    ]
    names_df, candidates_df = run_concurrently(
        spark, lambda df: materialize(df, "names"), normalized_dfs
    )
    matches_df = find_closest_owners(
        names_df.filter("form != ''"), candidates_df.filter("form != ''")
    )
    return salted_lookup_join(names_df, matches_df, ["form"]).selectExpr(
        "member_name",
        "distance",
        "coalesce(candidates, 0) as candidate_count",
        "owner as member_recid",
    )


def member_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group member records into connected components by shared login, to find recreated and reassigned accounts.

    Each record gets one edge per login, to the lowest `member_recid` with that login, which avoids all-pairs edges.
    """
    login = F.nullif(folded("member_identifier"), F.lit("")).alias("login")
    logins_df = materialize(
        read_raw(spark, source, MEMBER_LIST).select("member_recid", login).distinct(),
        "logins",
    )
    min_ids_df = (
        logins_df.dropna().groupBy("login").agg(F.min("member_recid").alias("holder"))
    )
    edges_df = salted_lookup_join(logins_df.dropna(), min_ids_df, ["login"]).select(
        "member_recid", "holder"
    )
    components_df = connected_components(edges_df).toDF("member_recid", "group_id")

    # Count each login only on its lowest `member_recid` to avoid double counting in the group totals.
    records_df = (
        union_by_name(
            [
                logins_df.select("member_recid"),
                min_ids_df.selectExpr("holder as member_recid", "login"),
            ]
        )
        .groupBy("member_recid")
        .agg(F.count("login").alias("logins"))
        .join(components_df, "member_recid", "left")
        .withColumn("group_id", F.coalesce("group_id", "member_recid"))
    )
    group_sizes_df = records_df.groupBy("group_id").agg(
        F.count("*").alias("record_count"), F.sum("logins").alias("login_count")
    )
    return salted_lookup_join(
        records_df.drop("logins"), group_sizes_df, ["group_id"], probed=components_df
    )
