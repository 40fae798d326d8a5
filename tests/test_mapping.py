import pytest
from pyspark.errors import NumberFormatException

from loadstead.operators.mapping import MissingColumnsError, apply_mapping
from loadstead.plans.ace_report import (
    SOURCES,
    configuration_report,
    read_configurations,
)
from loadstead.schemas import MEMBER_LIST, Field
from loadstead.sources.raw import read_raw, register_views
from tests.support import assert_same_rows


@pytest.fixture
def raw(spark):
    return spark.sql(
        "select * from values ('7', map('k', 1), 'x'), ('seven', null, 'y') as t(Count, details, unlisted)"
    )


def test_mapping_reorders_renames_casts_and_drops_columns(raw):
    mapped_df = apply_mapping(
        raw,
        [Field("details", "json", "string"), Field("count", "n", "bigint")],
        on_error="null",
    )
    assert mapped_df.dtypes == [("json", "string"), ("n", "bigint")]
    assert_same_rows(mapped_df, [('{"k":1}', 7), (None, None)])


def test_invalid_cast_raises_by_default(raw):
    with pytest.raises(NumberFormatException):
        apply_mapping(raw, [Field("count", "n", "bigint")]).collect()


def test_missing_column_raises(raw):
    with pytest.raises(MissingColumnsError, match="absent"):
        apply_mapping(raw, [Field("absent", "absent", "string")])


def test_reads_catalog_database_as_source(spark, awkward):
    folder_df = read_raw(spark, awkward, MEMBER_LIST)
    spark.sql("create database raw_zone")
    folder_df.selectExpr(
        "1 as unlisted", *reversed(folder_df.columns)
    ).write.saveAsTable("raw_zone.member_list")
    assert_same_rows(read_raw(spark, "catalog:raw_zone", MEMBER_LIST), folder_df)


def test_configuration_report_matches_sql_left_join(spark, awkward):
    register_views({table.name: read_raw(spark, awkward, table) for table in SOURCES})
    expected_df = spark.sql(
        """select config_id, dash_config_name, site_id, site_name, status, additional_data, question, answer,
            config_type, extracted_at
        from configurations left join configuration_questions using (config_id, config_type, extracted_at)
        where config_type in ('ACE', 'ace')"""
    )
    assert_same_rows(
        configuration_report(
            *read_configurations(spark, awkward), types=["ACE", "ace"]
        ),
        expected_df,
    )
