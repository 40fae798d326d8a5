from itertools import accumulate

from pyspark.sql import functions as F

from loadstead.llm.frames import salted_left_join, deduplicate_by_id, with_running_sums
from loadstead.operators.frames import create_small_df
from tests.llm.corpus import documents
from tests.support import assert_same_rows, settings


def test_deduplicates_by_id_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "no id")]
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, None)])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "case when id >= 30 then 'hot' when id > 0 then string(id) end as key"
    )
    lookup_df = create_small_df(
        spark, [("hot", 1), ("7", 2), (None, 3), ("unused", 4)], "key string, value int"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        rows = (
            salted_left_join(df, lookup_df, ["key"], ["id"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert {row.id: row.value for row in rows} == {
        n: 1 if n >= 30 else {0: 3, 7: 2}.get(n) for n in range(3000)
    }
    assert (
        len(rows) == 3000 and len({row.task for row in rows if row.key == "hot"}) >= 4
    )


def test_running_sums_accumulate_across_blocks(spark, as_if_large):
    df = spark.range(4000).selectExpr(
        "id", "if(id % 10 = 0, null, 'large') as part", "id % 7 as value"
    )
    rows = with_running_sums(df, ["id"], ["part"], total="value").collect()
    for partition_key in (None, "large"):
        partition_rows = sorted(row for row in rows if row.part == partition_key)
        assert [row.total for row in partition_rows] == list(
            accumulate(row.value for row in partition_rows)
        )
