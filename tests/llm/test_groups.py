"""Test group totals and prefix sums on skewed data against a pure Python reference."""

from collections import Counter

from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from hooptrace.llm.groups import with_exclusive_prefix_sum
from hooptrace.operators.skew import with_group_totals
from hooptrace.storage import stage
from tests.support import session_settings

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_rows(spark):
    return spark.range(3000).select(
        "id", expr("if(id % 2 = 0, -1, id % 50)").alias("group")
    )


def assert_balanced_partitions(rows):
    partition_counts = Counter(row.task for row in rows if row.group == -1)
    assert max(partition_counts.values()) < 0.4 * partition_counts.total()


def test_group_totals_annotate_every_row_without_partition_skew(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        totals_df = with_group_totals(
            skewed_rows(spark), ["group"], [count("*").alias("n")], ["id"]
        )
        rows = totals_df.withColumn("task", spark_partition_id()).collect()
    group_sizes = Counter(row.group for row in rows)
    assert len(rows) == 3000 and all(row.n == group_sizes[row.group] for row in rows)
    assert_balanced_partitions(rows)


def test_group_totals_do_not_broadcast_rows_exploded_from_small_file(spark, capsys):
    exploded_df = stage(spark.range(100)).withColumn(
        "group", explode(sequence(lit(0), "id"))
    )
    totals_df = with_group_totals(
        exploded_df, ["group"], [count("*").alias("n")], ["id"]
    )
    assert Counter(row.n + row.group for row in totals_df.collect()) == {100: 5050}
    totals_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_prefix_sum_orders_by_priority_hash_and_tiebreaker(spark):
    input_df = skewed_rows(spark).withColumns(
        {"urgency": col("id") % 3, "draw": xxhash64(col("id") % 700)}
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        totals_df = with_exclusive_prefix_sum(
            input_df, ["group"], col("id"), col("draw"), ["id"], priority=["urgency"]
        )
        rows = totals_df.withColumn("task", spark_partition_id()).collect()
    running_totals = Counter()
    for row in sorted(rows, key=lambda row: (row.urgency, row.draw, row.id)):
        assert row.before == running_totals[row.group]
        running_totals[row.group] += row.id
    assert_balanced_partitions(rows)
