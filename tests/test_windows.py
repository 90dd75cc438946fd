"""Distributed window and ranking operators match the single-task windows they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, xxhash64

from shelfmate.operators.windows import (
    global_rank,
    hash_sample,
    top_k,
    with_preceding_aggregate,
)
from tests.helpers import rows


def make_skewed_df(session):
    return session.range(400).selectExpr(
        "if(id % 3 = 0, id % 50, id % 2) AS key",
        "if(id < 200, id - 100, 9007199254740000 + id * 7) AS position",
        "if(id % 5 = 0 OR id BETWEEN 100 AND 180, NULL, hash(id) % 100) AS value",
    )


@pytest.mark.parametrize("how", ["max", "sum"])
def test_with_preceding_aggregate_matches_native_window(session, how):
    df = make_skewed_df(session)
    window = Window.partitionBy("key").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    actual = with_preceding_aggregate(
        df, "key", "position", how, col("value"), "before"
    )
    assert rows(actual) == rows(
        df.withColumn("before", getattr(F, how)("value").over(window))
    )


def test_global_rank_numbers_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_skewed_df(session)
    order_by = [desc("key"), asc("position")]
    expected = df.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert rows(global_rank(df, order_by, "n")) == rows(expected)
    assert global_rank(df.limit(0), order_by, "n").count() == 0


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    top_k(make_skewed_df(spark), "key", [desc("position")], 3).explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange"
    )
    assert (
        "WindowGroupLimit" in post_shuffle_plan
        and "WindowGroupLimit" in pre_shuffle_plan
    )


def test_hash_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    ids_df = spark.range(5000)
    expected = ids_df.orderBy(xxhash64("id")).take(40)
    assert (
        hash_sample(ids_df.union(ids_df).repartition(7), "id", 40).collect() == expected
    )
