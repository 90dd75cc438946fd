"""Test that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfmate.operators.joins import (
    fits_broadcast,
    semi_join,
    lookup_join,
    many_to_many_join,
)
from shelfmate.session import BROADCAST_BYTES
from tests.helpers import rows, table

FACT_ROWS = (
    [(1, "copy")] * 200 + [(None, "no key")] * 100 + [(n, f"row {n}") for n in range(8)]
)
DIMENSION_ROWS = [(1, "one"), (2, "two"), (2, "deux"), (None, "nobody"), (99, "unused")]


def max_partition_fraction(df):
    sizes = df.groupBy(spark_partition_id().alias("task")).count().collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(session, how):
    fact_df = table(session, FACT_ROWS, "key int, note string")
    dim_df = table(session, DIMENSION_ROWS, "key int, name string")
    assert rows(lookup_join(fact_df, dim_df, "key", how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_join_rejects_join_types_unsafe_for_replication(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_many_to_many_join_matches_plain_join(session):
    left = table(
        session,
        [(n % 3 and 1, n % 7) for n in range(60)] + [(None, 0)],
        "key int, a int",
    )
    right = table(
        session, [(n % 4 and 1, n) for n in range(40)] + [(None, 0)], "key int, b int"
    )
    assert rows(many_to_many_join(left, right, "key", "a")) == rows(
        left.join(right, "key")
    )


def test_many_to_many_join_distributes_single_key_across_partitions(session):
    left = session.range(200).selectExpr("id DIV 200 AS key", "id AS a")
    right = session.range(200).selectExpr("id DIV 200 AS key", "id AS b")
    assert max_partition_fraction(many_to_many_join(left, right, "key", "a")) < 0.3


def test_lookup_join_distributes_hot_key_across_partitions(cramped):
    fact_df = cramped.range(3000).selectExpr("if(id < 2500, 1, id) AS key", "id")
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert (
            max_partition_fraction(
                lookup_join(fact_df, cramped.range(3000).toDF("key"), "key")
            )
            < 0.3
        )
    finally:
        cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_semi_join_ignores_duplicate_keys_and_preserves_column_order(session):
    fact_df = table(session, [("a", 1), ("b", 2), ("c", None)], "note string, key int")
    keys_df = table(session, [(1,)] * 20 + [(None,)], "key int")
    assert rows(semi_join(fact_df, keys_df)) == {("a", 1): 1}


def test_large_values_count_towards_broadcast_limit(spark):
    oversized_length = BROADCAST_BYTES.default // 4
    assert fits_broadcast(spark.range(5).selectExpr("string(id) AS text"))
    assert not fits_broadcast(
        spark.range(5).selectExpr(f"repeat(id, {oversized_length}) AS text")
    )
    assert not fits_broadcast(
        spark.range(5).selectExpr(f"struct(repeat(id, {oversized_length})) AS box")
    )
