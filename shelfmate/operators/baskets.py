"""Market basket analysis on orders. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, desc, isnull

from shelfmate.operators.joins import fan_out_partitions, fits_broadcast, lookup_join
from shelfmate.operators.pairs import frequent_itemsets, top_partners
from shelfmate.operators.vectors import pack_vectors
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import materialize


def to_basket_members(orders: DataFrame) -> DataFrame:
    """Project order rows to ``(group_id, item_id)``, dropping nulls but keeping duplicates."""
    return orders.selectExpr("order_id AS group_id", "product_key AS item_id").dropna()


def baskets(orders: DataFrame) -> DataFrame:
    """Deduplicate order rows to one row per basket and product."""
    return materialize(to_basket_members(orders).distinct())


def rank_bought_together(
    orders: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the ``k`` products most often bought together with each product, with their names."""
    partners = top_partners(to_basket_members(orders), k)
    names = materialize(products.selectExpr("product_key AS other_item_id", "name"))
    if not fits_broadcast(names):
        partners = materialize(partners)
    return lookup_join(partners, names, "other_item_id", "left").selectExpr(
        "item_id AS product_key",
        "rank",
        "other_item_id AS other_product_key",
        "name AS other_name",
        "n_groups AS n_orders",
    )


def suggest_basket_items(orders: DataFrame, n_partners: int = 10) -> DataFrame:
    """Suggest the highest-scoring product that each order does not already contain.

    Candidates are the top ``n_partners`` co-occurring products of each product in the basket,
    scored by the sum of their co-occurrence counts.
    """
    members = baskets(orders)
    # Pack each product's partners into one row, and explode them only in the aggregating task.
    array_columns = {"other_item_id": "others", "n_groups": "counts"}
    partner_lists = materialize(
        pack_vectors(top_partners(members, n_partners), "item_id", array_columns)
    )
    partitioning = fan_out_partitions(members), "group_id"
    if fits_broadcast(partner_lists):
        joined = lookup_join(
            members.repartition(*partitioning), partner_lists, "item_id"
        )
    else:
        joined = lookup_join(members, partner_lists, "item_id").repartition(
            *partitioning
        )
    # Append each product to its own list with a null count, to flag it as already in the basket.
    explode_expr = "inline(arrays_zip(array_append(others, item_id), counts)) AS (other_item_id, n_groups)"
    candidates = (
        joined.selectExpr("group_id", explode_expr)
        .groupBy("group_id", "other_item_id")
        .agg(
            F.sum("n_groups").alias("score"), bool_or(isnull("n_groups")).alias("held")
        )
        .filter(~col("held"))
    )
    best = top_k(candidates, "group_id", [desc("score"), asc("other_item_id")], 1)
    return best.selectExpr(
        "group_id AS order_id", "other_item_id AS product_key", "score"
    )


def find_frequent_itemsets(
    orders: DataFrame, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all sets of two to ``max_size`` products that occur in at least ``min_orders`` baskets."""
    return frequent_itemsets(baskets(orders), min_orders, max_size).selectExpr(
        "item_ids AS product_keys",
        "size(item_ids) AS n_products",
        "n_groups AS n_orders",
    )
