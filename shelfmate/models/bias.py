"""Baseline model that predicts a rating as the global mean plus a user bias and an item bias."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from shelfmate.models.base import TableModel
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.locality import UserBlocks
from shelfmate.operators.solver import solve_symmetric
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, aggregate_by_keys


@dataclass(frozen=True)
class BiasModel(TableModel):
    """Holds a single-row ``mean`` table, ``(user_id, user_bias)`` and ``(item_id, item_bias)``."""

    mean: DataFrame
    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to user-item pairs. Unknown users and items have zero bias."""
        joined = lookup_join(
            lookup_join(pairs, self.users, "user_id", "left"),
            self.items,
            "item_id",
            "left",
        )
        total_bias = expr("coalesce(user_bias, 0) + coalesce(item_bias, 0)")
        return joined.select(
            *pairs.columns, (self.mean.scalar() + total_bias).alias("prediction")
        )


def fit_biases(
    ratings: DataFrame, reg_param: float = 5.0, tolerance: float = 1e-6
) -> BiasModel:
    """Fit user and item biases by least squares, with L2 regularization weight ``reg_param``.

    The optimum solves a linear system with one unknown per user and item, in which each rating
    couples its user and its item. Every bias converges to within ``tolerance`` of that optimum.
    """
    ratings = materialize(ratings)
    mean = materialize(ratings.agg(avg("rating").alias("mean")))
    blocks = UserBlocks.of(project(ratings, "user_id", "item_id"))
    # With a single block, all the work would run in one task.
    if not blocks or blocks.n_blocks == 1:
        return _solve_joint_system(ratings, mean, reg_param, tolerance)

    def solve_user_biases(residuals: DataFrame) -> DataFrame:
        bias_expr = f"sum(excess) / (count(*) + {reg_param}D)"
        return materialize(aggregate_by_keys(residuals, "user_id", user_bias=bias_expr))

    def multiply_block(slices: pa.Table, item_values: pa.Table) -> pa.Table:
        users_by_item = slices["user_id"].combine_chunks()
        item_idx = users_by_item.value_parent_indices().to_numpy()
        user_idx = users_by_item.flatten().dictionary_encode().indices.to_numpy()
        user_means = np.bincount(
            user_idx, item_values["value"].to_numpy()[item_idx]
        ) / (np.bincount(user_idx) + reg_param)
        return pa.table(
            {
                "item_id": item_values["item_id"],
                "value": -np.bincount(item_idx, user_means[user_idx]),
            }
        )

    # User biases have a closed form given the item biases, so solve only for the item biases.
    centered = ratings.withColumn("excess", col("rating") - mean.scalar())
    with_user_bias = lookup_join(centered, solve_user_biases(centered), "user_id")
    aggregations = {
        "diagonal": f"count(*) + {reg_param}D",
        "target": "sum(excess - user_bias)",
    }
    schema = f"item_id {dict(ratings.dtypes)['item_id']}, value double"
    matvec = partial(blocks.apply, multiply_block, schema=schema)
    equations = aggregate_by_keys(with_user_bias, "item_id", **aggregations)
    solution = solve_symmetric(equations, matvec, tolerance * reg_param)
    item_biases = project(solution, "item_id", item_bias="x")
    residuals = lookup_join(centered, item_biases, "item_id").withColumn(
        "excess", expr("excess - item_bias")
    )
    return BiasModel(mean, solve_user_biases(residuals), item_biases)


def _solve_joint_system(
    ratings: DataFrame, mean: DataFrame, reg_param: float, tolerance: float
) -> BiasModel:
    """Solve for all biases jointly. Shuffles every rating per iteration, but handles any user skew."""
    edges = ratings.selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, id, other_id)",
        "rating",
    )
    centered = edges.withColumn("excess", col("rating") - mean.scalar())
    equations = aggregate_by_keys(
        centered,
        "is_user",
        "id",
        diagonal=f"count(*) + {reg_param}D",
        target="sum(excess)",
    )

    def send_to_neighbors(biases: DataFrame) -> DataFrame:
        messages = lookup_join(edges, biases, ["is_user", "id"])
        return messages.selectExpr("NOT is_user AS is_user", "other_id AS id", "value")

    biases = solve_symmetric(equations, send_to_neighbors, tolerance * reg_param)
    return BiasModel(
        mean,
        biases.filter("is_user").selectExpr("id AS user_id", "x AS user_bias"),
        biases.filter("NOT is_user").selectExpr("id AS item_id", "x AS item_bias"),
    )
