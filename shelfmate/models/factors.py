"""Rating prediction from biases and latent factors, fitted by alternating least squares (ALS).

The normal equations of each user or item are plain sums, so Spark aggregates them before the
shuffle and a popular item needs no more memory than any other. MLlib's ALS would hold all of that
item's ratings in one task, has no bias terms, and supports only 32-bit ids.

Ratings are stored once, in blocks that group users with similar items and never split a user. Each
sweep solves a block's users locally for all models, so only item data is shuffled. If a user has
too many ratings for one block, both sides fall back to Spark aggregations, with one row per rating
and model.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    posexplode,
    signum,
    sqrt,
    struct,
    transform,
    when,
)

from shelfmate.functions import dense, sweeps
from shelfmate.functions.keys import hash_bucket, hash_fraction
from shelfmate.models.base import TableModel
from shelfmate.operators.joins import fan_out_partitions, join_one_to_one, lookup_join
from shelfmate.operators.locality import UserBlocks
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.session import MATRIX_TILE_ENTRIES
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import project


class Hyperparameters(NamedTuple):
    """The number of latent factors, and the L2 penalty on the factors and biases."""

    dimension: int = 4
    regularisation: float = 2.0


DEFAULT_GRID = [
    Hyperparameters(dimension, penalty)
    for dimension in (2, 4)
    for penalty in (1.0, 2.0, 5.0)
]


@dataclass(frozen=True)
class FactorModel(TableModel):
    """One or more numbered models: their ``means``, and a ``vector`` per model and user or item.

    The first entry of a vector is the bias, and the rest are the latent factors.
    """

    means: DataFrame
    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to user-item pairs, using their ``model`` column or else model 0.

        Unknown users and items contribute zero bias and factors, so the result is always finite.
        """
        rows = pairs if "model" in pairs.columns else pairs.withColumn("model", lit(0))
        means = self.means.selectExpr(
            "map_from_entries(collect_list(struct(model, mean)))"
        )
        rows = rows.withColumn("mean", means.scalar()[col("model")])
        for vectors, key, name in (
            (self.users, "user_id", "u"),
            (self.items, "item_id", "v"),
        ):
            rows = lookup_join(
                rows, vectors.withColumnRenamed("vector", name), ["model", key], "left"
            )
        dot_product = "aggregate(slice(zip_with(u, v, (a, b) -> a * b), 2, size(u)), 0D, (s, x) -> s + x)"
        prediction = (
            f"mean + coalesce(u[0], 0) + coalesce(v[0], 0) + coalesce({dot_product}, 0)"
        )
        return rows.select(*pairs.columns, expr(prediction).alias("prediction"))


def fit_factors(
    ratings: DataFrame, params: Hyperparameters = Hyperparameters(), n_sweeps: int = 4
) -> FactorModel:
    """Fit a single factor model to the ratings."""
    _validate_hyperparameters([params], n_sweeps)
    ratings = materialize(ratings)
    blocks = UserBlocks.of(
        project(ratings, *USER_ITEM_KEY, rating="double(rating)", fold="0")
    )
    if not blocks:
        return _fit_models_jointly(
            ratings.withColumn("model", lit(0)), [params], n_sweeps
        )
    means = materialize(
        ratings.selectExpr("0 AS model", "coalesce(avg(rating), 0D) AS mean")
    )
    trials = [
        sweeps.Trial(
            1 + params.dimension, params.regularisation, means.first().mean, -1
        )
    ]
    previous_items, items = _run_block_sweeps(blocks, trials, n_sweeps)
    schema = f"user_id {dict(ratings.dtypes)['user_id']}, vector array<double>"
    users = materialize(
        blocks.apply(
            partial(sweeps.user_vectors, trials=trials), previous_items, schema
        )
    )
    items = project(items, "0 AS model", "item_id", vector="values")
    return FactorModel(means, project(users, "0 AS model", "*"), items)


def cross_validate(
    ratings: DataFrame,
    grid: Sequence[Hyperparameters] = DEFAULT_GRID,
    n_folds: int = 3,
    n_sweeps: int = 4,
) -> DataFrame:
    """Return the ``rmse`` of each hyperparameter setting over ``n_ratings`` held-out ratings.

    Each combination of setting and fold is a separate model, and all are fitted in the same passes.
    """
    model_params = [params for params in grid for _ in range(n_folds)]
    _validate_hyperparameters(model_params, n_sweeps)
    ratings = materialize(ratings)
    fold = f"int(pmod(xxhash64(user_id, item_id), {n_folds}))"
    with_folds = project(ratings, *USER_ITEM_KEY, rating="double(rating)", fold=fold)
    if blocks := UserBlocks.of(with_folds):
        means = (
            f"coalesce(avg(if(fold = {n}, NULL, rating)), 0D)" for n in range(n_folds)
        )
        means = list(enumerate(with_folds.selectExpr(*means).first()))
        trials = [
            sweeps.Trial(1 + d, penalty, mean, n)
            for d, penalty in grid
            for n, mean in means
        ]
        previous_items, items = _run_block_sweeps(blocks, trials, n_sweeps)
        final_items = project(items, "item_id", final="values")
        item_vectors = materialize(
            join_one_to_one(previous_items, final_items, "item_id")
        )
        schema = "model bigint, n bigint, squares double"
        errors = blocks.apply(
            partial(sweeps.fold_errors, trials=trials), item_vectors, schema
        )
    else:
        repartitioned = with_folds.repartitionByRange(
            fan_out_partitions(ratings), *USER_ITEM_KEY
        )
        replicated = repartitioned.selectExpr(
            "*", f"explode(sequence(0, {len(model_params) - 1})) AS model"
        )
        is_held_out = col("fold") == lit(list(range(n_folds)) * len(grid))[col("model")]
        fitted = _fit_models_jointly(
            replicated.filter(~is_held_out), model_params, n_sweeps
        )
        predictions = fitted.predict(replicated.filter(is_held_out))
        errors = predictions.selectExpr(
            "model", "1L n", "pow(prediction - rating, 2) squares"
        )
    return errors.groupBy(
        *(
            _hyperparameter_column(model_params, name)
            for name in Hyperparameters._fields
        )
    ).agg(
        F.sum("n").alias("n_ratings"), sqrt(F.sum("squares") / F.sum("n")).alias("rmse")
    )


def tune_factors(
    ratings: DataFrame, grid: Sequence[Hyperparameters] = DEFAULT_GRID, n_folds: int = 3
) -> tuple[FactorModel, DataFrame]:
    """Run a grid search and refit the best hyperparameters on all ratings.

    Also returns the cross-validation results, with the best setting flagged as ``chosen``.
    """
    ratings = materialize(ratings)
    cv_results = materialize(cross_validate(ratings, grid, n_folds))
    best_row = (
        cv_results.orderBy("rmse", *Hyperparameters._fields)
        .select(*Hyperparameters._fields)
        .first()
    )
    best_params = Hyperparameters(*best_row) if best_row else grid[0]
    is_chosen = struct(*Hyperparameters._fields) == struct(*map(lit, best_params))
    return fit_factors(ratings, best_params), cv_results.withColumn("chosen", is_chosen)


def _hyperparameter_column(
    model_params: Sequence[Hyperparameters], name: str
) -> Column:
    return lit([getattr(params, name) for params in model_params])[col("model")].alias(
        name
    )


def _validate_hyperparameters(
    model_params: Sequence[Hyperparameters], n_sweeps: int
) -> None:
    if n_sweeps < 1 or min(params.regularisation for params in model_params) <= 0:
        raise ValueError("n_sweeps and regularisation must be positive")


def _run_block_sweeps(
    blocks: UserBlocks, trials: Sequence[sweeps.Trial], n_sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Run the ALS sweeps and return the item ``values`` from before and after the last one.

    The user vectors are solved from the earlier of the two.
    """

    def merge_partials(partials: pa.Table) -> pa.Table:
        return sweeps.merge_and_solve_items(partials, trials)

    vector_indices = lit([n for trial in trials for n in range(trial.width)])
    initial_values = transform(
        vector_indices, lambda n: (hash_fraction("item_id", n) - 0.5) * signum(n)
    )
    items = materialize(
        blocks.stock.select("item_id").distinct().withColumn("values", initial_values)
    )
    key_schema = f"item_id {dict(items.dtypes)['item_id']}"
    schema = f"{key_schema}, whole boolean, values array<double>"
    for _ in range(n_sweeps):
        updates = blocks.apply(partial(sweeps.sweep, trials=trials), items, schema)
        updates, metrics = materialize_with_metrics(
            updates, {"n_shared": "sum(if(whole, 0, size(values)))"}
        )
        previous_items = items
        items = project(updates, "item_id", "values")
        if metrics["n_shared"]:
            n_buckets = math.ceil(
                metrics["n_shared"] / MATRIX_TILE_ENTRIES.get(items.sparkSession)
            )
            partials = updates.filter("NOT whole").withColumn(
                "lot", hash_bucket(n_buckets, "item_id")
            )
            buckets = partials.repartitionById(n_buckets, "lot").groupBy("lot")
            merged = buckets.applyInArrow(
                merge_partials, f"{key_schema}, values array<double>"
            )
            items = materialize(updates.filter("whole").drop("whole").union(merged))
    return previous_items, items


def _fit_models_jointly(
    ratings: DataFrame, model_params: Sequence[Hyperparameters], n_sweeps: int
) -> FactorModel:
    """Fit a model with ``model_params[n]`` to the ratings whose ``model`` column is ``n``."""
    ratings, means = materialize_with_metrics(
        ratings.select("model", "user_id", "item_id", "rating"),
        {
            str(n): f"avg(if(model = {n}, rating, NULL))"
            for n in range(len(model_params))
        },
    )
    means = [means[str(n)] or 0.0 for n in range(len(model_params))]
    centred = ratings.withColumn("rating", col("rating") - lit(means)[col("model")])
    width = 1 + max(params.dimension for params in model_params)
    items = _init_item_factors(ratings, model_params, width)
    penalties = np.array([params.regularisation for params in model_params])
    for _ in range(n_sweeps):
        users = _solve_least_squares(centred, "user_id", items, penalties, width)
        items = _solve_least_squares(centred, "item_id", users, penalties, width)
    means_df = ratings.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(means))
    )
    return FactorModel(means_df.toDF("model", "mean"), users, items)


def _init_item_factors(
    ratings: DataFrame, model_params: Sequence[Hyperparameters], width: int
) -> DataFrame:
    """Initialise item vectors by hashing. Entries beyond a model's dimension start and stay zero."""
    dimension = _hyperparameter_column(model_params, "dimension")
    vector = transform(
        lit(list(range(width))),
        lambda n: when(
            n.between(1, dimension), hash_fraction("item_id", n) - 0.5
        ).otherwise(0),
    )
    return ratings.select("model", "item_id").distinct().withColumn("vector", vector)


def _solve_least_squares(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    penalties: np.ndarray,
    width: int,
) -> DataFrame:
    """Solve the regularised normal equations for each ``key``, holding the other side fixed."""
    features = ["1D", *(f"vector[{n}]" for n in range(1, width))]
    upper = np.triu_indices(width)
    products = ", ".join(f"sum({features[a]} * {features[b]})" for a, b in zip(*upper))
    targets = ", ".join(
        f"sum({feature} * (rating - vector[0]))" for feature in features
    )

    @arrow_udf("array<double>")
    def solve(model: pa.Array, products: pa.Array, targets: pa.Array) -> pa.Array:
        systems = np.empty((len(model), width, width))
        systems[:, *upper] = systems[:, *upper[::-1]] = dense.to_matrix(
            products, len(upper[0])
        )
        systems += penalties[model.to_numpy(), None, None] * np.eye(width)
        solutions = np.linalg.solve(
            systems, dense.to_matrix(targets, width)[:, :, None]
        )
        return dense.to_lists(solutions[:, :, 0])

    return materialize(
        lookup_join(ratings, fixed_factors, fixed_factors.columns[:2])
        .groupBy("model", key)
        .agg(
            expr(f"array({products}) AS products"), expr(f"array({targets}) AS targets")
        )
        .select("model", key, solve("model", "products", "targets").alias("vector"))
    )
