"""A sparse rule ensemble (Friedman and Popescu, 2008) that scores rows natively in Spark.

Shallow boosted trees generate candidate rules: each path from a root is a conjunction of threshold
conditions. Lasso logistic regression selects a sparse subset, compiled into one column expression.
"""

import json
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

N_THRESHOLDS = 127
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.3
# Fraction of rows and features sampled per tree, so that the trees generate diverse rules.
SUBSAMPLE_FRACTION = 0.6
# Lasso convergence tolerances for the largest weight update and for the decrease in loss.
WEIGHT_TOLERANCE = 1e-3
LOSS_TOLERANCE = 1e-6


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are the intercept plus the weights of the rules a row satisfies."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Compile the model into built-in Spark expressions over a struct of features."""
        rules = self.weights.items()
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in rules
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        data = json.loads(text)
        weights = {
            tuple(Condition(*fields) for fields in rule): w for rule, w in data["rules"]
        }
        return cls(data["intercept"], weights)


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
    penalty: float = 0.03,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, with an L1 strength of ``penalty * sqrt(n_rows)``.

    Unless both classes are present, the model predicts the smoothed base rate (0.5 with no rows).
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match identical or complementary row sets, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_tree_rules(features, labels, prior, n_trees, max_depth, seed), key=len
    ):
        mask = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(unique_rules.values())
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = fit_lasso_logistic(
        design, labels, penalty * np.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise the logistic loss plus an L1 penalty of ``cost`` on all weights but the first.

    ``design`` has one boolean row per term. Each Newton step builds an active set from the nonzero
    terms and the top KKT violators, then solves their weighted lasso by coordinate descent.
    """
    penalties = np.append(0, np.full(len(design) - 1, cost))
    weights, margins = np.zeros(len(design)), np.zeros(len(labels))

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalties @ np.abs(
            weights
        )

    while True:
        probs = _sigmoid(margins)
        residuals = labels - probs
        neg_gradient = np.array([residuals @ term for term in design])
        candidates = np.argsort(penalties - np.abs(neg_gradient), kind="stable")[:16]
        active = np.union1d(np.flatnonzero(weights), [0, *candidates])
        terms = design[active].astype(float)
        hessian = (terms * np.maximum(probs * (1 - probs), 1e-6)) @ terms.T
        step = np.zeros(len(design))
        step[active] = _coordinate_descent(
            hessian, neg_gradient[active], weights[active], penalties[active]
        )
        margin_step = step[active] @ terms
        prev_loss = loss(weights, margins)
        while (new_loss := loss(weights + step, margins + margin_step)) > prev_loss:
            step, margin_step = step / 2, margin_step / 2
        weights, margins = weights + step, margins + margin_step
        if prev_loss - new_loss <= LOSS_TOLERANCE * len(labels):
            return weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from ``initial_weights`` that minimises an L1-penalised quadratic."""
    weights = initial_weights.tolist()
    neg_gradient = neg_gradient.copy()
    max_delta = np.inf
    hessian_diag = hessian.diagonal().tolist()
    thresholds = penalties.tolist()
    while max_delta > WEIGHT_TOLERANCE:
        max_delta = 0.0
        for j, (curvature, threshold) in enumerate(zip(hessian_diag, thresholds)):
            rho = neg_gradient.item(j) + curvature * weights[j]
            new_weight = (rho - min(max(rho, -threshold), threshold)) / curvature
            if delta := new_weight - weights[j]:
                neg_gradient -= delta * hessian[j]
                weights[j], max_delta = new_weight, max(max_delta, abs(delta))
    return np.array(weights) - initial_weights


def _generate_tree_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit boosted trees on the logistic loss and yield the path to each non-root node as a rule."""
    quantiles = np.linspace(0, 1, N_THRESHOLDS + 2)[1:-1]
    bins = {
        name: np.quantile(x, quantiles).searchsorted(x) for name, x in features.items()
    }
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        in_sample = rng.random(len(labels)) < SUBSAMPLE_FRACTION
        grad_stats = np.array(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        feature_names = rng.permutation(list(features))[
            : 1 + int(SUBSAMPLE_FRACTION * len(features))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        for path, rows in nodes:
            sample = rows[in_sample[rows]]
            at_max_depth = len(path) == max_depth
            split = (
                None
                if at_max_depth
                else _find_best_split(features, bins, feature_names, sample, grad_stats)
            )
            if split is None:
                residual_sum, hessian_sum, _ = grad_stats[:, sample].sum(axis=1)
                margins[rows] += LEARNING_RATE * residual_sum / (hessian_sum + 1)
                continue
            above = features[split.feature][rows] > split.threshold
            nodes.append(((*path, split), rows[above]))
            nodes.append(((*path, split._replace(above=False)), rows[~above]))
        # Keep only the last condition per feature and direction, since it is the tightest.
        for path, _ in nodes[1:]:
            yield tuple(
                sorted({(cond.feature, cond.above): cond for cond in path}.values())
            )


def _find_best_split(
    features: dict[str, np.ndarray],
    bins: dict[str, np.ndarray],
    feature_names: Sequence[str],
    rows: np.ndarray,
    grad_stats: np.ndarray,
) -> Condition | None:
    """Find the split with the highest gain, placing its threshold midway between adjacent values."""
    best_gain, best_split, grad_stats = 1e-3, None, grad_stats[:, rows]
    for name in feature_names:
        binned = bins[name][rows]
        left = np.cumsum(
            [np.bincount(binned, stat, N_THRESHOLDS + 1) for stat in grad_stats], axis=1
        )
        right = left[:, -1:] - left
        scores = np.square(left[0]) / (left[1] + 1) + np.square(right[0]) / (
            right[1] + 1
        )
        gains = np.where(
            np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS, scores - scores[-1], 0
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (name, binned > gains.argmax())
    if best_split is None:
        return None
    name, above = best_split
    values = features[name][rows]
    return Condition(name, True, float(values[~above].max() + values[above].min()) / 2)


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced binary tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
