"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) for binary classification.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression selects a sparse subset, which compiles to one Spark column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHRINKAGE = 0.3
_ROW_SUBSAMPLE_RATE = 0.7
_FEATURE_SUBSAMPLE_RATE = 0.6
_MIN_GAIN = 0.5


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``is_above``, otherwise ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.is_above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def probability(self) -> Column:
        """Return the probability of label 1, computed from columns named after the features."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches_rule = reduce(
                and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            terms.append(F.when(matches_rule, weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 ``labels`` deterministically. A higher ``penalty`` gives fewer rules.

    If either class is missing, the model has no rules and predicts the smoothed base rate.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    rule_masks = _generate_boosted_rules(features, labels, prior, num_trees, max_depth)
    if not rule_masks:
        return RuleEnsemble(prior, {})
    intercept, weights = fit_lasso_logistic(
        np.column_stack(list(rule_masks.values())), labels, penalty
    )
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rule_masks, weights) if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 3000
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing mean log-loss plus ``penalty`` times the L1 norm.

    Runs accelerated proximal gradient descent on the distinct rows of a boolean design matrix.
    """
    _, unique_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    row_weights = np.bincount(inverse.ravel()) / len(labels)
    weighted_labels = np.bincount(inverse.ravel(), labels) / len(labels)
    column_means = design_matrix.mean(axis=0)
    rows = np.column_stack(
        (np.ones(len(unique_indices)), design_matrix[unique_indices] - column_means)
    )
    step_size = 4 / np.linalg.eigvalsh(rows.T @ (rows * row_weights[:, None]))[-1]
    soft_threshold = np.append(0, np.full(design_matrix.shape[1], step_size * penalty))
    weights = lookahead = np.zeros(rows.shape[1])
    for iteration in range(max_iter):
        updated = lookahead - step_size * (
            rows.T @ (row_weights * _sigmoid(rows @ lookahead) - weighted_labels)
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - soft_threshold, 0)
        if np.abs(weights - lookahead).max() < 0.01 * step_size * penalty:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[0] - column_means @ weights[1:]), weights[1:]


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> dict[Rule, np.ndarray]:
    """Extract rules and their row masks from gradient-boosted trees, deduplicated by mask."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    rules_by_mask: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for _ in range(num_trees):
        probabilities = _sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        in_sample = rng.random(len(labels)) < _ROW_SUBSAMPLE_RATE
        sampled_features = rng.permutation(list(sort_indices))[
            : math.ceil(_FEATURE_SUBSAMPLE_RATE * len(sort_indices))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop(0)
            row_mask = in_node & in_sample
            splits = [
                (
                    *_find_best_split(
                        features[name],
                        sort_indices[name],
                        row_mask,
                        residuals,
                        hessians,
                    ),
                    name,
                )
                for name in (sampled_features if len(path) < max_depth else [])
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain < _MIN_GAIN:
                log_odds[in_node] += (
                    _SHRINKAGE
                    * residuals[row_mask].sum()
                    / (hessians[row_mask].sum() + 1)
                )
                continue
            for is_above in (False, True):
                condition = Condition(name, is_above, threshold)
                child = (*path, condition), in_node & condition.holds(features[name])
                rules_by_mask.setdefault(np.packbits(child[1]).tobytes(), child)
                nodes.append(child)
    return dict(rules_by_mask.values())


def _find_best_split(
    values: np.ndarray,
    sort_indices: np.ndarray,
    row_mask: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[float, float]:
    """Return the second-order gain and threshold of the best split of the rows in ``row_mask``."""
    row_indices = sort_indices[row_mask[sort_indices]]
    sorted_values = values[row_indices]
    splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
    if not len(splits):
        return 0.0, 0.0
    residual_sums = np.cumsum(residuals[row_indices])
    hessian_sums = np.cumsum(hessians[row_indices])
    gains = (
        residual_sums[splits] ** 2 / (hessian_sums[splits] + 1)
        + (residual_sums[-1] - residual_sums[splits]) ** 2
        / (hessian_sums[-1] - hessian_sums[splits] + 1)
        - residual_sums[-1] ** 2 / (hessian_sums[-1] + 1)
    )
    best_split = splits[gains.argmax()]
    return (
        float(gains.max()),
        float(sorted_values[best_split] + sorted_values[best_split + 1]) / 2,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
