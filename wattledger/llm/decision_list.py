"""Decision lists, learned by sequential covering with reduced-error pruning.

The method follows Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction of thresholds
on two thirds of the examples, prune it on the rest, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the given feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its support and precision."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicates = [
                condition.test(F.col(condition.feature))
                for condition in rule.conditions
            ]
            case_expr = case_expr.when(reduce(operator.and_, predicates), str(rule))
        return case_expr


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that cover the positive examples. The examples must already be shuffled.

    Learning stops at the first rule that covers fewer than `min_support` examples, falls below
    `min_precision` on all remaining examples or on the holdout set, or saves no more bits than its
    description length.
    """
    rules = []
    while labels.sum() >= min_support:
        is_holdout = _stratified_holdout_mask(labels)
        unpruned = _grow_rule(
            _select_examples(features, ~is_holdout), labels[~is_holdout]
        )
        if not unpruned:
            break
        conditions = _prune_rule(
            unpruned, _select_examples(features, is_holdout), labels[is_holdout]
        )
        is_covered = _coverage_mask(conditions, features)
        precision = min(
            _success_rate(labels[is_covered]),
            _success_rate(labels[is_covered & is_holdout]),
        )
        if is_covered.sum() < min_support or precision < min_precision:
            break
        if _bits_saved(labels, is_covered) <= _rule_description_length(
            conditions, features
        ):
            break
        rules.append(Rule(conditions, int(is_covered.sum()), precision))
        features = _select_examples(features, ~is_covered)
        labels = labels[~is_covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: Features, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative example is covered."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            _find_best_split(name, above, values, labels)
            for name, values in features.items()
            for above in (True, False)
            if values.min() < values.max()
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = _coverage_mask([condition], features)
        features, labels = _select_examples(features, is_covered), labels[is_covered]
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the gain, margin and condition for the threshold with the highest FOIL gain."""
    order = np.argsort(-values if above else values)
    sorted_values = values[order]
    split_indices = np.flatnonzero(np.diff(sorted_values))
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    best_index = split_indices[gains.argmax()]
    margin = (
        abs(sorted_values[best_index + 1] - sorted_values[best_index]) / values.std()
    )
    return (
        gains.max(),
        margin,
        Condition(
            feature, above, float(sorted_values[best_index : best_index + 2].mean())
        ),
    )


def _prune_rule(
    conditions: Sequence[Condition], features: Features, labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best Laplace-smoothed holdout precision."""

    def score_prefix(length: int) -> float:
        covered_labels = labels[_coverage_mask(conditions[:length], features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return tuple(conditions[: max(range(1, len(conditions) + 1), key=score_prefix)])


def _bits_saved(labels: np.ndarray, is_covered: np.ndarray) -> float:
    return labels[is_covered].sum() * np.log2(labels[is_covered].mean() / labels.mean())


def _rule_description_length(
    conditions: Sequence[Condition], features: Features
) -> float:
    """Return the description length of a rule in bits.

    Each condition encodes one choice among all possible splits. The total is halved because many
    splits are redundant.
    """
    return len(conditions) * np.log2(2 * sum(map(len, features.values()))) / 2


def _stratified_holdout_mask(labels: np.ndarray) -> np.ndarray:
    return np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0


def _coverage_mask(conditions: Sequence[Condition], features: Features) -> np.ndarray:
    return np.all(
        [condition.test(features[condition.feature]) for condition in conditions],
        axis=0,
    )


def _select_examples(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _success_rate(outcomes: np.ndarray) -> float:
    return float(outcomes.mean()) if len(outcomes) else 1.0
