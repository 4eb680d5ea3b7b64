"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, gt, le

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A threshold condition on one feature. Works on both Spark columns and NumPy arrays."""

    feature: str
    above: bool
    value: float

    def holds(self, features):
        return (gt if self.above else le)(features[self.feature], self.value)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    tests: tuple[Threshold, ...]

    def holds(self, features):
        return reduce(and_, (condition.holds(features) for condition in self.tests))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_target: np.ndarray,
    min_precision: float = 0.95,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that identify the positive (``is_target``) examples, best rule first.

    Each iteration uses the examples not covered by an earlier rule: two thirds to grow one
    candidate rule per feature, and the remaining third to prune the candidates. The best candidate
    is accepted if it covers at least ``min_covered`` positives and its precision exceeds
    ``min_precision``.
    """
    # Stratified split: hold out every third example of each class.
    rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
    is_holdout = rank_in_class % 3 == 0
    rules, uncovered = [], np.ones(len(is_target), bool)

    def score_rule(rule: Rule, mask: np.ndarray | bool = True) -> float:
        """Return the number of true positives in excess of what ``min_precision`` requires.

        Each condition after the first is penalized as one false positive.
        """
        covered_labels = is_target[uncovered & mask & rule.holds(examples)]
        return covered_labels.sum() - min_precision * (
            len(covered_labels) + len(rule.tests) - 1
        )

    while True:
        grown = (
            _grow_rules(feature, examples, is_target, uncovered & ~is_holdout)
            for feature in examples
        )
        pruned = [
            max(refinements, key=partial(score_rule, mask=is_holdout))
            for refinements in grown
            if refinements
        ]
        candidates = (
            r
            for r in pruned
            if is_target[uncovered & r.holds(examples)].sum() >= min_covered
        )
        best_rule = max(candidates, key=score_rule, default=None)
        if best_rule is None or score_rule(best_rule) <= 0:
            return rules
        rules.append(best_rule)
        uncovered &= ~best_rule.holds(examples)


def _grow_rules(
    seed_feature: str, examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Rule]:
    """Add the highest-gain condition until only positives are covered; return each step's rule."""
    refinements, conditions, features = [], {}, [seed_feature]
    while is_target[covered].any() and not is_target[covered].all():
        splits = [
            split
            for feature in features
            for split in _find_best_splits(
                feature, examples[feature][covered], is_target[covered]
            )
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        # A tighter bound replaces the previous one for the same feature and direction.
        conditions[condition.feature, condition.above] = condition
        refinements.append(Rule(tuple(conditions.values())))
        covered, features = covered & condition.holds(examples), examples
    return refinements


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return a feature's best split in each direction, scored by FOIL gain and then by margin."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    count_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, is_target))[:-1]
    counts_by_direction = {
        False: (positives_below, count_below),
        True: (is_target.sum() - positives_below, len(values) - count_below),
    }
    splits = []
    for above, (n_positives, n_covered) in counts_by_direction.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_covered / is_target.mean()
        )
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            score = gains.max(), (high - low) / values.std()
            splits.append((score, Threshold(feature, above, float(low + high) / 2)))
    return splits
