"""Ordered lists of threshold rules, learned by sequential covering.

As in IREP (Fürnkranz and Widmer, 1994), a rule is grown by FOIL gain on two thirds of the examples
and pruned on the rest. The examples it covers are then removed before the next rule is grown.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

_COMPARISONS = {"<": operator.lt, ">": operator.gt}

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    comparison: Literal["<", ">"]
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of the statistic's values."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a ``CASE`` expression returning the first matching rule's text, or null if none match."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_, (cond.holds(col(cond.statistic)) for cond in rule)
            )
            case_expr = case_expr.when(is_match, " and ".join(map(str, rule)))
        return case_expr


def _find_best_condition(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Find the split with the highest positive FOIL gain, using midpoints of adjacent values as thresholds."""
    total = covered.sum()
    positives = (is_positive & covered).sum()
    best_condition, best_gain = None, 1e-9
    if positives in (0, total):
        return None
    for statistic, column in examples.items():
        values, bins, counts = np.unique(
            column[covered], return_inverse=True, return_counts=True
        )
        total_below = np.cumsum(counts)[:-1]
        positives_below = np.cumsum(np.bincount(bins, is_positive[covered]))[:-1]
        splits = {
            "<": (positives_below, total_below),
            ">": (positives - positives_below, total - total_below),
        }
        for comparison, (true_positives, support) in splits.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / support * total / positives
            )
            if gains.max(initial=0) > best_gain:
                split_idx = gains.argmax()
                best_gain = gains[split_idx]
                best_condition = Condition(
                    statistic,
                    comparison,
                    float(values[split_idx : split_idx + 2].mean()),
                )
    return best_condition


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> Rule:
    rule: Rule = ()
    while condition := _find_best_condition(examples, is_positive, covered):
        rule += (condition,)
        covered = covered & condition.holds(examples[condition.statistic])
    return rule


def _coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [cond.holds(examples[cond.statistic]) for cond in rule]
    )


def _laplace_precision(covered: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the Laplace-smoothed precision, which is 0.5 for a rule that covers no examples."""
    return ((covered & is_positive).sum() + 1) / (covered.sum() + 2)


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Prune a rule to the shortest prefix that maximises true minus false positives on the pruning set."""

    def score_prefix(prefix: Rule) -> int:
        covered = _coverage_mask(prefix, examples) & prune_mask
        return 2 * (covered & is_positive).sum() - covered.sum()

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix
    )
    tightest_conditions = {
        (cond.statistic, cond.comparison): cond for cond in best_prefix
    }
    return tuple(tightest_conditions.values())


def learn_decision_list(
    examples: Examples, is_positive: np.ndarray, min_precision: float
) -> DecisionList:
    """Learn rules that identify the positive class. The examples must be in random order.

    Learning stops at the first rule whose estimated precision on the pruning set is below
    ``min_precision``. No rules are learned if all examples belong to one class.
    """
    prune_mask = np.arange(len(is_positive)) % 3 == 2
    uncovered = np.ones(len(is_positive), bool)
    rules = []
    while grown_rule := _grow_rule(examples, is_positive, uncovered & ~prune_mask):
        rule = _prune_rule(grown_rule, examples, is_positive, uncovered & prune_mask)
        covered = _coverage_mask(rule, examples) & uncovered
        if _laplace_precision(covered & prune_mask, is_positive) < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))
