"""Decision lists: ordered, interpretable rules learned by sequential covering and evaluated as one ``CASE WHEN``.

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one threshold at a time by FOIL
information gain, and pruned on the remaining third (Cohen, "Fast effective rule induction", 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A threshold condition on one feature, such as ``symbols_per_word > 0.2``."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the given feature ``values``."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A rule matches when all of its conditions are true."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the text of the first matching rule, or null if none matches. Requires one column per feature."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule, text in zip(self.rules, self.describe()):
            case_expr = case_expr.when(
                reduce(
                    operator.and_, (cond.holds(F.col(cond.statistic)) for cond in rule)
                ),
                text,
            )
        return case_expr

    def describe(self) -> list[str]:
        """Format each rule as a SQL predicate."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]


def learn_decision_list(
    feature_names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    min_precision: float = 0.8,
    margin: float = 0,
) -> DecisionList:
    """Learn rules that match the rows whose ``labels`` are true. ``values`` has one column per feature name.

    Training stops at the first rule whose Laplace-smoothed precision on the uncovered rows is below
    ``min_precision``. The list is empty unless both classes are present.

    A row counts as being on the correct side of a threshold only if it clears it by ``margin`` standard deviations of
    the negative examples. This favours rules that generalise beyond the sample, and keeps borderline rows as training
    examples for the next rule.
    """
    std_devs = (
        values[~labels].std(axis=0)
        if not labels.all()
        else np.zeros(len(feature_names))
    )
    margins = dict(zip(feature_names, margin * std_devs))
    examples = np.rec.fromarrays([*values.T, labels], names=[*feature_names, "_wanted"])
    rules: list[Rule] = []
    while examples["_wanted"].any():
        sorted_examples = examples[np.argsort(~examples["_wanted"], kind="stable")]
        prune_mask = np.arange(len(sorted_examples)) % 3 == 2
        rule = _prune_rule(
            _grow_rule(sorted_examples[~prune_mask], margins),
            sorted_examples[prune_mask],
        )
        covered = _coverage_mask(rule, examples)
        if (
            not rule
            or (examples["_wanted"][covered].sum() + 1) / (covered.sum() + 2)
            < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~_coverage_mask(rule, examples, margins)]
    return DecisionList(tuple(rules))


def _worst_case_values(
    examples: np.ndarray, feature: str, comparison: str, margin: float
) -> np.ndarray:
    """Shift each example's feature value by ``margin`` towards the side where it would be misclassified."""
    return examples[feature] + np.where(
        examples["_wanted"] == (comparison == ">"), -margin, margin
    )


def _coverage_mask(
    rule: Rule, examples: np.ndarray, margins: Mapping[str, float] | None = None
) -> np.ndarray:
    covered = np.ones(len(examples), bool)
    for condition in rule:
        margin = margins[condition.statistic] if margins else 0
        covered &= condition.holds(
            _worst_case_values(
                examples, condition.statistic, condition.comparison, margin
            )
        )
    return covered


def _grow_rule(examples: np.ndarray, margins: Mapping[str, float]) -> Rule:
    """Greedily add the highest-gain condition until only positive examples are covered or no gain remains."""
    rule: Rule = ()
    while not examples["_wanted"].all():
        candidates = [
            _best_threshold(examples, name, op, margins[name])
            for name in margins
            for op in _COMPARISONS
        ]
        if not any(candidates):
            break
        *_, condition = max(
            filter(None, candidates), key=lambda candidate: candidate[:2]
        )
        rule += (condition,)
        examples = examples[_coverage_mask((condition,), examples, margins)]
    return rule


def _best_threshold(
    examples: np.ndarray, feature: str, comparison: str, margin: float
) -> tuple[float, float, Condition] | None:
    """Return ``(gain, relative gap, condition)`` for the best split, or None if no split has positive gain.

    The relative gap around the threshold is used as a tie-breaker.
    """
    unique_values, bin_ids = np.unique(
        _worst_case_values(examples, feature, comparison, margin), return_inverse=True
    )
    n_positive = examples["_wanted"].sum()
    n_total = len(examples)
    true_positives = np.bincount(bin_ids, examples["_wanted"]).cumsum()[:-1]
    n_covered = np.bincount(bin_ids).cumsum()[:-1]
    if comparison == ">":
        true_positives = n_positive - true_positives
        n_covered = n_total - n_covered
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) * n_total / (n_covered * n_positive)
    )
    if not (gains > 0).any():
        return None
    low, high = unique_values[gains.argmax() :][:2].tolist()
    return (
        gains.max(),
        (high - low) / np.ptp(unique_values),
        Condition(feature, comparison, _round_between(low, high)),
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest decimal places that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (round(midpoint, digits) for digits in range(17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(rule: Rule, examples: np.ndarray) -> Rule:
    """Return the shortest rule prefix that maximises true positives minus false positives on held-out examples."""

    def score_prefix(prefix: Rule) -> int:
        labels = examples["_wanted"][_coverage_mask(prefix, examples)]
        return 2 * int(labels.sum()) - len(labels)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
