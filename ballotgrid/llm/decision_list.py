"""Decision lists: ordered threshold rules, learned by sequential covering and applied as one CASE expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts with the first matching rule, or returns `default` if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        return self._first(
            features, [rule.verdict for rule in self.rules], self.default
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if the default applies."""
        return self._first(features, [str(rule) for rule in self.rules], None).cast(
            "string"
        )

    def _first(
        self, features: Mapping[str, Column], outcomes: list, default: object
    ) -> Column:
        case_expr = None
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = (when if case_expr is None else case_expr.when)(
                rule.covers(features), outcome
            )
        return lit(default) if case_expr is None else case_expr.otherwise(default)


def learn_decision_list(
    examples: Examples, labels: np.ndarray, min_precision: float = 0.8
) -> DecisionList:
    """Learn rules for the minority class by sequential covering. The default is the majority class (true on a tie).

    Each rule is grown on two of three folds of the uncovered examples and pruned on the held-out fold, so
    the examples should be shuffled. A rule is accepted if it reaches `min_precision` and saves more bits than
    it costs to encode (minimum description length). Training stops when no fold yields such a rule, and
    rules made redundant by later ones are then removed.
    """
    default = bool(2 * labels.sum() >= len(labels))
    targets = labels != default
    all_rows = np.ones(len(labels), bool)
    fold_ids = np.arange(len(labels)) % 3
    rules, uncovered = [], all_rows.copy()
    while True:
        grown = (
            _grow_rule(examples, targets, uncovered & (fold_ids != fold))
            for fold in range(3)
        )
        pruned = (
            _prune_rule(
                Rule(conditions, not default),
                examples,
                targets,
                uncovered & (fold_ids == fold),
            )
            for fold, conditions in enumerate(grown)
            if conditions
        )
        rule = next(
            (
                rule
                for rule in pruned
                if _should_accept_rule(
                    rule, examples, targets, uncovered, min_precision
                )
            ),
            None,
        )
        if rule is None:
            break
        rules.append(rule)
        uncovered &= ~rule.covers(examples)

    for rule in list(rules):
        uncovered_by_others = reduce(
            and_,
            (~other.covers(examples) for other in rules if other != rule),
            all_rows,
        )
        if not _should_accept_rule(
            rule, examples, targets, uncovered_by_others, min_precision
        ):
            rules.remove(rule)
    return DecisionList(tuple(rules), default)


def _grow_rule(
    examples: Examples, targets: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the best-scoring condition until only positives are covered or no condition has positive gain."""
    conditions = []
    while targets[covered].any() and not targets[covered].all():
        splits = [
            _find_best_split(feature, values[covered], targets[covered])
            for feature, values in examples.items()
        ]
        _, condition = max(
            filter(None, splits), key=lambda split: split[0], default=(0, None)
        )
        if condition is None:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(conditions)


def _find_best_split(
    feature: str, values: np.ndarray, targets: np.ndarray
) -> tuple[float, Condition] | None:
    """Return the score and condition of the feature's split with the highest FOIL gain, or None if no gain is positive.

    A threshold close to the negative examples generalizes poorly. To reward a wide margin, the score adds the
    gain that would remain if the threshold were shifted toward the negatives by their standard deviation.
    """

    def foil_gain(true_positives: np.ndarray, num_covered: np.ndarray) -> np.ndarray:
        return true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / targets.mean()
        )

    order = np.argsort(values)
    negatives = values[~targets]
    values = values[order]
    cum_positives = np.cumsum(targets[order])
    split_indices = np.flatnonzero(np.diff(values))
    true_positives = np.stack(
        (cum_positives[split_indices], cum_positives[-1] - cum_positives[split_indices])
    )
    gains = foil_gain(
        true_positives, np.stack((split_indices + 1, len(values) - split_indices - 1))
    )
    if not (gains > 0).any():
        return None
    above, best = np.unravel_index(gains.argmax(), gains.shape)
    low = values[split_indices[best]]
    high = values[split_indices[best] + 1]
    threshold = float(min((low + high) / 2, np.nextafter(high, low)))
    violates_margin = (
        negatives > threshold - negatives.std()
        if above
        else negatives <= threshold + negatives.std()
    )
    score = gains[above, best] + foil_gain(
        true_positives[above, best], true_positives[above, best] + violates_margin.sum()
    )
    return score, Condition(feature, bool(above), threshold)


def _prune_rule(
    rule: Rule, examples: Examples, targets: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the held-out examples."""
    prefixes = (
        Rule(rule.conditions[:length], rule.verdict)
        for length in range(1, len(rule.conditions) + 1)
    )
    return min(
        prefixes,
        key=lambda candidate: (candidate.covers(examples) != targets)[held_out].sum(),
    )


def _should_accept_rule(
    rule: Rule,
    examples: Examples,
    targets: np.ndarray,
    uncovered: np.ndarray,
    min_precision: float,
) -> bool:
    covered = rule.covers(examples)
    matched_targets = targets[uncovered & covered]
    unmatched_targets = targets[uncovered & ~covered]
    # Many candidate conditions are nearly equivalent, so each costs only half the bits needed to encode it.
    cost_bits = (
        len(rule.conditions) * math.log2(2 * len(examples) * uncovered.sum()) / 2
    )
    saved_bits = (
        _description_length(targets[uncovered])
        - _description_length(matched_targets)
        - _description_length(unmatched_targets)
    )
    return saved_bits > cost_bits and matched_targets.mean() >= min_precision


def _description_length(labels: np.ndarray) -> float:
    """Return the bits needed to encode the labels given only their class frequencies (entropy times count)."""
    return -sum(
        count * math.log2(count / len(labels)) for count in np.bincount(labels) if count
    )
