"""Mine association rules from token itemsets to a boolean label with FP-growth, one conditional pattern base at a time.

n co-occurring tokens produce 2^n frequent itemsets, but a rule is redundant unless it has higher confidence than the
rules on its subsets. An itemset is therefore pruned if it covers the same examples as one of its subsets, or if none of
its baskets has higher confidence than the best subset rule. Tokens that occur in the same examples are mined as one
item and expanded again in the output rules. These optimizations never drop a non-redundant rule or change a count.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple


class Tally(NamedTuple):
    """Per-label statistics for a set of baskets: the example count and the maximum confidence in any single basket.

    That maximum, stored in `ceilings`, is an upper bound on the confidence of any subset of the baskets.
    """

    hits: tuple[int, int] = (0, 0)
    ceilings: tuple[float, float] = (0.0, 0.0)

    def plus(self, other: "Tally") -> "Tally":
        hits = self.hits[0] + other.hits[0], self.hits[1] + other.hits[1]
        return Tally(hits, tuple(map(max, self.ceilings, other.ceilings)))


class Rule(NamedTuple):
    tokens: list[str]
    label: bool
    confidence: float
    hits: int


@dataclass(frozen=True)
class Thresholds:
    """Minimum support count, confidence and lift for a rule. `base_rates` holds each label's share of all examples."""

    hits: float
    confidence: float
    lift: float
    base_rates: tuple[float, float]

    def met_by(self, label: bool, hits: int, confidence: float) -> bool:
        is_frequent = hits >= max(self.hits, 1)
        return (
            is_frequent
            and confidence >= self.confidence
            and confidence / self.base_rates[label] >= self.lift
        )


def grow_rules(
    token: str,
    pattern_base: Sequence[tuple[Sequence[str], Tally]],
    thresholds: Thresholds,
) -> Iterator[Rule]:
    """Yield the rules from `token`'s pattern base with higher confidence than every subset rule containing `token`."""
    paths_by_token = defaultdict(list)
    tokens_by_paths = defaultdict(list)
    for path_idx, (path, _) in enumerate(pattern_base):
        for other in path:
            paths_by_token[other].append(path_idx)
    for other in sorted(paths_by_token, key=lambda other: -len(paths_by_token[other])):
        tokens_by_paths[tuple(paths_by_token[other])].append(other)
    tokens_by_item = list(tokens_by_paths.values())
    item_by_token = {
        other: item for item, tokens in enumerate(tokens_by_item) for other in tokens
    }
    # For each unpruned itemset, the confidence that a rule on a superset must exceed.
    best_confidence: dict[tuple[int, ...], float] = {}
    support_counts: dict[tuple[int, ...], int] = {}

    def evaluate_itemset(itemset: tuple[int, ...], tally: Tally) -> Iterator[Rule]:
        subsets = [itemset[:i] + itemset[i + 1 :] for i in range(len(itemset))]
        count = sum(tally.hits)
        if not all(support_counts.get(subset, 0) > count for subset in subsets):
            return
        best = subset_best = max(
            (best_confidence[subset] for subset in subsets), default=0.0
        )
        for label in (False, True):
            hits = tally.hits[label]
            if (
                thresholds.met_by(label, hits, hits / count)
                and hits / count > subset_best
            ):
                best = max(best, hits / count)
                for tokens in product(*(tokens_by_item[item] for item in itemset)):
                    yield Rule(sorted([token, *tokens]), label, hits / count, hits)
        upper_bounds = zip((False, True), tally.hits, tally.ceilings)
        if any(
            bound > best and thresholds.met_by(label, hits, bound)
            for label, hits, bound in upper_bounds
        ):
            best_confidence[itemset], support_counts[itemset] = best, count

    def extend_itemset(
        itemset: tuple[int, ...], paths: Sequence[tuple[Sequence[int], Tally]]
    ) -> Iterator[Rule]:
        tallies = _sum_counts((item, tally) for path, tally in paths for item in path)
        for item, tally in tallies.items():
            yield from evaluate_itemset((*itemset, item), tally)
        candidates = {item for item in tallies if (*itemset, item) in best_confidence}
        merged_paths = _sum_counts(
            (tuple(item for item in path if item in candidates), tally)
            for path, tally in paths
        )
        # Ascending order ensures that all subsets of an itemset are evaluated before it.
        for item in sorted(candidates):
            prefix_paths = [
                (path[: path.index(item)], tally)
                for path, tally in merged_paths.items()
                if item in path
            ]
            yield from extend_itemset((*itemset, item), prefix_paths)

    yield from evaluate_itemset(
        (), _sum_counts((token, tally) for _, tally in pattern_base)[token]
    )
    if best_confidence:
        yield from extend_itemset(
            (),
            [
                (sorted({item_by_token[other] for other in path}), tally)
                for path, tally in pattern_base
            ],
        )


def _sum_counts(tallies: Iterable[tuple]) -> dict:
    sums = defaultdict(Tally)
    for key, tally in tallies:
        sums[key] = sums[key].plus(tally)
    return sums
