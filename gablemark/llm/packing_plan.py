"""Build a packing plan from a length histogram: which lengths share a sequence, and how often each pattern repeats.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Time and memory depend only on the window size, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Lengths are rounded up into at most this many classes, and combined at most three at a time.
MAX_LENGTH_CLASSES = 512

_STEPS_PER_CLASS = 6
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout with ``pieces[length]`` pieces of each length, used for `repeats` sequences."""

    pieces: Mapping[int, int]
    repeats: int


def plan_patterns(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Return patterns of at most `window` tokens that together hold exactly ``histogram[length]`` pieces per length."""
    if not all(length and 0 < length <= window for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {window}.")
    inventory = PieceInventory(histogram)
    full_window_patterns = (
        [inventory.take({window: 1})] if histogram.get(window) else []
    )
    return [
        *full_window_patterns,
        *least_squares_patterns(inventory, window),
        *greedy_patterns(inventory, window),
    ]


class PieceInventory:
    """Tracks unassigned pieces: their `counts` by length and their distinct `lengths` in ascending order."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest_first(self, max_length: int) -> Iterator[int]:
        return (
            self.lengths[i]
            for i in reversed(range(bisect_right(self.lengths, max_length)))
        )

    def take(
        self, pieces: Mapping[int, int], max_repeats: float = np.inf
    ) -> PackingPattern:
        repeats = min(
            max_repeats,
            *(self.counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self.lengths.remove(length)
        return PackingPattern(dict(pieces), repeats)


def least_squares_patterns(
    inventory: PieceInventory, window: int
) -> Iterator[PackingPattern]:
    """Fit and round a repeat count for each combination that fills the window, then take the pieces from `inventory`."""
    class_width = -(-window // MAX_LENGTH_CLASSES)
    num_classes = window // class_width
    demand = np.zeros(num_classes + 2)
    for length in inventory.lengths:
        demand[-(-length // class_width)] += inventory.counts[length]
    combinations = _filling_combinations(num_classes)
    combinations = combinations[
        ((combinations == 0) | (demand[combinations] > 0)).all(axis=1)
    ]
    # Weight residuals by token count, since short pieces are easy to pack later.
    repeats = nonnegative_least_squares(
        combinations, demand, weights=np.arange(len(demand)) / num_classes
    )

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        remaining = round(repeats[index])
        while remaining and (
            pieces := _resolve_piece_lengths(
                inventory, combinations[index].tolist(), class_width
            )
        ):
            pattern = inventory.take(pieces, remaining)
            remaining -= pattern.repeats
            yield pattern


def greedy_patterns(inventory: PieceInventory, window: int) -> Iterator[PackingPattern]:
    """Pack all of `inventory` greedily: fill a sequence longest-first, then repeat the pattern as often as possible."""
    while inventory.lengths:
        pieces, capacity, max_length = {}, window, window
        while length := next(inventory.longest_first(min(capacity, max_length)), 0):
            pieces[length] = min(inventory.counts[length], capacity // length)
            capacity = capacity - length * pieces[length]
            max_length = length - 1
        yield inventory.take(pieces)


def nonnegative_least_squares(
    combinations: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the non-negative repeat counts that minimise the sum of squared weighted residuals against `demand`.

    Each row of `combinations` lists the length classes covered by one repeat. Uses the Lawson-Hanson active-set method,
    whose solution has no more combinations than there are classes and is therefore robust to rounding. The inverse
    Gram matrix is updated incrementally as combinations enter and leave the active set.
    """
    target = weights * demand
    repeats = np.zeros(len(combinations))
    active = np.empty(0, int)
    columns = np.empty((0, len(demand)))
    inverse = np.empty((0, 0))
    for _ in range(_STEPS_PER_CLASS * len(demand) if len(combinations) else 0):
        gains = (weights * (target - repeats[active] @ columns))[combinations.T].sum(
            axis=0
        )
        gains[active] = 0
        entering = gains.argmax()
        column = weights * np.bincount(combinations[entering], minlength=len(demand))
        projection = inverse @ (columns @ column)
        schur_complement = np.square(column - projection @ columns).sum()
        if (
            gains[entering] <= _TOLERANCE * target.max()
            or schur_complement <= _TOLERANCE
        ):
            break
        direction = np.append(projection, -1)
        inverse = np.pad(inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        columns = np.vstack([columns, column])

        while (
            negative := np.flatnonzero((optimum := inverse @ (columns @ target)) < 0)
        ).size:
            steps = repeats[active[negative]] / (
                repeats[active[negative]] - optimum[negative]
            )
            leaving = negative[steps.argmin()]
            repeats[active] += steps.min() * (optimum - repeats[active])
            repeats[active[leaving]] = 0
            keep_mask = np.arange(len(active)) != leaving
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            active = active[keep_mask]
            columns = columns[keep_mask]
            inverse = inverse[keep_mask][:, keep_mask]
        repeats[active] = optimum
    return repeats


def _filling_combinations(num_classes: int) -> np.ndarray:
    """Return all descending triples of length classes that sum to the window. Class 0 represents an empty slot."""
    first, second = np.mgrid[: num_classes + 1, : num_classes + 1].reshape(2, -1)
    triples = np.column_stack([first, second, num_classes - first - second])
    return triples[(first >= second) & (second >= triples[:, 2]) & (triples[:, 2] >= 0)]


def _resolve_piece_lengths(
    inventory: PieceInventory, combination: list[int], class_width: int
) -> Counter | None:
    """Select the longest available piece for each class in `combination`, or return None if a class is exhausted."""
    pieces = Counter()
    for length_class in filter(None, combination):
        length = next(
            (
                n
                for n in inventory.longest_first(length_class * class_width)
                if inventory.counts[n] > pieces[n]
            ),
            0,
        )
        if length <= (length_class - 1) * class_width:
            return None
        pieces[length] += 1
    return pieces
