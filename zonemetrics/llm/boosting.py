"""Gradient-boosted trees over a small table of feature combinations, scored as a Spark expression.

When every feature has a few levels, all training rows fall into few combinations.
Spark counts them over the whole data; fitting then needs only the counts, whatever
the number of rows, and the fitted trees become nested CASE expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Cell(NamedTuple):
    """Rows that share all feature levels: how many there are, and how many are positive."""
    levels: tuple[int, ...]
    rows: float
    positive: float


class Split(NamedTuple):
    """Rows whose level of ``feature`` is at most ``level`` go to ``low``; a leaf is a plain number."""
    feature: int
    level: int
    low: Split | float
    high: Split | float


def _score(tree: Split | float, levels: Sequence[int]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if levels[tree.feature] <= tree.level else tree.high
    return tree


def _grow(cells: list[tuple[Cell, float, float]], depth: int, rate: float) -> Split | float:
    """cells: with the sums of gradients and of second derivatives of the log loss."""
    gradient, weight = sum(g for _, g, _ in cells), sum(h for _, _, h in cells)
    best = (1e-6, None)
    for feature in range(len(cells[0][0].levels)) if depth else ():
        by_level: dict[int, list[float]] = {}
        for cell, g, h in cells:
            total = by_level.setdefault(cell.levels[feature], [0.0, 0.0])
            total[0] += g
            total[1] += h
        low_g = low_h = 0.0
        for level in sorted(by_level)[:-1]:
            low_g, low_h = low_g + by_level[level][0], low_h + by_level[level][1]
            gain = (low_g ** 2 / (low_h + 1) + (gradient - low_g) ** 2 / (weight - low_h + 1)
                    - gradient ** 2 / (weight + 1))
            if gain > best[0]:
                best = (gain, (feature, level))
    if best[1] is None:
        return rate * gradient / (weight + 1)
    feature, level = best[1]
    return Split(feature, level, *(
        _grow([c for c in cells if (c[0].levels[feature] <= level) == low], depth - 1, rate) for low in (True, False)))


def fit(cells: Sequence[Cell], trees: int = 20, depth: int = 3, rate: float = 0.4) -> list[Split | float]:
    """Fit boosted trees for the log loss; their sum is the log odds of a positive row."""
    fitted: list[Split | float] = []
    scores = [0.0] * len(cells)
    for _ in range(trees if cells else 0):
        shares = [1 / (1 + math.exp(-s)) for s in scores]
        slopes = [(c, c.positive - c.rows * p, c.rows * p * (1 - p)) for c, p in zip(cells, shares, strict=True)]
        fitted.append(_grow(slopes, depth, rate))
        scores = [s + _score(fitted[-1], c.levels) for s, c in zip(scores, cells, strict=True)]
    return fitted


def total_score(trees: Sequence[Split | float], levels: Sequence[int]) -> float:
    return sum(_score(tree, levels) for tree in trees)


def threshold(cells: Sequence[Cell], trees: Sequence[Split | float], precision: float) -> float:
    """The least score from which on at least a share ``precision`` of the rows is positive."""
    rows = positive = 0.0
    least = math.inf
    scored: dict[float, list[float]] = {}
    for cell in cells:
        total = scored.setdefault(round(total_score(trees, cell.levels), 9), [0.0, 0.0])
        total[0] += cell.rows
        total[1] += cell.positive
    for score in sorted(scored, reverse=True):
        rows, positive = rows + scored[score][0], positive + scored[score][1]
        if positive >= precision * rows:
            least = score - 1e-6
    return least


def score_column(trees: Sequence[Split | float], level: Callable[[int], Column]) -> Column:
    """The trees' sum as an expression; ``level(i)`` is the column of feature ``i``."""
    def column(tree: Split | float) -> Column:
        if not isinstance(tree, Split):
            return F.lit(float(tree))
        return F.when(level(tree.feature) <= tree.level, column(tree.low)).otherwise(column(tree.high))

    total = F.lit(0.0)
    for tree in trees:
        total = total + column(tree)
    return total
