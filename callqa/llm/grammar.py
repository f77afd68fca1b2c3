"""Run-length grammars of word sequences by recompression, and common extensions found through them.

Recompression rewrites a sequence in turns: first every run of one symbol
becomes a symbol, then every neighbouring pair whose left and right symbol fall
on different sides of a partition.  Equal stretches are rewritten alike except
at their ends, so two places can be compared from the top of the grammar
instead of word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """One rewriting of the sequence.

    ``parent`` has the place of each symbol's replacement in the next level,
    ``first`` the place of each replacement's first symbol here, and at its end
    the number of symbols here.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    runs: bool

    def mirrored(self) -> Level:
        """The same level read from the end."""
        return Level(self.symbols[::-1], len(self.first) - 2 - self.parent[::-1], len(self.symbols) - self.first[::-1], self.runs)


class Grammar:
    """Grammar of a sequence of numbers from 0 that starts and ends with a symbol found nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[Level] = []
        self.mirrored: list[Level] = []
        self._top = symbols.astype(np.int64)
        self._names = int(self._top.max(initial=0)) + 1

    def _add_level(self) -> None:
        """Rewrite the topmost sequence; levels above those that a comparison needs are never made."""
        symbols, runs = self._top, len(self.levels) % 2 == 0
        if runs:
            joined = symbols[1:] == symbols[:-1]
        else:
            turned = (symbols + len(self.levels) * self._names).astype(np.uint64) * _SPREAD
            side = turned >> np.uint64(63)
            joined = side[1:] > side[:-1]
        first = np.flatnonzero(np.r_[True, ~joined, True])
        parent = np.cumsum(np.r_[True, ~joined]) - 1
        sizes = np.diff(first)
        top = symbols[first[:-1]]
        long = np.flatnonzero(sizes > 1)
        second = sizes[long] if runs else symbols[first[long] + 1]
        names, found = pd.factorize(top[long] * (int(second.max(initial=0)) + 1) + second)
        top[long] = self._names + names
        self._names += len(found)
        self.levels.append(Level(symbols, parent, first, runs))
        self.mirrored.append(self.levels[-1].mirrored())
        self._top = top

    def common_extension(self, left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many symbols from each place in ``left`` on equal those from the place in ``right`` on.

        The places of a pair must differ.  ``backwards`` compares the symbols before them.
        """
        levels = self.mirrored if backwards else self.levels
        size = len(self.levels[0].symbols) if self.levels else len(self._top)
        a, b = (size - left, size - right) if backwards else (left.copy(), right.copy())
        start = a.copy()
        stopped: list[np.ndarray] = []
        rising = np.arange(len(a))
        while len(rising):
            if len(stopped) == len(levels):
                self._add_level()
            level = levels[len(stopped)]
            x, y = a[rising], b[rising]
            # Places inside a replacement move on to its end, which comes for both at once or not at all.
            inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
            step = _shared(level, x, y) * inside
            x, y = x + step, y + step
            a[rising], b[rising] = x, y
            equal = level.symbols[x] == level.symbols[y]
            stopped.append(rising[~equal])
            rising = rising[equal]
            a[rising], b[rising] = level.parent[a[rising]], level.parent[b[rising]]
        falling = np.zeros(0, np.int64)
        for depth in range(len(stopped) - 1, -1, -1):
            level = levels[depth]
            x, y = level.first[a[falling]], level.first[b[falling]]
            step = _shared(level, x, y)
            a[falling], b[falling] = x + step, y + step
            falling = np.concatenate([falling, stopped[depth]])
        return a - start


def _shared(level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Symbols that two places in different replacements, or at different places in them, have in common within these."""
    if not level.runs:
        return (level.symbols[x] == level.symbols[y]).astype(np.int64)
    left = np.minimum(level.first[level.parent[x] + 1] - x, level.first[level.parent[y] + 1] - y)
    return left * (level.symbols[x] == level.symbols[y])
