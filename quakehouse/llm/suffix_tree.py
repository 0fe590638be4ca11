"""A pruned, array-backed probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Level 0 holds the unigrams, and level ``d`` holds the n-grams that extend a context from level
``d - 1`` by one symbol. A context's parent is that context without its first symbol. Symbol 0 marks
the end of a text, and so also serves as the start context of the next text.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

END = 0
RARE = -1


@dataclass(frozen=True)
class Level:
    """The frequent n-grams of one order, and the next-symbol distributions of their contexts."""

    # Per n-gram: its key, its suffix's index in the previous level, and its conditional probability.
    keys: np.ndarray
    suffixes: np.ndarray
    probabilities: np.ndarray
    # Per context: whether it is a state of the tree, and the backoff weight applied to its parent's
    # distribution for symbols with no stored n-gram.
    retained: np.ndarray
    backoffs: np.ndarray

    @cached_property
    def index(self) -> pd.Index:
        """Index for looking up n-grams by key."""
        return pd.Index(self.keys)


@dataclass(frozen=True)
class SuffixTree:
    """The most frequent n-grams of each order, including each n-gram's context and suffix."""

    levels: tuple[Level, ...]

    @classmethod
    def root(cls, probabilities: np.ndarray) -> "SuffixTree":
        """Build a tree with only the empty context from the frequent symbols' probabilities."""
        level = Level(
            keys=np.arange(len(probabilities)),
            suffixes=np.zeros(len(probabilities), np.int64),
            probabilities=probabilities,
            retained=np.ones(1, bool),
            backoffs=np.ones(1),
        )
        return cls((level,))

    @property
    def n_states(self) -> int:
        """Number of retained contexts, including the empty context."""
        return sum(int(level.retained.sum()) for level in self.levels)

    def grown(
        self, ngrams: np.ndarray, probabilities: np.ndarray, backoffs: np.ndarray
    ) -> "SuffixTree":
        """Return a new tree with an extra level built from ``ngrams``, one n-gram per row.

        ``backoffs`` has a weight for each n-gram of the last level, or NaN if it is not a state.
        """
        keys = self._key(self._positions(ngrams[:, :-1]), ngrams[:, -1])
        suffixes = self._positions(ngrams[:, 1:])
        level = Level(keys, suffixes, probabilities, ~np.isnan(backoffs), backoffs)
        return SuffixTree((*self.levels, level))

    def gains(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability ratio: longest retained context over unigram."""
        gains, ngram_idx = np.zeros(len(symbols)), symbols
        for depth in range(1, len(self.levels)):
            prev_level = self.levels[depth - 1]
            level = self.levels[depth]
            positions = (
                np.flatnonzero((ngram_idx[:-1] >= 0) & level.retained[ngram_idx[:-1]])
                + 1
            )
            ratios = level.backoffs[ngram_idx[positions - 1]]
            ngram_idx = self._longer_grams(depth, ngram_idx, symbols)
            has_ngram = ngram_idx[positions] >= 0
            matched = ngram_idx[positions[has_ngram]]
            ratios[has_ngram] = (
                level.probabilities[matched]
                / prev_level.probabilities[level.suffixes[matched]]
            )
            gains[positions] += np.log10(ratios)
        return gains

    def _key(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return contexts.astype(np.int64) * len(self.levels[0].keys) + symbols

    def _positions(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's index within the level for its order."""
        ngram_idx = ngrams[:, 0]
        for depth in range(1, ngrams.shape[1]):
            ngram_idx = self.levels[depth].index.get_indexer(
                self._key(ngram_idx, ngrams[:, depth])
            )
        return ngram_idx

    def _longer_grams(
        self, depth: int, ngram_idx: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        positions = np.flatnonzero((ngram_idx[:-1] >= 0) & (ngram_idx[1:] >= 0)) + 1
        keys = self._key(ngram_idx[positions - 1], symbols[positions])
        extended_idx = np.full(len(ngram_idx), RARE)
        extended_idx[positions] = self.levels[depth].index.get_indexer(keys)
        return extended_idx
