"""The suffix array of a sequence of numbered words, for work inside tasks."""

import numpy as np


class SuffixRanks:
    """Ranks all suffixes by their first 1, 2, 4, ... words. The last word must occur only once.

    Equal beginnings share a rank: the number of suffixes that sort before them. Each doubling sorts
    only the suffixes that are still tied, and in ordinary prose hardly any are after four words.
    """

    def __init__(self, words: np.ndarray):
        self.levels: list[np.ndarray] = []
        ranks = np.zeros(len(words), np.int32)
        tied = np.arange(len(words))
        keys = words
        while len(tied):
            order = np.argsort(keys)
            tied, ranks = tied[order], ranks.copy()
            first_equal = _first_occurrence_indices(keys[order])
            ranks[tied] += first_equal - _first_occurrence_indices(ranks[tied])
            tied = tied[np.bincount(first_equal)[first_equal] > 1]
            keys = (
                ranks[tied].astype(np.int64) << 32 | ranks[tied + 2 ** len(self.levels)]
            )
            self.levels.append(ranks)

    def recurring(self, length: int) -> np.ndarray:
        """In suffix order, at least all the positions whose first ``length`` words occur twice."""
        ranks = self.levels[min(length.bit_length(), len(self.levels)) - 1]
        positions = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
        return positions[np.argsort(self.levels[-1][positions])]

    def shared_words(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For pairs of different positions, the length of their longest common beginning."""
        shared = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self.levels))):
            shared += (ranks[first + shared] == ranks[second + shared]) * 2**level
        return shared


def _first_occurrence_indices(ordered: np.ndarray) -> np.ndarray:
    """For each of some sorted values, the place at which its equals begin."""
    places = np.arange(len(ordered), dtype=np.int32)
    places[1:] *= ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(places)
