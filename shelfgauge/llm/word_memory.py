"""Per-worker cache of tokenisation results."""

from collections.abc import Callable, Iterable

import numpy as np

# Together, these limits cap the cache at about 100 MB.
MAX_WORDS = 500_000
MAX_WORD_CHARS = 40


class WordCache:
    """A cache keyed by word that is cleared when full; frequent words are quickly cached again."""

    def __init__(self):
        self._known: dict[str, object] = {}

    def recall(
        self, words: np.ndarray, compute: Callable[[np.ndarray], Iterable]
    ) -> np.ndarray:
        """Return a value for each of the distinct `words`, calling `compute` for cache misses."""
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        values = np.fromiter(map(self._known.get, words), object, len(words))
        is_miss = np.equal(values, None)
        values[is_miss] = np.fromiter(compute(words[is_miss]), object)
        is_cacheable = np.fromiter(map(len, words[is_miss]), np.int64) <= MAX_WORD_CHARS
        self._known.update(
            zip(words[is_miss][is_cacheable], values[is_miss][is_cacheable])
        )
        return values
