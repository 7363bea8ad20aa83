"""A memoization cache for per-word computations, since most words recur."""

from collections.abc import Callable

MAX_KEY_LENGTH = 32


class MemoCache(dict):
    """Caches ``function(key)`` as ``cache[key]``. Stores only short keys, and clears when full."""

    def __init__(self, function: Callable, capacity: int = 500_000):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: str | int) -> object:
        value = self._function(key)
        if isinstance(key, int) or len(key) <= MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
