"""Memoization with a bounded cache size."""

from collections.abc import Callable, Hashable


class BoundedCache(dict):
    """Cache ``compute(key)`` for the keys accepted by ``should_cache``.

    Frequent keys tend to appear early, so a full cache evicts the newest quarter of its entries. Cache hits need
    no bookkeeping.
    """

    def __init__(
        self,
        compute: Callable,
        limit: int,
        should_cache: Callable[..., bool] = lambda key: True,
    ) -> None:
        super().__init__()
        self._compute = compute
        self._limit = limit
        self._is_worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        result = self._compute(key)
        if len(self) >= self._limit:
            for _ in range(len(self) // 4 + 1):
                self.popitem()
        if self._is_worth_keeping(key):
            self[key] = result
        return result
