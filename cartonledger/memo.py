"""Memoise small functions inside Spark tasks."""

from collections.abc import Callable, Hashable
from typing import Any

MAX_ENTRIES = 2**15
_MAX_TEXT_LENGTH = 200


class BoundedCache(dict):
    """Bounded cache where ``cache[key]`` returns ``func(key)``. Unlike ``functools.cache``, it is pickled by value."""

    def __init__(self, func: Callable[[Any], Any]) -> None:
        self._function = func

    def __missing__(self, key: Hashable) -> Any:
        result = self._function(key)
        if len(self) >= MAX_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _MAX_TEXT_LENGTH:
            self[key] = result
        return result
