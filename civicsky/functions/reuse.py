"""Memoization of column expressions across queries."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the column expressions returned by `build` per SparkContext.

    Building a large expression takes hundreds of JVM calls, a significant share of a small query's
    runtime. Only expressions are cached, never data.
    """

    @lru_cache
    def build_cached(_spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
