"""Cache expensive objects across tasks that run on the same Python worker."""

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import Broadcast

Built = TypeVar("Built")

# Each task unpickles a fresh copy of this package's globals, so the cache is stored in a separate module.
CACHE_MODULE = "riskloom_worker_cache"


def get_or_build(broadcast: Broadcast, build: Callable[[Any], Built]) -> Built:
    """Return ``build(broadcast.value)``, cached while this process references the broadcast and rebuilt on a miss."""
    cache_module = sys.modules.setdefault(CACHE_MODULE, ModuleType(CACHE_MODULE))
    cache = vars(cache_module).setdefault("built", WeakKeyDictionary())
    if broadcast not in cache:
        cache[broadcast] = build(broadcast.value)
    return cache[broadcast]
