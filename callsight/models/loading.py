"""Model loading and caching on Python workers."""

import hashlib
import sys
from collections.abc import Callable
from importlib import import_module
from types import ModuleType
from typing import Protocol

from pyspark import cloudpickle

# Models cached per worker: enough for one job's acoustic model and text model.
_MODEL_CACHE_SIZE = 2


class ModelUnavailable(RuntimeError):
    """Raised when a model is unusable. Fails the whole job rather than one call or segment."""


class Loadable(Protocol):
    """Lightweight model spec from which each Python worker loads the actual model."""

    def load(self) -> Callable:
        """Load weights or open connections, and return the prediction function."""


def get_model_loader(model: Callable | Loadable) -> Callable[[], Callable]:
    """Return a loader that tasks call to get the prediction function.

    Each Python worker loads a spec once and caches the model across tasks and batches. Load errors
    propagate and fail the job, since no output row could be trusted.
    """
    if not hasattr(model, "load"):
        return lambda: model
    cache_key = hashlib.sha256(cloudpickle.dumps(model)).digest()

    def load() -> Callable:
        # This package is shipped to the worker with every task, so its own globals do not persist.
        cache_module = sys.modules.setdefault(
            "callsight_worker", ModuleType("callsight_worker")
        )
        cache = vars(cache_module).setdefault("models", {})
        cache[cache_key] = cache.pop(cache_key) if cache_key in cache else model.load()
        if len(cache) > _MODEL_CACHE_SIZE:
            del cache[next(iter(cache))]
        return cache[cache_key]

    return load


def import_optional_package(name: str) -> ModuleType:
    """Import an optional dependency that some models need on the executors only."""
    try:
        return import_module(name)
    except ImportError as error:
        raise RuntimeError(
            f"this model needs the package {name} on every executor"
        ) from error
