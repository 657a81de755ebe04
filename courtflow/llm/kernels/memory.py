"""Release unused memory in Python workers. Spark reuses them, so their allocators would retain peak usage."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task's batch generator to call :func:`release_memory` once it is exhausted."""

    @wraps(task)
    def wrapper(*args):
        yield from task(*args)
        release_memory()

    return wrapper
