"""Expression-building helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Column expressions are trees, so a helper that uses its input several
    times copies the input's whole subtree each time, and nested helpers grow
    the generated code multiplicatively. Binding the value to a lambda
    variable keeps the tree linear: every use inside ``body`` is a variable
    lookup.
    """
    return F.get(F.transform(F.array(value), body), 0)


_SESSION_CACHE: dict = {"context": None, "values": {}}


def per_session(fn: Callable) -> Callable:
    """Cache a Column-building function for the active Spark context.

    Column expressions are immutable and can be shared by every DataFrame of
    a session; building a large one costs many calls into the JVM, so the
    extract's column sets are built once per session.
    """

    def wrapper(*args):
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        if _SESSION_CACHE["context"] is not sc:
            _SESSION_CACHE["context"], _SESSION_CACHE["values"] = sc, {}
        key = (fn.__module__, fn.__qualname__, args)
        values = _SESSION_CACHE["values"]
        if key not in values:
            values[key] = fn(*args)
        return values[key]

    wrapper.__doc__ = fn.__doc__
    wrapper.__name__ = fn.__name__
    wrapper.__qualname__ = fn.__qualname__
    return wrapper
