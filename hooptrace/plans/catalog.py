"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hooptrace.plans import (
    events,
    feeds,
    floor,
    learning,
    live,
    play_steps,
    possession,
    quality,
    rebounds,
    reports,
    speed,
    track_steps,
    trajectories,
    workload,
)

AREAS = (
    reports,
    feeds,
    quality,
    events,
    speed,
    rebounds,
    workload,
    possession,
    floor,
    trajectories,
    learning,
    live,
    track_steps,
    play_steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each ``AREAS`` module, keyed by name."""
    return {
        name: query
        for module in AREAS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
