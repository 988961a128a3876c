"""Look up the built-in jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

AREAS = (
    "archive",
    "loads",
    "companies",
    "quotes",
    "search",
    "quality",
    "audits",
    "charts",
    "indicators",
    "markets",
    "console",
    "transfers",
    "streams",
    "models",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the ``AREAS`` modules, keyed by name."""
    modules = [import_module(f"{__package__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference query for a job, or ``None`` if it has no SQL equivalent."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
