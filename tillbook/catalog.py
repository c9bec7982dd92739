"""Entry point discovery across query packages, used by the CLI and by tests that cover every entry point."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans.reports",
    "plans.analysis",
    "plans.dashboard",
    "plans.quality",
    "plans.loading",
    "plans.customers",
    "plans.revenue",
    "plans.products",
    "plans.baskets",
    "plans.sketches",
    "plans.predictions",
    "streaming",
)


def discover_entry_points(
    packages: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each `queries` module by name. Each takes a session and a source folder first."""
    modules = [import_module(f"tillbook.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
