"""Discovery of the built-in waste service queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

PACKAGES = ("analytics", "models", "plans", "quality", "sources", "streaming")


def discover_queries() -> dict[str, Callable]:
    """Return all public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    packages = [importlib.import_module(f"kerbside.{name}") for name in PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function) and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
