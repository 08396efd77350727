"""Job discovery for :mod:`railweave.plans`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from railweave import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all plan modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= jobs_in(import_module(module_info.name))
    return jobs


def jobs_in(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: member
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and name[0] != "_"
        and _has_job_signature(member)
    }


def _has_job_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
