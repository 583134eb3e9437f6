"""Registry of all jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from tablewright import jobs, streaming


def _discover_jobs(package: ModuleType) -> Iterator[Callable]:
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for member in vars(import_module(module.name)).values():
            if inspect.isfunction(member) and getattr(member, "is_job", False):
                yield member


JOBS = {
    job.__name__: job
    for package in (jobs, streaming)
    for job in _discover_jobs(package)
}
