"""Registry of jobs by name: public functions in the job packages taking ``(spark, source, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "customers loans payments regulatory quality estate models plans streaming".split()
)


def _find_jobs() -> Iterator[Job]:
    for package_name in _PACKAGES:
        package = importlib.import_module(f"lendflow.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    yield function


JOBS: dict[str, Job] = {job.__name__: job for job in _find_jobs()}
