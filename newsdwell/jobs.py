"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from newsdwell import plans, streaming

Job = Callable[..., DataFrame]
SHARED_PARAMETERS = ["spark", "data_dir", "run"]


def all_jobs() -> dict[str, Job]:
    """Find public functions in ``plans`` and ``streaming`` that take the shared parameters and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(func)
                has_shared_parameters = (
                    list(signature.parameters)[: len(SHARED_PARAMETERS)]
                    == SHARED_PARAMETERS
                )
                if (
                    has_shared_parameters
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    jobs[name] = func
    return jobs
