"""Discovers the built-in jobs by name, for the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from chatsieve import plans


class Job(NamedTuple):
    run: Callable[..., DataFrame]
    summary: str
    sql: str | None

    @property
    def stores(self) -> bool:
        """Whether the job accepts a `work_dir` for persisting tables, logs or progress state."""
        return "work_dir" in inspect.signature(self.run).parameters


def jobs() -> dict[str, Job]:
    """Return the jobs by name: every function in this package whose first parameters are `spark` and `data_dir`."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                summary = inspect.getdoc(function).splitlines()[0]
                jobs_by_name[name] = Job(
                    function, summary, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(jobs_by_name.items()))
