"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.plans import (
    analysis,
    end_to_end,
    loading,
    modelling,
    recommending,
    serving,
    store,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        end_to_end,
        loading,
        store,
        streams,
        analysis,
        modelling,
        recommending,
        serving,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_job(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
