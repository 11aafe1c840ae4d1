"""Registry of predefined jobs, keyed by name: the public functions of this package that take a `data_dir`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyframe.plans import (
    archive,
    balances,
    estimates,
    history,
    merges,
    models,
    names,
    quality,
    reports,
    streams,
    uploads,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        reports,
        uploads,
        archive,
        quality,
        balances,
        history,
        merges,
        streams,
        names,
        estimates,
        models,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
}
