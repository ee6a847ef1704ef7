"""Registry of the reports, jobs and backfills that can be run by name on a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from waymark.plans import (
    csv_etl,
    etl,
    export,
    incremental,
    publish,
    quarantine,
    refresh,
    scoped,
    sql_pack,
    user_merge,
)
from waymark.reports import (
    assistant,
    decisions,
    economics,
    engagement,
    experiments,
    funnels,
    kpis,
    predictions,
    processed,
    quality,
    retention,
    segments,
)
from waymark.streaming import backfill


def _requires_only_data_dir(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    return required == ["spark", "data_dir"]


def _discover_entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and _requires_only_data_dir(member)
    }


REPORTS = _discover_entry_points(
    processed,
    quality,
    funnels,
    retention,
    engagement,
    kpis,
    economics,
    assistant,
    experiments,
    segments,
    predictions,
    decisions,
)
JOBS = _discover_entry_points(
    etl,
    csv_etl,
    quarantine,
    refresh,
    scoped,
    export,
    publish,
    sql_pack,
    incremental,
    user_merge,
)
BACKFILLS = _discover_entry_points(backfill)
QUERIES = REPORTS | JOBS | BACKFILLS
