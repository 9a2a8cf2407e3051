"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import date, datetime
from importlib import resources
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    bookings,
    clickstream,
    curation,
    ingestion,
    live,
    predictions,
    records,
    reports,
)

Plan = Callable[Concatenate[SparkSession, str, ...], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            clickstream,
            bookings,
            records,
            curation,
            live,
            reports,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_time_kwargs(plan: Plan, as_of: datetime) -> dict[str, date]:
    """Build the keyword arguments that override the default timestamp or date of ``plan`` with ``as_of``."""
    values_by_type = {datetime: as_of, date: as_of.date()}
    kwargs = {
        name: values_by_type[hint]
        for name, hint in inspect.get_annotations(plan).items()
        if hint in values_by_type
    }
    if not kwargs:
        raise ValueError(f"{plan.__name__} does not depend on a point in time")
    return kwargs


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql``, the DuckDB reference query that computes a plan's result independently of Spark."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
