"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rxloom.plans import refresh
from rxloom.plans.calendars import jobs as calendars
from rxloom.plans.charts import jobs as charts
from rxloom.plans.inventory import jobs as inventory
from rxloom.plans.models import jobs as models
from rxloom.plans.organizations import jobs as organizations
from rxloom.plans.patients import jobs as patients
from rxloom.plans.quality import jobs as quality
from rxloom.plans.sales import jobs as sales
from rxloom.plans.trade import jobs as trade
from rxloom.streaming import jobs as streams

_JOB_MODULES = (
    refresh,
    sales,
    organizations,
    trade,
    inventory,
    patients,
    calendars,
    charts,
    quality,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
