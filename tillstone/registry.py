"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillstone.plans import commands
from tillstone.plans.changes import jobs as changes
from tillstone.plans.customers import jobs as customers
from tillstone.plans.demand import jobs as demand
from tillstone.plans.learning import jobs as learning
from tillstone.plans.quality import jobs as quality
from tillstone.plans.recommendation import jobs as recommendation
from tillstone.plans.reporting import jobs as reporting
from tillstone.plans.staging import jobs as staging
from tillstone.plans.weekdays import jobs as weekdays
from tillstone.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    quality,
    staging,
    changes,
    customers,
    weekdays,
    demand,
    recommendation,
    learning,
    reporting,
    streaming,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
COMMANDS = JOBS | discover_jobs(commands)
