"""Registry of the jobs available from the command line."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from rotaledger import plans, streaming

Job = Callable[..., DataFrame]


def get_jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return the jobs exported by each subject package."""
    packages = {
        subject.name: import_module(f"{plans.__name__}.{subject.name}")
        for subject in pkgutil.iter_modules(plans.__path__)
    }
    return {
        subject: {name: getattr(package, name) for name in package.__all__}
        for subject, package in {**packages, "streaming": streaming}.items()
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for jobs in get_jobs_by_subject().values()
        for name, job in jobs.items()
    }
